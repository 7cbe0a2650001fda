"""Round trips for text, delimited, LZO, Avro and catalog tables."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from dealflow.plans import feed as feed_plans
from dealflow.plans import files as file_plans
from dealflow.schemas import DEALS
from dealflow.session import materialize
from dealflow.sources import files, tables


def test_delimited_rules(spark, tmp_folder):
    # Member names and values made up for the test, with malformed lines.
    path = os.path.join(tmp_folder, "weight.txt")
    with open(path, "w") as fh:
        fh.write("ann,61.5\nbob,70,extra\nlonely\n\ncid,\n")
    got = sorted(tuple(r) for r in files.read_delimited(spark, path, ["name", "weight"]).collect())
    assert got == [("ann", "61.5"), ("bob", "70"), ("cid", "")]
    with pytest.raises(Exception, match="malformed line"):
        files.read_delimited(spark, path, ["name", "weight"], on_malformed="error").collect()


def test_file_join_repeats_multiply(spark, tmp_folder):
    # Member names made up for the test.
    w, a = os.path.join(tmp_folder, "w.txt"), os.path.join(tmp_folder, "a.txt")
    with open(w, "w") as fh:
        fh.write("ann,60\nann,61\nbob,70\n")
    with open(a, "w") as fh:
        fh.write("ann,30\nann,31\nAnn,9\n")
    got = file_plans.delimited_file_join(spark, w, a).collect()
    assert len(got) == 4 and {r["name"] for r in got} == {"ann"}


def test_lzo_round_trip(spark, tmp_folder):
    lines = spark.createDataFrame([("day1", "a\x01b"), ("day1", ""), ("day2", "c"), ("day2", "c")], "f string, value string")
    path = os.path.join(tmp_folder, "lzo")
    files.write_lzo_lines(lines, path, partition_by=["f"])
    assert any(name.endswith(".lzo") for _, _, names in os.walk(path) for name in names)
    back = files.read_lzo_lines(spark, path)
    assert sorted(r["value"] for r in back.collect()) == ["", "a\x01b", "c", "c"]
    assert feed_plans.count_lzo_lines(spark, path).first()["lines"] == 4
    raw = spark.read.text(path).select("value").collect()
    assert sorted(r["value"] for r in raw) != ["", "a\x01b", "c", "c"]


def test_avro_round_trip(spark, small, tmp_folder):
    deals = spark.read.parquet(f"{small}/deals.parquet").to(DEALS)
    path = os.path.join(tmp_folder, "avro")
    files.write_avro(deals, path)
    back = files.read_avro(spark, path)
    assert back.schema.simpleString() == deals.schema.simpleString()
    assert back.exceptAll(deals).count() == 0 and deals.exceptAll(back).count() == 0


def test_publish_keeps_old_until_new(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    tables.publish(spark.createDataFrame([(1,)], "x int"), name)
    bad = spark.createDataFrame([(0,)], "x int").select(F.raise_error(F.lit("boom")).cast("int").alias("x"))
    with pytest.raises(Exception):
        tables.publish(bad, name)
    assert [r["x"] for r in spark.table(name).collect()] == [1]
    tables.publish(spark.createDataFrame([(2,), (3,)], "x int"), name)
    assert sorted(r["x"] for r in spark.table(name).collect()) == [2, 3]


def test_insert_by_name_and_staged_load(spark, tmp_folder):
    db = f"db_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    table = f"{db}.pairs"
    tables.create_empty(spark, table, "user_id int, deal_id int, rating_num double")
    rows = spark.createDataFrame([(1.0, 7, 3), (0.0, 8, None)], "rating_num double, deal_id int, user_id int")
    tables.insert_by_name(rows, table)
    got = sorted((tuple(r) for r in spark.table(table).collect()), key=lambda r: r[1])
    assert got == [(3, 7, 1.0), (None, 8, 0.0)]
    staged = os.path.join(tmp_folder, "staged")
    file_plans.stage_and_load(rows.select("user_id", "deal_id", "rating_num"), table, staged)
    assert os.path.isdir(staged)
    assert spark.table(table).count() == 4
    listed = [(r["namespace"], r["tableName"], r["isTemporary"]) for r in tables.list_tables(spark, db).collect()]
    assert listed == [(db, "pairs", False)]


def test_tables_ignore_files_left_by_another_session(spark):
    """A catalog without a metastore forgets its tables when the session ends,
    while their files stay in the warehouse; publishing and appending must not
    collide with them."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").replace("file:", "")
    name = f"left_{uuid.uuid4().hex[:8]}"
    for table in (name, name + "_log"):
        os.makedirs(os.path.join(warehouse, table), exist_ok=True)
        with open(os.path.join(warehouse, table, "part-00000.txt"), "w") as fh:
            fh.write("made up for the test\n")
    out = tables.publish(spark.createDataFrame([(1,), (2,)], "x int"), name)
    assert sorted(r["x"] for r in out.collect()) == [1, 2]
    tables.append(spark.createDataFrame([(1,)], "x int"), name + "_log")
    tables.append(spark.createDataFrame([(2,)], "x int"), name + "_log")
    assert spark.table(name + "_log").count() == 2


def test_feed_load_appends_to_a_table_with_rows(spark, small, tmp_folder):
    """Rows stay, each daily file is added once, and a replayed batch adds nothing."""
    lines = spark.read.parquet(f"{small}/purchase_text.parquet").limit(50).persist()
    first, second = (lines.filter(F.crc32("value") % 2 == part) for part in (0, 1))
    daily, state = f"{tmp_folder}/daily", f"{tmp_folder}/state"
    table = "feed_target_with_rows"
    tables.append(spark.read.parquet(f"{small}/purchases.parquet").limit(10), table)
    files.write_lzo_lines(first.withColumn("file_name", F.lit("one.lzo")), daily, partition_by=["file_name"])
    assert feed_plans.load_feed_files(spark, daily, table, state_folder=state).count() == 10 + first.count()
    more = f"{tmp_folder}/more"
    files.write_lzo_lines(second.withColumn("file_name", F.lit("two.lzo")), more, partition_by=["file_name"])
    os.rename(f"{more}/file_name=two.lzo", f"{daily}/file_name=two.lzo")
    for _ in range(2):
        assert feed_plans.load_feed_files(spark, daily, table, state_folder=state).count() == 60
    tables.append_once(spark.table(table), table, f"{state}/rows/0")
    assert spark.table(table).count() == 60


def test_working_copies_of_texts_are_packed(spark, tmp_folder):
    texts = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1)
    plain = os.path.join(tmp_folder, "plain")
    texts.write.option("compression", "snappy").parquet(plain)
    packed = os.path.join(tmp_folder, "packed")
    assert materialize(texts, packed).exceptAll(texts).isEmpty()
    size = {folder: sum(entry.stat().st_size for entry in os.scandir(folder)) for folder in (plain, packed)}
    assert size[packed] < 0.8 * size[plain]
