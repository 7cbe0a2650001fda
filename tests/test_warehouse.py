"""The warehouse text encoding: decoding, rejects and an exact round trip."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.warehouse import decode_line, encode_line
from dealflow.operators import deals as deal_ops
from dealflow.operators import purchases as purchase_ops
from dealflow.schemas import DEALS, PURCHASES, struct_of

SMALL = struct_of("id int, c string, ll array<string>, b boolean")


def decode(spark, lines, schema=SMALL, sep="\t"):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return [tuple(r) for r in df.select(*decode_line(F.col("value"), schema, sep)).collect()]


def test_hive_text_rows(spark):
    # Export lines made up for the test, including deliberately broken ones.
    got = decode(
        spark,
        [
            '1\t"q\t[1.0,2.0]\x02[3.0,4.0]\ttrue',
            "2\t\\N\t\\N\t1",
            "x\t\t\tFALSE",
            "4\tshort",
            "5\tNULL\tNULL\tNULL",
        ],
    )
    assert got == [
        (1, '"q', ["[1.0,2.0]", "[3.0,4.0]"], True),
        (2, None, None, None),
        (None, "", [], False),
        (4, "short", None, None),
        (5, "NULL", ["NULL"], None),
    ]


def test_numbers_parse_whole(spark):
    # Malformed numbers made up for the test.
    schema = struct_of("a bigint, b double, c int")
    got = decode(spark, ["1.0\tn/a\t99999999999", "-7\t1e3\t-3", " 5\t.5\t12x"], schema)
    assert got == [(None, None, None), (-7, 1000.0, -3), (None, 0.5, None)]


def test_deal_rejects_reasons(spark):
    # Broken export lines made up for the test.
    good = "\t".join(["7"] + ["\\N"] * 29)
    bad_value = "\t".join(["8"] + ["\\N"] * 21 + ["1"] + ["\\N"] * 7)  # boolean written 1
    bad_id = "\t".join(["x8"] + ["\\N"] * 29)
    df = spark.createDataFrame([(v,) for v in ["", "1\t2", good, bad_value, bad_id, good + "\textra"]], "value string")
    got = [(r["value"], r["reason"]) for r in deal_ops.deal_rejects(df).collect()]
    assert got == [("", "blank"), ("1\t2", "short"), (bad_value, "bad_value"), (bad_id, "bad_id")]


def test_feed_rejects_reasons(spark):
    # Broken feed lines made up for the test.
    ok = "\x01".join(["10"] + ["\\N"] * 29)
    rows = [("f", ""), ("f", "1\x012"), ("f", "\x01".join(["guest"] + ["\\N"] * 29)), ("f", ok),
            ("f", "\x01".join(["99999999999999999999"] + ["\\N"] * 29))]
    df = spark.createDataFrame(rows, "file_name string, value string")
    got = [r["reason"] for r in purchase_ops.feed_rejects(df).collect()]
    assert got == ["blank", "short", "bad_id", "bad_id"]


def test_deal_export_round_trip(spark, medium):
    """Decoding an exported line gives back its row.  The one exception is an
    array holding a single empty string: it is written as an empty field, which
    reads back as an empty array."""
    deals = spark.read.parquet(f"{medium}/deals.parquet").to(DEALS)
    one_empty = (F.size("lat_long_array") == 1) & (F.col("lat_long_array")[0] == "")
    expected = deals.withColumn(
        "lat_long_array",
        F.when(F.coalesce(one_empty, F.lit(False)), F.array().cast("array<string>")).otherwise(F.col("lat_long_array")),
    )
    back = deal_ops.export_lines(deals).select(*decode_line(F.col("line"), DEALS, "\t"))
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_purchase_round_trip(spark, small):
    rows = spark.read.parquet(f"{small}/purchases.parquet").to(PURCHASES)
    line = rows.select(encode_line(PURCHASES, "\x01").alias("value"))
    back = line.select(*decode_line(F.col("value"), PURCHASES, "\x01"))
    assert back.exceptAll(rows).count() == 0


def test_upsert_replaces_by_greatest_line(spark, small):
    deals = spark.read.parquet(f"{small}/deals.parquet").to(DEALS)
    one = deals.orderBy("id").limit(1)
    line = deal_ops.export_lines(one).first()["line"]
    newer = line.replace("\t", "\tZ", 1)  # the second field gets a prefix
    lines = spark.createDataFrame([(line,), (newer,), ("",)], "value string")
    merged = deal_ops.upsert_deals(deals, lines)
    assert merged.count() == deals.count()
    top_id = one.first()["id"]
    assert merged.filter(F.col("id") == top_id).first()["deal_created_at"].startswith("Z")
    again = deal_ops.upsert_deals(merged, lines)
    assert again.exceptAll(merged).count() == 0


def test_schema_types():
    assert isinstance(DEALS["lat_long_array"].dataType, T.ArrayType)
    assert len(PURCHASES.fields) == 30 and len(DEALS.fields) == 30
