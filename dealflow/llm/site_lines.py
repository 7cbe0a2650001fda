"""Boilerplate lines: lines found on too large a share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.session import materialize, run_dir

# Ordinary one-word lines reach half of this share.
BOILERPLATE_RATIO = 0.01
# On fewer pages a line may repeat by chance, unless these are most of the site.
LEAST_PAGES = 5
# A site's lines are listed in this many parts, so that each is looked up in a short list.
PARTS = 256


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_site_boilerplate(
    pages: DataFrame,
    host: str = "source",
    text: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """Drop lines that occur on more than ``ratio`` of their host's pages.

    A line counts once a page, without surrounding blanks, and must occur on
    ``least_pages`` pages, or on more than half of the pages of a smaller site and
    on two at least.  Blank lines, null texts and pages without a host stay as
    they are.  Returns the columns of ``pages``, whatever their names; the text is empty
    where every line went.  Repeated rows are pages of their own.
    """
    spark = pages.sparkSession
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    sited = pages.where(F.col(host).isNotNull())
    frequent = (
        sited.select(F.col(host).alias("site"), F.explode(F.array_distinct(F.transform(lines, _line_key))).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("on_pages"))
        .where("on_pages > 1")
    )
    totals = sited.groupBy(F.col(host).alias("site")).agg(F.count("*").alias("all_pages"))
    enough = (F.col("on_pages") >= least_pages) | (2 * F.col("on_pages") > F.col("all_pages"))
    part = F.pmod("line", F.lit(PARTS)).cast("int")
    # A site has at most (lines per page) / ratio such lines.
    parts = (
        frequent.join(totals, "site")
        .where(enough & (F.col("on_pages") > ratio * F.col("all_pages")))
        .groupBy("site", part.alias("part"))
        .agg(F.collect_set("line").alias("lines"))
        .groupBy("site")
        .agg(F.map_from_entries(F.collect_list(F.struct("part", "lines"))).alias("by_part"))
    )
    by_part = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.element_at("by_part", i))
    boilerplate = materialize(parts.select("site", by_part.alias("dropped")), run_dir(spark, "boilerplate"))

    def is_dropped(line: Column) -> Column:
        key = _line_key(line)
        return F.coalesce(F.array_contains(F.get("dropped", F.pmod(key, F.lit(PARTS)).cast("int")), key), F.lit(False))

    kept = F.array_join(
        F.filter(F.split(F.col("page")[text], "\n"), lambda line: (F.trim(line) == "") | ~is_dropped(line)),
        "\n",
    )
    joined = pages.select(F.struct("*").alias("page")).join(boilerplate, F.col("page")[host] == F.col("site"), "left")
    cleaned = F.when(F.col("dropped").isNull(), F.col("page")[text]).otherwise(kept)
    return joined.select(*(cleaned.alias(name) if name == text else F.col("page")[name].alias(name) for name in pages.columns))
