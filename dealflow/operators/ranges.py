"""Joining events to the ranges of time that hold them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.session import materialize, run_dir

DAY = 86_400
CLOCK = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
TIME_PATTERN = rf"^\d{{4}}-\d\d-\d\d( {CLOCK}|T{CLOCK}Z)$"
# Days of a wide bin.
WIDE = 32
# Ranges are counted with those of similar length: up to 32 days, four times that, and so on.
LENGTHS_PER_SPAN = 4
# Events of a place that are counted together.
PLACE_EVENTS = 4_000_000
NEVER = -(1 << 62)


def utc_seconds(text: str | Column) -> Column:
    """Seconds since 1970 of ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SSZ``; null for other forms.

    The result does not depend on the session's time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    known = text.rlike(TIME_PATTERN)
    days = F.unix_date(F.substring(text, 1, 10).try_cast("date"))
    clock = [F.substring(text, at, 2).try_cast("long") * unit for at, unit in ((12, 3600), (15, 60), (18, 1))]
    return F.when(known, days.cast("long") * DAY + clock[0] + clock[1] + clock[2])


def _bins(starts: Column, ends: Column) -> Column:
    """Bins that cover a range without overlap: wide ones where they lie inside it, else days."""
    first, last = F.floor(starts / DAY), F.floor(ends / DAY)
    wide_first, wide_last = F.ceil(first / WIDE), F.floor((last + 1) / WIDE) - 1

    def numbered(wide: bool, low: Column, high: Column) -> Column:
        places = F.when(low <= high, F.sequence(low, F.greatest(low, high))).otherwise(F.array().cast("array<long>"))
        return F.transform(places, lambda place: F.struct(F.lit(wide).alias("wide"), place.alias("bin")))

    covered = wide_first <= wide_last
    return F.when(
        covered,
        F.concat(
            numbered(True, wide_first, wide_last),
            numbered(False, first, wide_first * WIDE - 1),
            numbered(False, (wide_last + 1) * WIDE, last),
        ),
    ).otherwise(numbered(False, first, last))


def in_ranges(ranges: DataFrame, events: DataFrame, place: str, what: list[str]) -> DataFrame:
    """Which values ``what`` occur among the events of each range: the ranges' columns and ``what``, each once.

    ``ranges`` has ``starts`` and ``ends`` and ``events`` has ``at``, all in seconds and
    inclusive; both have the column ``place``, on which they must agree.

    Events are reduced to one row for each day, and to one for each 32 days, before
    the join.  A range of any length meets at most 62 days and its wide bins, and
    never meets an event twice.
    """
    day = F.floor(F.col("at") / DAY)
    daily = events.select(place, *what, "at", F.lit(False).alias("wide"), day.alias("bin")).distinct()
    wide = daily.groupBy(place, *what, F.floor(F.col("bin") / WIDE).alias("bin")).agg(F.min("at").alias("at"))
    binned = daily.unionByName(wide.withColumn("wide", F.lit(True)))
    asked = ranges.where("starts <= ends").withColumn("covers", F.explode(_bins(F.col("starts"), F.col("ends"))))
    return (
        asked.withColumns({"wide": F.col("covers.wide"), "bin": F.col("covers.bin")})
        .join(binned, [place, "wide", "bin"])
        .where("at BETWEEN starts AND ends")
        .select(*ranges.columns, *what)
        .distinct()
    )


def _count_members(ranges: pa.Table, events: pa.Table) -> pa.Table:
    """Members of each range, and of its own and its strongest other item, among ``events``."""
    events = events.sort_by("at")
    at, last, last_any = (events[name].to_numpy() for name in ("at", "last", "last_any"))
    items, item = np.unique(events["item"].to_numpy(), return_inverse=True)
    owns, starts, ends = (ranges[name].to_numpy() for name in ("item", "starts", "ends"))
    places = np.searchsorted(items, owns)
    members, own, best, rivals = (np.zeros(len(owns), np.int64) for _ in range(4))
    for i, (low, high) in enumerate(zip(np.searchsorted(at, starts), np.searchsorted(at, ends, "right"))):
        if low == high:
            continue
        # A member counts at the first event in the range, which is the one whose predecessor lies before it.
        members[i] = np.count_nonzero(last_any[low:high] < starts[i])
        counts = np.bincount(item[low:high][last[low:high] < starts[i]], minlength=len(items))
        if places[i] < len(items) and items[places[i]] == owns[i]:
            own[i], counts[places[i]] = counts[places[i]], 0
        best[i] = counts.argmax()
        rivals[i] = counts[best[i]]
    rival = pa.array(items[best] if len(items) else best, mask=rivals == 0)
    return pa.table([*ranges.select(["item", "place", "starts", "ends"]).columns, members, own, rival, rivals], COUNTED)


COUNTED = ["item", "place", "starts", "ends", "members", "own", "rival", "rival_members"]


def members_in_ranges(ranges: DataFrame, events: DataFrame) -> DataFrame:
    """How many members the events of each range have, and which items have the most of them.

    ``ranges`` has item, place, starts and ends; ``events`` has item, member, place and
    at; all are whole numbers, times in seconds and inclusive.  Returns each distinct
    range that has events of its place, with members (distinct ones), own (those of its
    own item), rival (the other item with the most, ties to the lower; null if none)
    and rival_members.

    Ranges meet the events of their place and time in one group, so no pair of a range
    and an event is ever a row.  Large places are split by item.
    """
    of_member = Window.partitionBy("place", "member")
    of_item = Window.partitionBy("place", "member", "item")
    folder = run_dir(events.sparkSession, "members_in_ranges")
    known = materialize(
        events.select("item", "member", "place", "at")
        .distinct()
        .withColumn("last_any", F.coalesce(F.lag("at").over(of_member.orderBy("at", "item")), F.lit(NEVER)))
        .withColumn("last", F.coalesce(F.lag("at").over(of_item.orderBy("at")), F.lit(NEVER)))
        .drop("member"),
        f"{folder}/events",
    )
    days = F.greatest((F.col("ends") - F.col("starts")) / (WIDE * DAY), F.lit(1.0))
    span = F.pow(F.lit(LENGTHS_PER_SPAN), F.ceil(F.log(float(LENGTHS_PER_SPAN), days))).cast("long") * WIDE * DAY
    # Rounding must not make a span shorter than its ranges.
    span = F.when(span < F.col("ends") - F.col("starts"), span * LENGTHS_PER_SPAN).otherwise(span)
    asked = ranges.where("starts <= ends").select("item", "place", "starts", "ends", span.alias("span")).distinct()
    spans = [row["span"] for row in asked.select("span").distinct().collect()]
    parts = known.groupBy("place").agg(F.ceil(F.count("*") / PLACE_EVENTS).alias("parts"))
    group = ["place", "span", "slot", "part"]
    slot = F.floor(F.col("starts") / F.col("span"))
    asked = asked.join(parts, "place").select(
        "*", slot.alias("slot"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    # A range reaches into the slot after that of its start at most.
    nth = F.floor(F.col("at") / F.col("span"))
    dealt = (
        known.join(parts, "place")
        .withColumn("part", F.pmod(F.xxhash64("item"), "parts"))
        .withColumn("span", F.explode(F.array(*map(F.lit, spans)).cast("array<long>")))
        .withColumn("slot", F.explode(F.array(nth - 1, nth)))
    )
    counted = (
        asked.select(*group, "item", "starts", "ends")
        .groupBy(*group)
        .cogroup(dealt.select(*group, "item", "at", "last", "last_any").groupBy(*group))
        .applyInArrow(_count_members, ", ".join(f"{name} long" for name in COUNTED))
    )
    strongest = F.max_by(F.struct("rival", "rival_members"), F.struct("rival_members", -F.col("rival")))
    return (
        counted.groupBy("item", "place", "starts", "ends")
        .agg(F.sum("members").alias("members"), F.sum("own").alias("own"), strongest.alias("top"))
        .where("members > 0")
        .select("item", "place", "starts", "ends", "members", "own", "top.rival", "top.rival_members")
    )
