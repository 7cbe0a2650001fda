"""Cheapest repair of the order of roles in conversations.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in alternation, the assistant last.  Costs are found from the end of a
conversation backwards.  Every node (a place between turns, and the role before it)
keeps the edits that cost no more than the cheapest way on.  Nodes are then ranked by
the first 1, 2, 4, ... letters of their least list of edits, each ranking made from the
one before and from pointers that double their reach, and the ranks pick the path.

Conversations are cut into blocks of bounded length, so that no task holds a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from dealflow.session import materialize, run_dir

# Turns of a block: 2 to this power at most.  Texts are joined in runs of 2 to the second.
BLOCK_BITS = 14
RUN_BITS = 6

BLANKS = " \t\n\x0b\x0c\r"
ROLES = ("user", "assistant")

# Roles before a place: none, system, user, assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_INSERTED = np.array([_USER, _USER, _ASSISTANT, _USER])
_NEVER = 1 << 40
# What inserting turns at the end of a conversation costs after each role.
_END_COSTS = [0, 4, 2, 0]
_END_TURNS = ["", "ua", "a", ""]
# Edits in the order of their letters: delete, insert, keep, rerole.
_DELETE, _INSERT, _KEEP, _REROLE = range(4)


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost of each edit, and the role after it, by kind of turn and role before it.

    Kinds are 4 * role (system, user, assistant, other) + fault (none, blank, duplicate, truncated).
    """
    cost, after = np.full((16, 4, 4), _NEVER), np.zeros((16, 4, 4), np.int64)
    for kind in range(16):
        role, fault = divmod(kind, 4)
        for before in range(4):
            cost[kind, before, _DELETE], after[kind, before, _DELETE] = 3, before
            cost[kind, before, _INSERT], after[kind, before, _INSERT] = 2, _INSERTED[before]
            if fault in (1, 2):
                continue
            if (role + 1, before) == (_SYSTEM, _NONE) or role + 1 == _INSERTED[before]:
                cost[kind, before, _KEEP], after[kind, before, _KEEP] = fault == 3, role + 1
            cost[kind, before, _REROLE], after[kind, before, _REROLE] = 2 + (fault == 3), _INSERTED[before]
    return cost, after


_COST, _AFTER = _edit_tables()


class _Blocks:
    """Blocks of turns, one letter (A to P) for the kind of each, laid out one after the other with an end place each."""

    def __init__(self, kinds: pa.Array):
        texts = kinds.to_pylist()
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.concatenate(([0], np.cumsum(self.lengths + 1)))[:-1]
        self.ends = self.starts + self.lengths
        self.kinds = np.frombuffer("@".join([*texts, ""]).encode(), np.uint8).astype(np.int64) - ord("A")
        self.is_end = self.kinds < 0

    def costs(self, end_costs: np.ndarray) -> np.ndarray:
        """Least cost from every place on, by the role before it, given the costs after each block."""
        costs = np.full((len(self.kinds), 4), _NEVER)
        costs[self.ends] = end_costs
        order = np.argsort(-self.lengths, kind="stable")
        lengths, ends = self.lengths[order], self.ends[order]
        again = _INSERTED[_INSERTED]
        for back in range(1, int(lengths.max(initial=0)) + 1):
            at = ends[: np.searchsorted(-lengths, -back, "right")] - back
            kinds, onward = self.kinds[at], costs[at + 1]
            edits = _COST[kinds] + np.take_along_axis(onward, _AFTER[kinds].reshape(len(at), 16), 1).reshape(-1, 4, 4)
            edits[:, :, _INSERT] = _NEVER
            best = edits.min(axis=2)
            costs[at] = np.minimum(np.minimum(best, best[:, _INSERTED] + 2), np.minimum(best[:, again] + 4, _NEVER))
        return costs

    def scripts(self, end_costs: np.ndarray, entries: int) -> tuple[list[list[str]], np.ndarray, np.ndarray]:
        """For the first ``entries`` roles before each block: its least cheapest edits, the role after it, and the cost from there on.

        A script has K for a kept turn, D for a deleted one, U or A for one given
        another role, and u or a for an inserted turn.
        """
        costs = self.costs(end_costs)
        places = np.arange(len(self.kinds))
        kinds = np.maximum(self.kinds, 0)
        onward = np.concatenate((costs[1:], costs[:1]))
        ways = _COST[kinds] + np.take_along_axis(onward, _AFTER[kinds].reshape(len(places), 16), 1).reshape(-1, 4, 4)
        ways[:, :, _INSERT] = 2 + costs[:, _INSERTED]
        cheapest = (ways == costs[:, :, None]) & (costs < _NEVER)[:, :, None] & ~self.is_end[:, None, None]
        step = np.array([1, 0, 1, 1])
        nodes = 4 * (places[:, None, None] + step) + _AFTER[kinds]
        cheapest, nodes = cheapest.reshape(-1, 4), np.minimum(nodes.reshape(-1, 4), 4 * len(places) - 1)
        final = ~cheapest.any(axis=1)

        each = np.arange(len(final))
        rank = np.where(final, 0, cheapest.argmax(axis=1) + 1)
        pointer = np.where(final, each, nodes[each, rank - 1])
        pointers = [pointer]
        while not final[pointer].all():
            rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
            pointer = pointer[pointer]
            pointers.append(pointer)
        picked = np.where(cheapest, np.arange(4) * (rank.max() + 1) + rank[nodes], _NEVER).argmin(axis=1)

        letters = np.frombuffer(b"DDDDuuauKKKKUUAU", "S1").reshape(4, 4)
        scripts, exits = [], np.zeros((entries, len(self.starts)), np.int64)
        for before in range(entries):
            on_path = np.zeros(len(final), bool)
            on_path[4 * self.starts + before] = True
            for pointer in pointers:
                on_path[pointer[np.flatnonzero(on_path)]] = True
            path = np.flatnonzero(on_path)
            # Inserted turns share a place; what is left to pay tells their order.
            path = path[np.lexsort((-costs.reshape(-1)[path], path // 4))]
            ended = self.is_end[path // 4]
            exits[before] = path[ended] % 4
            text = np.where(ended, b"\n", letters[picked[path], path % 4])
            scripts.append(text.tobytes().decode().split("\n")[:-1])
        return list(map(list, zip(*scripts))), exits.T, costs[self.starts, :entries]


_SCRIPTS = "struct<scripts: array<string>, exits: array<long>, costs: array<long>>"


def _scripts(kinds: Column, end_costs: Column, entries: int) -> Column:
    @F.arrow_udf(_SCRIPTS)
    def scripts(kinds: pa.Array, end_costs: pa.Array) -> pa.Array:
        found, exits, costs = _Blocks(kinds).scripts(np.array(end_costs.to_pylist()).reshape(-1, 4), entries)
        columns = [pa.array(found, pa.list_(pa.string()))]
        columns += [pa.array(values.tolist(), pa.list_(pa.int64())) for values in (exits, costs)]
        return pa.StructArray.from_arrays(columns, ["scripts", "exits", "costs"])

    return scripts(kinds, end_costs)


@F.arrow_udf(ArrayType(ArrayType(LongType())))
def _crossing_costs(kinds: pa.Array) -> pa.Array:
    """Least cost of a block from each role before it to each role after it."""
    blocks = _Blocks(kinds)
    ends = np.where(np.eye(4, dtype=bool), 0, _NEVER)
    costs = np.stack([blocks.costs(end)[blocks.starts] for end in ends], axis=2)
    return pa.array(costs.tolist(), pa.list_(pa.list_(pa.int64())))


@F.arrow_udf(ArrayType(ArrayType(LongType())))
def _costs_after(crossings: pa.Array) -> pa.Array:
    """Costs after each block of a conversation, from the crossing costs of all its blocks."""
    rows = []
    for blocks in crossings.to_pylist():
        after = [_END_COSTS]
        for crossing in blocks[:0:-1]:
            after.append([min(min(a + b for a, b in zip(ways, after[-1])), _NEVER) for ways in crossing])
        rows.append(after[::-1])
    return pa.array(rows, pa.list_(pa.list_(pa.int64())))


@F.arrow_udf(ArrayType(LongType()))
def _roles_before(exits: pa.Array) -> pa.Array:
    """The role before each block of a conversation, from the roles that its blocks lead to."""
    rows = []
    for blocks in exits.to_pylist():
        before = [_NONE]
        for exit in blocks[:-1]:
            before.append(exit[before[-1]])
        rows.append(before)
    return pa.array(rows, pa.list_(pa.int64()))


@F.arrow_udf(LongType())
def _broken_pairs(kinds: pa.Array) -> pa.Array:
    """Neighbouring turns other than system-user, user-assistant and assistant-user."""
    rows = []
    for text in kinds.to_pylist():
        roles = (np.frombuffer(text.encode(), np.uint8) - ord("A")) // 4
        pairs = roles[:-1] * 4 + roles[1:]
        rows.append(int((~np.isin(pairs, (1, 6, 9))).sum()))
    return pa.array(rows, pa.int64())


def _per_conversation(blocks: DataFrame, value: str, fold: Callable[[Column], Column], name: str) -> DataFrame:
    """``fold`` over the values of a conversation's blocks in order: one row per block, by its first place.

    A conversation of 10**9 turns has some 60,000 blocks, each with a few numbers.
    """
    listed = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", value))).alias("blocks"))
    folded = listed.select(F.col("blocks.first").alias("firsts"), fold(F.col(f"blocks.{value}")).alias("folded"))
    pairs = folded.select(F.explode(F.arrays_zip("firsts", "folded")).alias("pair"))
    return pairs.select(F.col("pair.firsts").alias("first"), F.col("pair.folded").alias(name))


def _repaired_blocks(blocks: DataFrame, folder: str) -> DataFrame:
    """The script of every block (conv_id, head, tail, first, last, kinds), its cost to the end, and its broken pairs."""
    columns = ["conv_id", "first", "script", "cost", "illegal"]
    whole = F.col("head").eqNullSafe(F.col("first")) & F.col("tail").eqNullSafe(F.col("last"))
    ends = F.array(*map(F.lit, _END_COSTS)).cast("array<long>")

    def closed(script: Column, exit: Column) -> Column:
        return F.concat(script, F.get(F.array(*map(F.lit, _END_TURNS)), exit.cast("int")))

    alone = (
        blocks.where(whole)
        .withColumn("found", _scripts(F.col("kinds"), ends, 1))
        .withColumn("script", closed(F.get("found.scripts", F.lit(0)), F.get("found.exits", F.lit(0))))
        .select("conv_id", "first", "script", F.get("found.costs", F.lit(0)).alias("cost"), _broken_pairs("kinds").alias("illegal"))
    )
    parts = materialize(blocks.where(~whole).withColumn("crossing", _crossing_costs("kinds")), f"{folder}/parts")
    after = _per_conversation(parts, "crossing", _costs_after, "after")
    found = materialize(
        parts.join(after, "first").withColumn("found", _scripts(F.col("kinds"), F.col("after"), 4)).withColumn("exits", F.col("found.exits")),
        f"{folder}/found",
    )
    before = _per_conversation(found, "exits", _roles_before, "before")
    kinds_before = _per_conversation(
        found.withColumn("last_kind", F.right("kinds", F.lit(1))), "last_kind", lambda kinds: F.concat(F.array(F.lit("")), kinds), "kind_before"
    ).where("first IS NOT NULL")
    place = F.col("before").cast("int")
    script, exit = F.get("found.scripts", place), F.get("exits", place)
    joined = found.join(before, "first").join(kinds_before, "first")
    linked = joined.select(
        "conv_id",
        "first",
        F.when(F.col("last") == F.col("tail"), closed(script, exit)).otherwise(script).alias("script"),
        F.get("found.costs", place).alias("cost"),
        _broken_pairs(F.concat("kind_before", "kinds")).alias("illegal"),
    )
    return alone.select(columns).unionByName(linked.select(columns))


def _role_of(initial: Column) -> Column:
    return F.when(F.lower(initial) == "u", ROLES[0]).otherwise(ROLES[1])


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _inserted(initials: Column) -> Column:
    """Empty turns for a string of the initials u and a."""
    letters = F.filter(F.split(initials, ""), lambda initial: initial != "")
    return F.transform(letters, lambda initial: _turn(_role_of(initial), F.lit("")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's texts, joined by line ends, from rows in order."""
    current, digest, done = None, None, []
    for batch in batches:
        for conversation, text in zip(batch.column("conv_id").to_pylist(), batch.column("said")):
            if digest is None or conversation != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(text.as_buffer())
        yield _named(done, batch.schema)
        done = []
    if digest is not None:
        yield _named([(current, digest.hexdigest())], batch.schema)


def _named(digests: list[tuple[int, str]], schema: pa.Schema) -> pa.RecordBatch:
    conversations, values = zip(*digests) if digests else ([], [])
    columns = [pa.array(conversations, schema.field("conv_id").type), pa.array(values, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "sha256"])


class Repair(NamedTuple):
    """``report``: one row per conversation; ``turns``: what remains, as conv_id, place, nth, role, text.

    Turns of a conversation follow each other by place and nth.
    """

    report: DataFrame
    turns: DataFrame


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with a number (``place``) that grows along each conversation without gaps inside a partition."""
    filled = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    # Equal rows are told apart by where they were read, so that they need not share a partition.
    order = ["conv_id", "turn", "role", F.xxhash64("text"), F.col("read")]
    read = filled.withColumn("read", F.monotonically_increasing_id())
    return read.repartitionByRange(*order).sortWithinPartitions(*order).drop("read").withColumn("place", F.monotonically_increasing_id())


def _with_kinds(rows: DataFrame) -> DataFrame:
    """conv_id, turn, place, fault and kind (a letter for role and fault) of every turn."""
    said = ["conv_id", "role", "digest", "digest2"]
    ending = F.rtrim("text", F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    brief = rows.select(
        "conv_id",
        "turn",
        "place",
        "role",
        F.xxhash64("text").alias("digest"),
        F.xxhash64(F.lit(1), "text").alias("digest2"),
        (ending == "").alias("blank"),
        F.right(ending, F.lit(1)).isin(".", "!", "?").alias("ended"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("of_role"),
    )
    first_said = brief.groupBy(said).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when(F.col("blank"), 1).when(F.col("is_first").isNull(), 2).when(~F.col("ended"), 3).otherwise(0)
    return (
        brief.join(first_said, "place", "left")
        .select("conv_id", "turn", "place", "of_role", fault.alias("fault"))
        .withColumn("kind", F.char(F.lit(ord("A")) + 4 * F.col("of_role") + F.col("fault")))
        .drop("of_role")
    )


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair conversations (conv_id, turn, role, text) at the least cost.

    Turns are taken in order of ``turn``, null first; turns of equal number follow
    by role and by a hash of the text.  The first of these faults counts: blank
    (white space only), duplicate (role and text stood before), truncated (the last
    visible character is not ``.``, ``!`` or ``?``).  Keeping a turn is free,
    giving it the role user or assistant costs 2, deleting it 3, inserting an empty
    user or assistant turn 2; blank and duplicate turns must go, and a truncated turn
    that stays costs 1.  Roles go by their first letter.

    The report has conv_id, gaps (numbers missing between the least and greatest
    turn), blank, duplicate, truncated, illegal (neighbours other than system-user,
    user-assistant and assistant-user), cost and audit: D, I, K and R for the
    deleted, inserted, kept and reroled turns of the cheapest repair, the least such
    string if several cost the same.

    Null roles and texts are single blanks.  Rows without conv_id belong to no
    conversation and are left out; repeated rows are duplicates.  Other columns
    are ignored.
    """
    folder = run_dir(turns.sparkSession, "conversations")
    rows = materialize(_ordered(turns), f"{folder}/rows")
    kinds = materialize(_with_kinds(rows), f"{folder}/kinds")
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    summary = kinds.groupBy("conv_id").agg(
        F.min("place").alias("head"),
        F.max("place").alias("tail"),
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == i).alias(name) for i, name in enumerate(["blank", "duplicate", "truncated"], 1)),
    )
    summary = materialize(summary, f"{folder}/summary")
    in_order = F.array_sort(F.collect_list(F.struct("place", "kind")))
    blocks = (
        kinds.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
        .agg(F.min("place").alias("first"), F.max("place").alias("last"), in_order.alias("listed"))
        .join(summary.select("conv_id", "head", "tail"), "conv_id")
        .select("conv_id", "head", "tail", "first", "last", F.array_join("listed.kind", "").alias("kinds"))
    )
    scripts = materialize(_repaired_blocks(blocks, folder), f"{folder}/scripts")
    edits = scripts.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.min_by("cost", "first").alias("cost"),
        F.array_sort(F.collect_list(F.struct("first", F.translate("script", "uaUA", "IIRR").alias("letters")))).alias("listed"),
    )
    report = summary.join(edits, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("listed.letters", "").alias("audit")
    )

    steps = F.posexplode(F.regexp_extract_all("script", F.lit("[ua]*[KDUA](?:[ua]+$)?"), F.lit(0))).alias("nth", "step")
    placed = scripts.select("first", steps).select((F.col("first") + F.col("nth")).alias("place"), "step")
    edit = F.regexp_extract("step", "[KDUA]", 0)
    own = (
        F.when(edit == "K", F.array(_turn(F.col("role"), F.col("text"))))
        .when(edit == "D", F.array().cast("array<struct<role: string, text: string>>"))
        .otherwise(F.array(_turn(_role_of(edit), F.col("text"))))
    )
    around = [_inserted(F.regexp_extract("step", side, 0)) for side in ("^[ua]*", "[ua]*$")]
    kept = rows.join(placed, "place").select("conv_id", "place", F.posexplode(F.concat(around[0], own, around[1])).alias("nth", "said"))
    return Repair(report, kept.select("conv_id", "place", "nth", "said.role", "said.text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 (``sha256``) of the lines ``role:text`` of every conversation of repaired turns.

    A digest needs its text in order, so the texts of a conversation pass through one
    task, which keeps none of them; runs of turns are joined before.
    """
    line = F.concat_ws(":", "role", "text").alias("line")
    runs = turns.groupBy("conv_id", F.shiftright("place", RUN_BITS).alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("place", "nth", line))).alias("listed")
    )
    texts = runs.select("conv_id", "run", F.array_join("listed.line", "\n").alias("said"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return texts.repartition("conv_id").sortWithinPartitions("conv_id", "run").mapInArrow(_digests, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report on every conversation that ``conversations`` names, with the digest of its repaired turns.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    report, repaired = repair_conversations(turns)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    named = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    return (
        named.join(report, "conv_id", "left")
        .join(conversation_digests(repaired), "conv_id", "left")
        .select(
            "conv_id",
            *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
        )
    )
