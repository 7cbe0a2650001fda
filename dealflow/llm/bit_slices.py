"""Exact top-k inner products over a bit-sliced index.

The index holds whole-number vectors in blocks of rows.  In a block every bit of
every component is a slice: a bitmap over the rows.  For a query, the slices of
all components, shifted by the query's own bits, are added with bitmap arithmetic
into the slices of the scores.  The best rows are then chosen from the most
significant slice downward, and rows that tie at the boundary by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.session import materialize, run_dir

BLOCK_ROWS = 8_192
QUERIES_AT_ONCE = 512
# Components and inner products are whole numbers below this size.
LIMIT = 1 << 63


def quantised(vector: str | Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null for vectors that are null or not finite throughout.

    Fails where a finite component does not fit in 64 bits.
    """
    infinity = F.lit(float("inf"))

    def whole(x: Column) -> Column:
        size = F.abs(x.cast("double"))
        too_large = (size < infinity) & (size * scale >= float(LIMIT))
        error = F.raise_error(F.concat(F.lit("Vector component does not fit in 64 bits: "), x.cast("string")))
        return F.when(too_large, error.cast("long")).otherwise(F.floor(x.cast("double") * scale))

    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < infinity))
    return F.when(F.coalesce(sound, F.lit(False)), F.transform(vector, whole))


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of whole numbers as rows of equal width, shorter ones with zeros at the end."""
    lengths = np.diff(np.asarray(column.offsets))
    width = width or int(lengths.max(initial=1))
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of up to BLOCK_ROWS rows, so that blocks are full."""
    kept, rows = [], 0
    for batch in batches:
        kept.append(batch)
        rows += len(batch)
        if rows >= BLOCK_ROWS:
            table = pa.Table.from_batches(kept).combine_chunks()
            yield from table.slice(0, BLOCK_ROWS).to_batches()
            kept, rows = table.slice(BLOCK_ROWS).to_batches(), rows - BLOCK_ROWS
    if rows:
        yield from pa.Table.from_batches(kept).combine_chunks().to_batches()


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows in the order of their ids: ids, size, lowest value by component, bits, slices."""
    for batch in _gathered(batches):
        batch = batch.sort_by("id")
        ids, values = batch.column("id").to_numpy(), _matrix(batch.column("values"))
        lowest = values.min(axis=0)
        values = (values - lowest).astype(np.uint64)
        bits = max(int(values.max()).bit_length(), 1)
        packed = np.zeros((bits, values.shape[1], -(-len(ids) // 64) * 8), np.uint8)
        for bit in range(bits):
            slices = np.packbits(((values >> np.uint64(bit)) & np.uint64(1)).astype(bool).T, axis=1, bitorder="little")
            packed[bit, :, : slices.shape[1]] = slices
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids.tobytes()]), pa.array([lowest.tobytes()]), pa.array([bits], pa.int32()), pa.array([packed.tobytes()])],
            ["ids", "lowest", "bits", "slices"],
        )


def _terms(query: np.ndarray, bits: int) -> list[np.ndarray]:
    """Slices to add for a query, by weight: place i lists those that weigh 2**i.

    Slice ``level * width + component`` holds a bit of a component; as many
    further on stands its complement, for negative parts of the query.
    """
    size = np.abs(query).view(np.uint64)
    places = np.arange(max(int(size.max()).bit_length(), 1), dtype=np.uint64)
    component, bit = np.nonzero((size[:, None] >> places) & np.uint64(1))
    level = np.arange(bits)
    slices = level * len(query) + (component + (query[component] < 0) * bits * len(query))[:, None]
    weights = (bit[:, None] + level).ravel()
    order = np.argsort(weights, kind="stable")
    ends = np.cumsum(np.bincount(weights)) if len(weights) else []
    return np.split(slices.ravel()[order], ends[:-1]) if len(ends) else []


def _sum_slices(slices: np.ndarray, terms: list[np.ndarray]) -> list[np.ndarray | None]:
    """Slices of the sum of the terms, the least significant first."""
    out, carried, place = [], [], 0
    while place < len(terms) or carried:
        pile = [slices.take(terms[place], axis=0)] if place < len(terms) and len(terms[place]) else []
        pile = np.concatenate(pile + carried) if pile or carried else slices[:0]
        carried = []
        while len(pile) > 2:
            # Three slices of one weight become one of it and one of twice the weight.
            third = len(pile) // 3
            a, b, c = pile[:third], pile[third : 2 * third], pile[2 * third : 3 * third]
            odd = a ^ b
            a &= b
            a |= odd & c
            carried.append(a)
            odd ^= c
            pile = np.concatenate((odd, pile[3 * third :])) if len(pile) > 3 * third else odd
        if len(pile) == 2:
            carried.append(pile[:1] & pile[1:])
            pile = pile[:1] ^ pile[1:]
        out.append(pile[0] if len(pile) else None)
        place += 1
    return out


def _best(slices: list[np.ndarray], everyone: np.ndarray, k: int) -> np.ndarray:
    """Places of the k rows with the highest sums, the first ones among equals."""
    sure, open_ = np.zeros_like(everyone), everyone
    for bits in reversed(slices):
        if bits is None:
            continue
        upper = open_ & bits
        count = int(np.bitwise_count(sure | upper).sum())
        if count > k:
            open_ = upper
        else:
            sure, open_ = sure | upper, open_ & ~bits
            if count == k:
                break
    chosen = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
    tied = np.flatnonzero(np.unpackbits(open_.view(np.uint8), bitorder="little"))[: k - len(chosen)]
    return np.concatenate((chosen, tied))


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, lowest = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lowest"], np.int64)
            width, bits = len(lowest), row["bits"]
            slices = np.frombuffer(row["slices"], np.uint64).reshape(bits * width, -1)
            everyone = np.packbits(np.arange(slices.shape[1] * 64) < len(ids), bitorder="little").view(np.uint64)
            slices = np.concatenate((slices, ~slices))
            found: list[tuple] = []
            for query_no, (query_id, query) in enumerate(zip(row["query_ids"], row["queries"])):
                query = np.array(query[:width] + [0] * (width - len(query)), np.int64)
                # -q * v equals q * (top - v) less a constant, so that only sums are needed.
                exact = query.astype(object)
                offset = int(exact @ lowest.astype(object)) + int(exact[query < 0].sum()) * ((1 << bits) - 1)
                mine = everyone
                own = np.searchsorted(ids, query_id)
                if own < len(ids) and ids[own] == query_id:
                    mine = everyone.copy()
                    for place in range(own, int(np.searchsorted(ids, query_id, "right"))):
                        mine[place // 64] &= ~np.uint64(1 << (place % 64))
                sums = _sum_slices(slices, _terms(query, bits))
                best = _best(sums, mine, k)
                scores = np.full(len(best), offset, object)
                for place, bitmap in enumerate(sums):
                    if bitmap is not None:
                        scores += ((bitmap[best // 64] >> (best % 64).astype(np.uint64)) & np.uint64(1)).astype(object) << place
                for i, score in zip(best, scores):
                    if not -LIMIT <= score < LIMIT:
                        raise OverflowError(f"The inner product of vectors {query_id} and {ids[i]} does not fit in 64 bits: {score}")
                found += [(query_id, query_no, int(ids[i]), int(score)) for i, score in zip(best, scores)]
            columns = list(zip(*found)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "query_no", "vec_id", "score"])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner products with each query: query_id, rank, vec_id, score.

    Both tables have an id and ``values``, a list of whole numbers; rows where
    either is null take no part, a shorter list has zeros at its end, and a query
    does not find rows of its own id.  Ties go to smaller ids.  Rows that repeat
    an id are candidates each, and rows of ``queries`` that repeat an id are each
    answered in full.  Fails where a product to return does not fit in 64 bits.

    Every block of the index meets every batch of queries once, and keeps k rows
    for each query.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "bit_slices")
    rows = vectors.where("id IS NOT NULL AND values IS NOT NULL").select("id", "values")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    index = materialize(
        rows.repartition(blocks)
        .mapInArrow(_indexed, "ids binary, lowest binary, bits int, slices binary")
        .withColumn("block", F.monotonically_increasing_id()),
        f"{folder}/index",
    )
    asked = queries.where("id IS NOT NULL AND values IS NOT NULL").select("id", "values")
    groups = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    asked = materialize(
        asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
        .agg(F.collect_list(F.struct("id", "values")).alias("asked"))
        .select("group", F.col("asked.id").alias("query_ids"), F.col("asked.values").alias("queries")),
        f"{folder}/queries",
    )
    meetings = index.select("block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")).alias("group"))
    best = (
        meetings.join(asked, "group")
        .repartition(blocks, "block")
        .join(index.repartition(blocks, "block"), "block")
        .select("ids", "lowest", "bits", "slices", "query_ids", "queries")
        .mapInArrow(lambda batches: _searched(batches, k), "query_id long, query_no long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id", "query_no").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
