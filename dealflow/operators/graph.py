"""Link graphs: edge parsing, adjacency, degrees and PageRank.

PageRank iterates on flat ``(src, dst, out_degree)`` edges instead of one
adjacency array per page: a hub page with millions of links would otherwise be
one huge row in one task.  The edges are hash-partitioned by source once and
cached (pages with very many out-links are salted over several partitions, so
no task gets a hub's whole share), each round's join with the ranks needs no
shuffle of the edges, and the sum of contributions is a partial-then-final
aggregation that stays balanced even when one page receives a tenth of all
links.  Every few rounds the ranks
are written to the shared folder, which bounds the plan and the lineage and
lets a lost executor's work restart from the last save instead of the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from dealflow.functions.text import split_fields
from dealflow.session import materialize, run_dir

DAMPING = 0.85
# Links in a partition: a round is short, so most of it would go into starting tasks if they were many.
PARTITION_LINKS = 250_000
LEAST_PARTITIONS = 12


def parse_edges(lines: DataFrame, value: str = "value", separator: str = ",") -> DataFrame:
    """``src,dst`` lines as (src, dst); fields stay untrimmed, extra fields are
    ignored and lines with fewer than two fields are dropped."""
    parts = split_fields(F.col(value), separator)
    return (
        lines.select(parts.alias("p"))
        .filter(F.size("p") >= 2)
        .select(F.col("p")[0].alias("src"), F.col("p")[1].alias("dst"))
    )


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Each directed edge once; self-loops stay."""
    return edges.select("src", "dst").distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """Per source: its distinct destinations sorted in binary order, and their number."""
    return (
        distinct_edges(edges)
        .groupBy("src")
        .agg(F.sort_array(F.collect_list("dst")).alias("dsts"))
        .withColumn("out_degree", F.size("dsts"))
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Distinct out- and in-links of every page that appears in an edge.

    Each distinct edge becomes two rows (one for each end), summed by page in
    one aggregation.
    """
    ends = distinct_edges(edges).select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.node").alias("node")).agg(
        F.sum("e.o").cast("bigint").alias("out_degree"),
        F.sum("e.i").cast("bigint").alias("in_degree"),
    )


def click_depths(edges: DataFrame, start: str) -> DataFrame:
    """Fewest links to follow from ``start`` to every page of the graph, null for
    pages out of reach: (node, depth).

    Each round follows the links of the pages found last and writes the new pages to
    the shared folder, one partition per depth.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "click_depths")
    links = materialize(distinct_edges(edges), f"{folder}/links")
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    found, depth = nodes.filter(F.col("node") == start), 0
    while True:
        last = materialize(found, f"{folder}/reached/depth={depth}")
        reached = spark.read.schema("node string, depth int").parquet(f"{folder}/reached")
        if last.isEmpty():
            return nodes.join(reached, "node", "left")
        ahead = links.join(last, links.src == last.node, "left_semi").select(F.col("dst").alias("node")).distinct()
        found, depth = ahead.join(reached, "node", "left_anti"), depth + 1


def triangles(edges: DataFrame) -> DataFrame:
    """Neighbours, triangles and clustering of every page, whatever the direction of its links:
    (node, neighbours, triangles, clustering).

    Links point from the page with fewer neighbours to the one with more.  A page
    then has few links to pair with each other (at most the root of twice the number
    of links), hubs included, and each triangle is found once.
    """
    folder = run_dir(edges.sparkSession, "triangles")
    known = distinct_edges(edges)
    nodes = known.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    pairs = materialize(
        known.filter("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(),
        f"{folder}/pairs",
    )
    counts = materialize(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("neighbours")),
        f"{folder}/counts",
    )
    of = {side: counts.select(F.col("node").alias(side), F.struct("neighbours", "node").alias(f"{side}_order")) for side in "ab"}
    first, last = F.least("a_order", "b_order"), F.greatest("a_order", "b_order")
    pointed = materialize(
        pairs.join(of["a"], "a").join(of["b"], "b").select(first["node"].alias("low"), last["node"].alias("high"), last.alias("order")),
        f"{folder}/pointed",
    )
    left = pointed.select("low", F.col("high").alias("x"), F.col("order").alias("x_order"))
    right = pointed.select("low", F.col("high").alias("y"), F.col("order").alias("y_order"))
    wedges = left.join(right, "low").filter("x_order < y_order").select("low", "x", "y")
    closed = wedges.join(pointed.select(F.col("low").alias("x"), F.col("high").alias("y")), ["x", "y"])
    corners = closed.select(F.explode(F.array("low", "x", "y")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    n, t = (F.coalesce(name, F.lit(0)) for name in ("neighbours", "triangles"))
    return nodes.join(counts, "node", "left").join(corners, "node", "left").select(
        "node", n.alias("neighbours"), t.alias("triangles"), F.when(n > 1, 2 * t / (n * (n - 1))).alias("clustering")
    )


def _trimmed(links: DataFrame, folder: str) -> DataFrame:
    """Links between pages that have links both in and out, after repeated removal of the others."""
    step, size = 0, links.count()
    while True:
        both = links.select(F.col("src").alias("node")).intersect(links.select(F.col("dst").alias("node")))
        inner = links.join(both.withColumnRenamed("node", "src"), "src", "left_semi")
        links = materialize(inner.join(both.withColumnRenamed("node", "dst"), "dst", "left_semi").select("src", "dst"), f"{folder}/{step}")
        left = links.count()
        if left == size:
            return links
        step, size = step + 1, left


def _least_reaching(links: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """The least label among a page and all pages that lead to it: (node, label)."""
    step = 0
    while True:
        ahead = links.join(labels.select(F.col("node").alias("src"), "label"), "src").select(F.col("dst").alias("node"), "label")
        lower = ahead.groupBy("node").agg(F.min("label").alias("lower"))
        moved = labels.join(lower, "node", "left").withColumn("moves", F.coalesce(F.col("lower") < F.col("label"), F.lit(False)))
        moved = materialize(moved, f"{folder}/{step}")
        if moved.filter("moves").isEmpty():
            return moved.select("node", "label")
        labels, step = moved.select("node", F.when(F.col("moves"), F.col("lower")).otherwise(F.col("label")).alias("label")), step + 1


def mutual_groups(edges: DataFrame) -> DataFrame:
    """Groups of pages that can all be reached from each other: (node, group_id, pages).

    Pages without links in or out are groups of their own and are trimmed away.  Then
    every page takes the least name that leads to it, and the pages of one name that
    also lead back to it are its group; what is left is searched again.
    """
    folder = run_dir(edges.sparkSession, "mutual_groups")
    known = materialize(distinct_edges(edges), f"{folder}/links")
    nodes = known.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    links, groups, turn = known.filter("src != dst"), [], 0
    while True:
        links = _trimmed(links, f"{folder}/{turn}/trimmed")
        if links.isEmpty():
            break
        names = links.select(F.col("src").alias("node")).distinct()
        led = _least_reaching(links, names.withColumn("label", F.col("node")), f"{folder}/{turn}/ahead")
        ends = [led.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")) for end in ("src", "dst")]
        inside = materialize(
            links.join(ends[0], "src").join(ends[1], "dst").filter("src_label = dst_label").select("src", "dst", F.col("src_label").alias("label")),
            f"{folder}/{turn}/inside",
        )
        # Back from the page that gave its name, along links between pages of that name.
        found, step = led.filter("node = label"), 0
        while True:
            last = materialize(found, f"{folder}/{turn}/group/step={step}")
            group = edges.sparkSession.read.schema(last.schema).parquet(f"{folder}/{turn}/group")
            if last.isEmpty():
                break
            back = inside.join(last.select(F.col("node").alias("dst")), "dst", "left_semi").select(F.col("src").alias("node"), "label").distinct()
            found, step = back.join(group, "node", "left_anti"), step + 1
        groups.append(group)
        rest = [F.col("node").alias(end) for end in ("src", "dst")]
        links = links.join(group.select(rest[0]), "src", "left_anti").join(group.select(rest[1]), "dst", "left_anti")
        turn += 1
    placed = nodes.withColumn("group_id", F.col("node"))
    if groups:
        named = reduce(DataFrame.unionByName, groups)
        placed = nodes.join(named, "node", "left").select("node", F.coalesce("label", "node").alias("group_id"))
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("pages"))
    return placed.join(sizes, "group_id").select("node", "group_id", "pages")


@contextmanager
def _fixed_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """Shuffles into exactly ``n`` partitions, so that links and ranks of a page stay in the same one."""
    wanted = {"spark.sql.shuffle.partitions": str(n), "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@dataclass
class PageRankResult:
    """Final ranks and the number of rounds performed."""

    ranks: DataFrame
    rounds: int


def _partitions(spark: SparkSession, links: int) -> int:
    """Partitions that ``links`` fill, at least as many as a small cluster has cores."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(most, LEAST_PARTITIONS), math.ceil(links / PARTITION_LINKS))


class _Graph:
    """Distinct edges with their source's out-degree, cached for the rounds.

    Edges are hash-partitioned by source, the partitioning the ranks come out
    of each round's aggregation, so the join needs no shuffle of either side.
    A page with more out-links than one partition's share of all edges would
    make one task do that page's whole share every round.  When such hot pages
    exist, each is split over ``ceil(out_degree / share)`` salts by a hash of
    the destination, the edges are partitioned by (source, salt), and each
    hot page's rank row is copied once per salt before the join; the ranks are
    then shuffled each round, which costs far less than a skewed task.  At most
    ``partitions`` pages can be hot (their out-links add up to at most all
    edges), so the table of hot pages has a proven bound and is broadcast.
    """

    def __init__(self, edges: DataFrame, partitions: int | None):
        dist = distinct_edges(edges)
        out_deg = dist.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
        with_deg = dist.join(out_deg, "src").persist(StorageLevel.MEMORY_AND_DISK)
        links = with_deg.count()
        n = partitions or _partitions(edges.sparkSession, links)
        share = max(1, -(-links // n))
        salts = F.least(F.lit(n), F.ceil(F.col("out_degree") / F.lit(share))).cast("int")
        self.hot = (
            out_deg.filter(F.col("out_degree") > share)
            .select(F.col("src").alias("node"), salts.alias("salts"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self.salted = self.hot.count() > 0
        if self.salted:
            cached = (
                with_deg.join(F.broadcast(self.hot.withColumnRenamed("node", "src")), "src", "left")
                .withColumn("salt", F.pmod(F.xxhash64("dst"), F.coalesce(F.col("salts"), F.lit(1))).cast("int"))
                .drop("salts")
                .repartition(n, "src", "salt")
            )
        else:
            cached = with_deg.repartition(n, "src")
        self.edges = cached.persist(StorageLevel.MEMORY_AND_DISK)
        self.edges.count()
        with_deg.unpersist()
        self.partitions = n

    def sources(self) -> DataFrame:
        """Pages with at least one out-link."""
        return self.edges.select(F.col("src").alias("node")).distinct()

    def nodes(self) -> DataFrame:
        """Every page that is the source or destination of an edge."""
        return (
            self.edges.select(F.col("src").alias("node"))
            .union(self.edges.select(F.col("dst").alias("node")))
            .distinct()
        )

    def _joined(self, ranks: DataFrame) -> DataFrame:
        if not self.salted:
            return self.edges.join(ranks.hint("shuffle_hash"), self.edges.src == ranks.node)
        copies = F.coalesce(F.col("salts"), F.lit(1))
        salted = ranks.join(F.broadcast(self.hot), "node", "left").select(
            "node", "rank", F.explode(F.sequence(F.lit(0), copies - 1)).alias("rank_salt")
        )
        return self.edges.join(
            salted.hint("shuffle_hash"), (self.edges.src == salted.node) & (self.edges.salt == salted.rank_salt)
        )

    def step(self, ranks: DataFrame, damping: float, kept: DataFrame | None) -> DataFrame:
        """One round: each ranked page sends rank / out-degree along its links.

        ``kept`` has further rows of the sum: node, share and the rank ``before``.  Returns
        node, rank (null if the page received no share) and before.
        """
        shares = self._joined(ranks).select(
            F.col("dst").alias("node"), (F.col("rank") / F.col("out_degree")).alias("share"), F.lit(None).cast("double").alias("before")
        )
        return (
            (shares if kept is None else shares.unionAll(kept))
            .groupBy("node")
            .agg(F.sum("share").alias("received"), F.max("before").alias("before"))
            .select("node", (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"), "before")
        )

    def release(self) -> None:
        """Drop the cached edges."""
        self.edges.unpersist()
        self.hot.unpersist()


def _save_round(ranks: DataFrame, base: str, round_no: int) -> DataFrame:
    path = f"{base}/round={round_no}"
    ranks.write.parquet(path)
    return ranks.sparkSession.read.parquet(path)


def pagerank(
    edges: DataFrame,
    rounds: int,
    damping: float = DAMPING,
    keep_all_nodes: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Unnormalised PageRank: ``rank = (1 - d) + d * sum(rank_src / out_degree_src)``.

    Round 0 gives rank 1.0 to every page with an out-link.  By default only
    pages that receive a contribution in a round keep a rank, so pages with no
    in-link vanish after round 1 and sinks pass nothing on.  With
    ``keep_all_nodes`` every page of the graph starts at 1.0 and keeps a rank
    (``1 - d`` when nothing arrives).  Returns (node, rank).
    """
    return pagerank_run(edges, rounds, damping, keep_all_nodes, partitions).ranks


def pagerank_run(
    edges: DataFrame,
    rounds: int,
    damping: float = DAMPING,
    keep_all_nodes: bool = False,
    partitions: int | None = None,
    tolerance: float | None = None,
    save_every: int = 5,
) -> PageRankResult:
    """Run the recurrence for ``rounds`` rounds, or until stable if ``tolerance``
    is given: the first round that keeps the same set of ranked pages and
    moves no rank by more than ``tolerance`` ends the run (``rounds`` is then
    the cap).

    Rounds between saves stay one lazy plan: the ranks come out of the
    aggregation already partitioned by page, so the next round's join reuses
    that partitioning and each round costs a single shuffle.  Every
    ``save_every`` rounds, and at the end, the ranks are written to the shared
    folder, which bounds both the plan and the recomputation after a failure.
    In stable mode each round is cached by the one job that checks it.
    """
    spark: SparkSession = edges.sparkSession
    graph = _Graph(edges, partitions)
    base = run_dir(spark, "pagerank")
    cached: list[DataFrame] = []
    try:
        with _fixed_partitions(spark, graph.partitions):
            start = graph.nodes() if keep_all_nodes else graph.sources()
            ranks = _save_round(start.withColumn("rank", F.lit(1.0)), base, 0)
            # Pages that keep a rank whatever they receive get a share of 0.
            least = F.lit(0.0 if keep_all_nodes else None).cast("double").alias("share")
            kept = ranks.select("node", least, F.lit(None).cast("double").alias("before")) if keep_all_nodes else None
            done = 0
            saved = stable = False
            while done < rounds and not stable:
                if tolerance is not None:
                    # Old ranks go through the same sum, which saves joining them with the new ones.
                    kept = ranks.select("node", least, F.col("rank").alias("before"))
                moved = graph.step(ranks, damping, kept)
                done += 1
                saved = done % save_every == 0
                if saved:
                    moved = _save_round(moved, base, done)
                elif tolerance is not None:
                    moved = moved.persist(StorageLevel.MEMORY_AND_DISK)
                    cached.append(moved)
                stable = tolerance is not None and _is_stable(moved, tolerance)
                if saved:
                    for df in cached:
                        df.unpersist()
                    cached.clear()
                ranks = moved.where("rank IS NOT NULL").select("node", "rank")
            if done and not saved:
                ranks = _save_round(ranks, base, done)
        return PageRankResult(ranks, done)
    finally:
        for df in cached:
            df.unpersist()
        graph.release()


def _is_stable(moved: DataFrame, tolerance: float) -> bool:
    """Same ranked pages and no rank moved by more than ``tolerance``."""
    same = F.col("rank").isNotNull() & F.col("before").isNotNull()
    row = moved.agg(F.count_if(~same).alias("changed"), F.max(F.abs(F.col("rank") - F.col("before"))).alias("most")).first()
    return row["changed"] == 0 and (row["most"] or 0.0) <= tolerance
