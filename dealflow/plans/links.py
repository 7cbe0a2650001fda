"""Jobs over the page link list (``link_lines``: one ``src,dst`` line per link)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import graph
from dealflow.operators.relational import top_k
from dealflow.session import read_table
from dealflow.sources.files import read_lines

LINKS = "link_lines"


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed (src, dst) links of ``data_dir``, repeats kept."""
    return graph.parse_edges(read_table(spark, data_dir, LINKS))


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges (src, dst)."""
    return graph.distinct_edges(links(spark, data_dir))


def link_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linking page: sorted distinct destinations and their number."""
    return graph.adjacency(links(spark, data_dir))


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct out- and in-links of every page: (node, out_degree, in_degree)."""
    return graph.degrees(links(spark, data_dir))


def edge_file_pagerank(
    spark: SparkSession, data_dir: str | None = None, rounds: int = 10, text_path: str | None = None
) -> DataFrame:
    """Unnormalised PageRank after ``rounds`` rounds: (node, rank).

    Links come from ``data_dir``, or from the ``src,dst`` lines of ``text_path``.
    """
    edges = graph.parse_edges(read_lines(spark, text_path)) if text_path else links(spark, data_dir)
    return graph.pagerank(edges, rounds)


def pagerank_keep_all_nodes(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """PageRank that keeps every page, 0.15 for pages nothing links to."""
    return graph.pagerank(links(spark, data_dir), rounds, keep_all_nodes=True)


def top_ranked_pages(spark: SparkSession, data_dir: str, rounds: int = 10, k: int = 20) -> DataFrame:
    """The k highest-ranked pages after ``rounds`` rounds: (node, rank, position)."""
    ranks = graph.pagerank(links(spark, data_dir), rounds)
    return top_k(ranks, [F.col("rank").desc(), F.col("node").asc()], k, rank="position")


def page_click_depth(spark: SparkSession, data_dir: str, start: str = "home") -> DataFrame:
    """Fewest clicks from page ``start`` to every page, null where no path leads:
    (node, depth)."""
    return graph.click_depths(links(spark, data_dir), start)


def pagerank_until_stable(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-6, max_rounds: int = 100
) -> DataFrame:
    """PageRank repeated until a round keeps the ranked pages and moves no rank by
    more than ``tolerance`` (at most ``max_rounds``): (node, rank, rounds)."""
    run = graph.pagerank_run(links(spark, data_dir), max_rounds, tolerance=tolerance)
    return run.ranks.withColumn("rounds", F.lit(run.rounds).cast("int"))


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly the pages around each page are linked: (node, neighbours, triangles, clustering)."""
    return graph.triangles(links(spark, data_dir))


def linked_page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of pages with a way from every page to every other and back: (node, group_id, pages)."""
    return graph.mutual_groups(links(spark, data_dir))


# Reference SQL (DuckDB).  A comma split; lines with fewer than two fields drop.
EDGES_CTE = """
WITH parts AS (SELECT string_split(value, ',') AS p FROM link_lines),
edges AS (SELECT DISTINCT p[1] AS src, p[2] AS dst FROM parts WHERE len(p) >= 2)"""

DISTINCT_LINKS_SQL = EDGES_CTE + """
SELECT src, dst FROM edges
"""

ADJACENCY_SQL = EDGES_CTE + """
SELECT src, list_sort(list(dst)) AS dsts, count(*)::INTEGER AS out_degree
FROM edges GROUP BY src
"""

DEGREES_SQL = EDGES_CTE + """
, ends AS (SELECT src AS node, 1 AS o, 0 AS i FROM edges
           UNION ALL SELECT dst AS node, 0 AS o, 1 AS i FROM edges)
SELECT node, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree
FROM ends GROUP BY node
"""


def _pagerank_sql(rounds: int, keep_all_nodes: bool) -> str:
    """PageRank as one CTE per round (DuckDB)."""
    parts = [EDGES_CTE, ", deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src)"]
    if keep_all_nodes:
        parts.append(", nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)")
        parts.append(", r0 AS (SELECT node, 1.0::DOUBLE AS rank FROM nodes)")
    else:
        parts.append(", r0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM edges)")
    for i in range(1, rounds + 1):
        recv = (
            f"SELECT e.dst AS node, sum(r.rank / g.d) AS s FROM edges e "
            f"JOIN deg g ON e.src = g.src JOIN r{i - 1} r ON r.node = e.src GROUP BY e.dst"
        )
        if keep_all_nodes:
            parts.append(
                f", r{i} AS (SELECT n.node, 0.15 + 0.85 * coalesce(x.s, 0.0) AS rank "
                f"FROM nodes n LEFT JOIN ({recv}) x ON n.node = x.node)"
            )
        else:
            parts.append(f", r{i} AS (SELECT node, 0.15 + 0.85 * s AS rank FROM ({recv}))")
    parts.append(f"\nSELECT node, rank FROM r{rounds}")
    return "\n".join(parts)


PAGERANK_10_ROUNDS_SQL = _pagerank_sql(10, keep_all_nodes=False)
PAGERANK_ALL_NODES_10_ROUNDS_SQL = _pagerank_sql(10, keep_all_nodes=True)

CLICK_DEPTH_SQL = EDGES_CTE.replace("WITH", "WITH RECURSIVE", 1) + """
, nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
walk AS (
  SELECT node, 0 AS depth FROM nodes WHERE node = 'home'
  UNION SELECT dst, depth + 1 FROM walk JOIN edges ON node = src WHERE depth < 60)
SELECT node, min(depth)::INTEGER AS depth FROM nodes LEFT JOIN walk USING (node) GROUP BY node
"""

TOP_20_PAGES_AFTER_10_ROUNDS_SQL = f"""
SELECT node, rank, position::INTEGER AS position FROM (
  SELECT node, rank, row_number() OVER (ORDER BY rank DESC, node) AS position
  FROM ({PAGERANK_10_ROUNDS_SQL}))
WHERE position <= 20
"""

TRIANGLES_SQL = EDGES_CTE + """
, nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
n AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
d AS (SELECT a AS node, count(*) AS neighbours FROM n GROUP BY a),
t AS (SELECT x.a AS node, count(*) AS triangles FROM n x JOIN n y ON x.a = y.a AND x.b < y.b
      JOIN n z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT node, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
  CASE WHEN neighbours > 1 THEN 2 * coalesce(triangles, 0) / (neighbours * (neighbours - 1)) END AS clustering
FROM nodes LEFT JOIN d USING (node) LEFT JOIN t USING (node)
"""
