"""Connected components of a graph given as a table of edges.

Each pass first hangs the larger neighbours of a node on its smallest
neighbour, then the smaller ones, until every node hangs on the smallest node
of its component.  The number of passes grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringfence.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, max_passes: int = 100) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst), two columns of one integer type.

    The component is its smallest node.  Edges with a null end are left out; a
    node with an edge to itself only is a component of its own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where(
        "src is not null and dst is not null").distinct().checkpoint()
    loops = pairs.where("u = v").select("u")
    stars, before = pairs.where("u > v"), None
    for _ in range(max_passes):
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        stars = hung.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"the components did not settle in {max_passes} passes")
    roots = stars.select(F.col("v").alias("u")).union(loops).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.join(stars, "u", "left_anti").select(F.col("u").alias("node"), F.col("u").alias("component")))


def links_in_time(events: DataFrame, key: str, node: str, ts: str, seconds: int) -> DataFrame:
    """Edges (src, dst) that join all nodes whose ``events`` share a ``key`` at most ``seconds`` apart.

    Neighbours in time are enough: if two events are close, so are all between them.  Neighbours are
    found within spans of that length, and the last of one span is compared with the first of
    the next, so a key with very many events is spread over as many tasks as it has spans.
    """
    at = F.unix_micros(ts)
    spans = events.where(F.col(key).isNotNull() & F.col(node).isNotNull()).select(
        F.col(key).alias("key"), F.floor(at / (seconds * 1_000_000)).alias("span"), F.struct(at.alias("at"), F.col(node).alias("node")).alias("event"))
    order = Window.partitionBy("key", "span").orderBy("event")
    inside = spans.select(F.lag("event.node").over(order).alias("src"), F.col("event.node").alias("dst")).where("src is not null")
    ends = spans.groupBy("key", "span").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    across = ends.select("key", F.col("span") + 1, "last").toDF("key", "span", "before").join(ends, ["key", "span"]).where(
        F.col("first.at") - F.col("before.at") <= seconds * 1_000_000)
    return inside.union(across.select("before.node", "first.node")).where("src <> dst").distinct()
