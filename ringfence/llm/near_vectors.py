"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours, first from vectors
on the same side of random planes.  In each round the neighbours of a vector
are compared with each other, since a neighbour's neighbour is likely to be one
too.  A list that fills up with links may miss others: its vector searches again
with a list twice as long, among vectors that it does not hang together with yet,
until no list is full.  The vectors that hang together through links are then compared in full, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ringfence.llm.group_links import linked_groups
from ringfence.operators.components import connected_components
from ringfence.session import ensure_checkpoint_dir

#: Lists take in links that rounding puts just below the threshold; the full comparison decides.
_SLACK = 1e-5
_FOUND = pa.schema([("u", pa.int64()), ("v", pa.int64()), ("similarity", pa.float32())])
_FOUND_SQL = "u long, v long, similarity float"


def near_vectors(vectors: DataFrame, threshold: float = 0.95, neighbours: int = 8, rounds: int = 2,
                 tables: int = 12, recall: float = 0.98, audit_rows: int = 512, max_repeats: int = 6) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is at least
    ``threshold``.  ``component_id`` is the smallest vec_id that links lead to and
    ``kept`` whether that is the vector itself.  Vectors that are null, empty,
    zero or hold null or non-finite components have no links, and vectors of
    different lengths are never linked.  Rows with a null vec_id are left out; of
    a repeated vec_id the least vector counts.

    Each search draws ``tables`` sets of planes, or as many more as it takes to put a
    pair at the threshold on the same side of one set with probability ``recall``.
    The search is then audited in two ways.  ``audit_rows`` vectors take part along with
    a copy turned away from them just as far as ``threshold`` allows, so lost links show even where
    real ones are rare.  And the links of ``audit_rows`` vectors are compared with those to
    all vectors.  While less than ``recall`` of a vector's links are found on average,
    among those with few links or those with many, further planes are drawn and the search
    goes on, at most ``max_repeats`` times.  If that is not enough, an error is raised.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    usable = rows.where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0))
    # Equal vectors are one item with a weight.
    items = usable.groupBy("embedding").agg(F.min("vec_id").alias("item"), F.count("*").alias("weight"))
    items = items.select("item", "weight", F.size("embedding").alias("size"), _packed("embedding").alias("payload")).checkpoint()
    probes = turned_copies(items, threshold, audit_rows).checkpoint()
    searched = items.select("item", "size", "payload").union(probes.select("probe", "size", "payload"))
    groups = searched.select("item", F.col("item").alias("group"))
    for repeat in range(max_repeats + 1):
        groups = _joined(searched, groups, threshold, neighbours, rounds, tables, recall, repeat)
        found = min(probe_recall(probes, groups), _recall(items, groups, threshold, audit_rows, neighbours))
        if found >= recall:
            break
    else:
        raise RuntimeError(f"only {found:.3f} of the links are found after {max_repeats} repeats; allow more tables or repeats")
    groups = groups.join(probes.select(F.col("probe").alias("item")), "item", "left_anti")
    several = groups.groupBy("group").count().where("count > 1").select("group")
    groups = groups.join(several, "group", "left_semi").select("item", "group").checkpoint()
    linked = linked_groups(groups, items.select("item", "weight", "payload"),
                           lambda one, two: cosine_links(one, two, threshold))
    same = usable.groupBy("embedding").agg(F.min("vec_id").alias("item"))
    members = usable.join(same, "embedding").select("vec_id", "item")
    classes = items.select("item", "weight").join(linked, "item", "left")
    links = members.join(classes, "item").select(
        "vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "item").alias("component_id"))
    return rows.select("vec_id").join(links, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


@F.pandas_udf(BinaryType())
def _packed(column):
    """Vectors as bytes of double-precision numbers."""
    return column.map(lambda vector: np.asarray(vector, dtype=np.float64).tobytes())


def _unit(payloads: list[bytes], dtype=np.float32) -> np.ndarray:
    """Vectors of one length, scaled to length 1."""
    vectors = np.frombuffer(b"".join(payloads), dtype=np.float64).reshape(len(payloads), -1)
    # First by the largest component, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(dtype)


def cosine_links(one: list[bytes], two: list[bytes], threshold: float) -> np.ndarray:
    """Whether each pair of vectors reaches the threshold, in double precision."""
    return _unit(one, np.float64) @ _unit(two, np.float64).T >= threshold


def choose_tables(threshold: float, planes: int, recall: float) -> int:
    """Sets of ``planes`` random planes of which one, with probability ``recall``, has a pair at ``threshold`` on one side."""
    share = (1 - math.acos(threshold) / math.pi)**planes
    return math.ceil(math.log(1 - recall) / math.log1p(-share)) if share < 1 else 1


def _joined(items: DataFrame, groups: DataFrame, threshold: float, neighbours: int, rounds: int, tables: int,
            recall: float, repeat: int) -> DataFrame:
    """``groups`` (item, group), joined where links are found between them.

    A link is missed only if better ones fill the lists of both its vectors.  Those
    vectors search again with lists twice as long, without the members of their own
    group, which by then holds all that filled their lists.
    """
    searching = items.join(groups, "item").select("item", "size", "payload", F.col("group").alias("team")).checkpoint()
    step = 0
    while searching.select("team").distinct().limit(2).count() > 1:
        planes = max(1, round(math.log2(max(2, searching.count()) / 16)))
        enough = max(tables, choose_tables(threshold, planes, recall))
        lists = _nearest(_same_side(searching, planes, enough, (repeat, step), neighbours), neighbours)
        for _ in range(rounds):
            lists = _nearest(lists.union(_neighbours_of_neighbours(lists, searching, neighbours)), neighbours)
        links = lists.where(F.col("similarity") >= threshold - _SLACK)
        edges = links.select(F.col("u").alias("src"), F.col("v").alias("dst")).union(
            groups.where("item <> group").select("item", "group"))
        components = connected_components(edges).select(F.col("node").alias("item"), "component")
        groups = groups.join(components, "item", "left").select(
            "item", F.coalesce("component", "group").alias("group")).checkpoint()
        full = links.groupBy(F.col("u").alias("item")).count().where(F.col("count") >= neighbours).select("item")
        searching = searching.drop("team").join(full, "item").join(groups, "item").withColumnRenamed("group", "team").checkpoint()
        step, neighbours = step + 1, 2 * neighbours
    return groups


def _same_side(items: DataFrame, planes: int, tables: int, seed: tuple[int, int], neighbours: int) -> DataFrame:
    """The nearest of the vectors that lie on the same side of ``planes`` random planes, for each table.

    Vectors sorted by a further projection are compared within runs of bounded length.
    """
    run = 256

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(sizes := batch.column(1).to_numpy()):
                own = batch.filter(pa.array(sizes == size))
                unit = _unit(own.column(2).to_pylist())
                normal = np.random.default_rng([*seed, int(size)]).normal(size=(int(size), tables * (planes + 1)))
                side = (unit @ normal.astype(np.float32)).reshape(len(unit), tables, planes + 1)
                bits = ((side[:, :, :planes] > 0) @ (1 << np.arange(planes, dtype=np.int64)))
                cell = (bits * tables + np.arange(tables)) * 65536 + int(size) % 65536
                yield pa.record_batch({
                    "item": pa.array(np.repeat(own.column(0).to_numpy(), tables)),
                    "cell": pa.array(cell.ravel()), "place": pa.array(side[:, :, planes].ravel())})

    placed = items.select("item", "size", "payload").mapInArrow(sides, "item long, cell long, place float")
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / run).alias("runs"), F.min("place").alias("low"),
                                       (F.max("place") - F.min("place")).alias("width"))
    # A full cell is cut by the place along one more direction, into few wide parts so that near vectors
    # seldom part; what is still too full is dealt out by chance, differently in each cell.
    wide = placed.join(cells, "cell").select("cell", "item", F.when((F.col("runs") == 1) | (F.col("width") == 0), 0).otherwise(
        F.floor((F.col("place") - F.col("low")) / F.col("width") * F.col("runs"))).cast("long").alias("part"))
    slots = wide.groupBy("cell", "part").agg(F.ceil(F.count("*") / (4 * run)).alias("slots"))
    cut = wide.join(slots, ["cell", "part"]).withColumn("slot", F.expr("pmod(xxhash64(item, cell), slots)"))
    vectors = cut.select("cell", "part", "slot", "item").join(items.select("item", "team", "payload"), "item")
    return _compare_within(vectors.select(F.xxhash64("cell", "part", "slot").alias("group"), "item", "team", "payload",
                                          F.lit(-2.0).cast("float").alias("worst")), neighbours)


def _neighbours_of_neighbours(lists: DataFrame, items: DataFrame, neighbours: int) -> DataFrame:
    """Pairs of vectors that have a neighbour in common and are nearer than what their lists hold."""
    both = lists.select(F.col("u").alias("group"), F.col("v").alias("item"), "similarity").union(
        lists.select(F.col("v").alias("group"), F.col("u").alias("item"), "similarity")).distinct()
    order = Window.partitionBy("group").orderBy(F.desc("similarity"), F.xxhash64("item"))
    near = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2 * neighbours)
    full = lists.groupBy("u").agg(F.when(F.count("*") >= neighbours, F.min("similarity")).otherwise(-2.0)
                                  .cast("float").alias("worst")).withColumnRenamed("u", "item")
    vectors = near.select("group", "item").join(items.select("item", "team", "payload").join(full, "item"), "item")
    return _compare_within(vectors.select("group", "item", "team", "payload", "worst"), neighbours)


def _compare_within(vectors: DataFrame, neighbours: int) -> DataFrame:
    """For each vector the nearest of its groups from other teams, if they beat the worst of its list."""
    packs = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        groups, items, teams = table["group"].to_numpy(), table["item"].to_numpy(), table["team"].to_numpy()
        payloads, worst = table["payload"].to_pylist(), table["worst"].to_numpy()
        found = [[], [], []]
        bounds = np.flatnonzero(np.diff(groups)) + 1
        for first, last in zip([0, *bounds.tolist()], [*bounds.tolist(), len(groups)]):
            if last - first < 2 or len({len(p) for p in payloads[first:last]}) > 1:
                continue
            unit = _unit(payloads[first:last])
            near = unit @ unit.T
            near[teams[first:last][:, None] == teams[first:last]] = -3
            count = min(neighbours, last - first - 1)
            best = np.argpartition(-near, count - 1, axis=1)[:, :count]
            value = np.take_along_axis(near, best, axis=1)
            row, column = np.nonzero(value > worst[first:last][:, None])
            found[0].append(items[first + row])
            found[1].append(items[first + best[row, column]])
            found[2].append(value[row, column])
        columns = [np.concatenate(c) if c else np.zeros(0) for c in found]
        return pa.table([pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int64, np.float32))], schema=_FOUND)

    return vectors.withColumn("pack", F.expr(f"pmod(xxhash64(group), {packs})")).groupBy("pack").applyInArrow(
        compare, _FOUND_SQL)


def _nearest(found: DataFrame, neighbours: int) -> DataFrame:
    """The nearest neighbours of each vector, each once."""
    once = found.groupBy("u", "v").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy("u").orderBy(F.desc("similarity"), F.xxhash64("v"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).drop("rank").checkpoint()


def turned_copies(items: DataFrame, threshold: float, rows: int) -> DataFrame:
    """(item, probe, size, payload): copies of some ``items``, each at a cosine of just ``threshold`` to its own.

    ``probe`` is the copy's own id, which no item has.
    """
    cosine = min(1.0, threshold + _SLACK)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = []
            for probe, payload in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                unit = _unit([payload], np.float64)[0]
                away = np.random.default_rng(probe % (1 << 63)).normal(size=len(unit))
                away -= (away @ unit) * unit
                length = np.linalg.norm(away) if len(unit) > 1 else 0.0
                turned.append((cosine * unit + (math.sqrt(1 - cosine**2) / length * away if length else 0)).tobytes())
            yield pa.record_batch([*batch.columns[:3], pa.array(turned, type=pa.binary())], names=batch.schema.names)

    chosen = items.orderBy(F.xxhash64("item", F.lit(2))).limit(rows).select(
        "item", F.xxhash64("item", F.lit("copy")).alias("probe"), "size", "payload")
    free = chosen.join(items.select(F.col("item").alias("probe")), "probe", "left_anti")
    return free.select("item", "probe", "size", "payload").mapInArrow(turn, "item long, probe long, size int, payload binary")


def probe_recall(probes: DataFrame, groups: DataFrame) -> float:
    """The share of ``probes`` (item, probe) that are in the group of their item."""
    own = groups.select(F.col("item").alias("probe"), F.col("group").alias("found"))
    both = probes.select("item", "probe").join(groups, "item").join(own, "probe")
    share = both.agg(F.avg((F.col("group") == F.col("found")).cast("double"))).first()[0]
    return 1.0 if share is None else share


def _recall(items: DataFrame, groups: DataFrame, threshold: float, audit_rows: int, few: int) -> float:
    """The share of a vector's links that stay within its group, on average over some vectors that have links.

    The links are found by comparing those vectors with all.  Vectors with up to
    ``few`` links and those with more are averaged apart, and the lower share counts.
    """
    placed = items.join(groups, "item", "left").select(
        "item", "size", "payload", F.coalesce("group", "item").alias("group"))
    sample = placed.orderBy(F.xxhash64("item", F.lit(1))).limit(audit_rows).toPandas()
    shared = items.sparkSession.sparkContext.broadcast(sample)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size, own in shared.value.groupby("size"):
                part = batch.filter(pa.array(sizes == size))
                if len(part):
                    links = cosine_links(list(own["payload"]), part.column("payload").to_pylist(), threshold)
                    links &= own["item"].to_numpy()[:, None] != part.column("item").to_numpy()
                    inside = links & (own["group"].to_numpy()[:, None] == part.column("group").to_numpy())
                    some = links.any(axis=1)
                    yield pa.record_batch({"item": pa.array(own["item"].to_numpy()[some]), "there": pa.array(links.sum(axis=1)[some]),
                                           "inside": pa.array(inside.sum(axis=1)[some])})

    audited = placed.mapInArrow(compare, "item long, there long, inside long").groupBy("item").agg(
        F.sum("there").alias("there"), F.sum("inside").alias("inside"))
    shares = audited.groupBy(F.col("there") <= few).agg(F.avg(F.col("inside") / F.col("there")).alias("share"))
    return min([row.share for row in shares.collect()], default=1.0)
