"""Links between the members of groups, counted block by block.

A group is split into blocks of bounded size and each pair of blocks is
compared in one place, so a group of any size spreads over many tasks.  No
pairs are returned: each member gets its number of links and the smallest member
that it hangs together with in the block pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringfence.operators.components import connected_components

_SCHEMA = pa.schema([("item", pa.int64()), ("root", pa.int64()), ("n_links", pa.int64())])


def linked_groups(groups: DataFrame, payloads: DataFrame, linked: Callable[[list[bytes], list[bytes]], np.ndarray],
                  block: int = 1024) -> DataFrame:
    """(item, component, n_links) of the members of ``groups`` (item, group) that have a link.

    ``payloads`` (item, weight, payload) gives what is compared; ``linked`` takes
    two lists of payloads and returns a matrix of truth values.  ``n_links`` sums
    the weights of the linked members.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = groups.join(sizes, "group").withColumn("own", F.expr("int(pmod(xxhash64(item), blocks))"))
    packs = max(1, groups.count() // block)
    pairs = placed.join(payloads, "item").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    # Groups of one block share a task; each pair of blocks of a larger group has its own.
    keyed = pairs.select(
        "group", "item", "weight", "payload", (F.col("own") == low).alias("first"), (low == high).alias("same"),
        F.when(F.col("blocks") == 1, F.expr(f"pmod(xxhash64(group), {packs})")).otherwise(
            F.xxhash64("group", low, high)).alias("pack"))

    def compare(table: pa.Table) -> pa.Table:
        out = []
        table = table.sort_by("group")
        groups = table["group"].to_numpy()
        bounds = np.flatnonzero(np.diff(groups)) + 1
        for first, last in zip([0, *bounds.tolist()], [*bounds.tolist(), len(groups)]):
            part = table.slice(first, last - first)
            out.append(_compare(part, linked))
        return pa.concat_tables(out)

    compared = keyed.groupBy("pack").applyInArrow(compare, "item long, root long, n_links long").checkpoint()
    counts = compared.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(compared.select(F.col("item").alias("src"), F.col("root").alias("dst")))
    return counts.join(components.withColumnRenamed("node", "item"), "item")


def _compare(table: pa.Table, linked: Callable[[list[bytes], list[bytes]], np.ndarray]) -> pa.Table:
    """The members of one block, or of two different blocks, that have a link."""
    items, weights = table["item"].to_numpy(), table["weight"].to_numpy()
    payloads, first = table["payload"].to_pylist(), table["first"].to_numpy()
    n = len(items)
    links = np.zeros((n, n), dtype=bool)
    if table["same"][0].as_py():
        links = linked(payloads, payloads)
        np.fill_diagonal(links, False)
    elif first.any() and not first.all():
        one, two = np.flatnonzero(first), np.flatnonzero(~first)
        across = linked([payloads[i] for i in one], [payloads[i] for i in two])
        links[np.ix_(one, two)] = across
        links[np.ix_(two, one)] = across.T
    roots = items.copy()
    while True:
        lower = np.minimum(roots, np.where(links, roots, np.iinfo(np.int64).max).min(axis=1))
        if (lower == roots).all():
            break
        roots = lower
    some = links.any(axis=1)
    return pa.table([items[some], roots[some], (links @ weights)[some]], schema=_SCHEMA)
