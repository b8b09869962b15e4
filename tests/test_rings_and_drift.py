"""Rings of applicants against a plain union-find, and distances between distributions.

All devices, addresses and requests here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq

from ringfence.operators.components import connected_components, links_in_time
from ringfence.operators.monitoring import distribution_distances
from ringfence.plans import intake, requests


def test_rings_equal_a_plain_union_find(spark, medium):
    log = {row["application_id"]: row for row in pq.read_table(os.path.join(medium, "application_log.parquet")).to_pylist()}
    root = {row["national_id"]: row["national_id"] for row in log.values()}

    def find(person):
        while root[person] != person:
            person = root[person]
        return person

    seen = defaultdict(list)
    for row in log.values():
        if row["device_id"]:
            seen["device", row["device_id"]].append((row["ts"], row["national_id"]))
        address = (row["ip_address"] or "").split(".")
        if row["ip_address"] and not (address[0] == "100" and 64 <= int(address[1]) < 128):
            seen["address", row["ip_address"]].append((row["ts"], row["national_id"]))
    for events in seen.values():
        events.sort()
        for (before, a), (after, b) in zip(events, events[1:]):
            if (after - before).total_seconds() <= 3600:
                root[find(a)] = find(b)
    groups = defaultdict(set)
    for person in root:
        groups[find(person)].add(hashlib.sha256(person.encode()).hexdigest()[:16])
    expected = {min(own): len(own) for own in groups.values() if len(own) > 1}
    found = intake.device_ring_components(spark, medium).collect()
    assert {row["ring_id"]: row["applicants"] for row in found} == expected and len(expected) > 10
    assert all(row["fraud_share"] == (row["fraud_applications"] / row["applications"] if row["applications"] else None) for row in found)


def test_links_reach_exactly_one_hour_and_across_spans(spark):
    rows = [("a", 1, 0), ("a", 2, 3600), ("a", 3, 7201), ("b", 4, 3599), ("b", 5, 3601), ("b", 5, 3602), (None, 6, 0), (None, 7, 0)]
    hot = [("hot", 100 + i, i * 60) for i in range(2000)]
    events = spark.createDataFrame(rows + hot, "k string, n long, s long").selectExpr("k", "n", "timestamp_seconds(s) as ts")
    found = connected_components(links_in_time(events, "k", "n", "ts", 3600)).collect()
    groups = defaultdict(set)
    for row in found:
        groups[row["component"]].add(row["node"])
    assert sorted(map(sorted, groups.values())) == [[1, 2], [4, 5], list(range(100, 2100))]


def test_distances_of_worked_examples_ties_and_gaps(spark):
    nan = float("nan")
    choose = random.Random(2)
    before = [(1.0, "x", 5.0, None, choose.choice([1.0, 2.5, -0.0])), (2.0, "x", 5.0, None, 7.0), (3.0, "y", 5.0, None, nan), (4.0, None, 5.0, None, 0.0)]
    after = [(3.0, "z", 5.0, "q", 1.0), (4.0, "z", 5.0, "q", None)]
    schema = "a double, b string, c double, d string, e double"
    found = {row["feature"]: tuple(row)[1:] for row in distribution_distances(
        spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), ["a", "c", "e"], ["b", "d"]).collect()}
    assert found["a"] == (0, 0, 0.5) and found["c"] == (0, 0, 0) and found["b"] == (0.25, 0, 1) and found["d"] == (1, 0, None)

    def share(values, x):
        kept = [v for v in values if v is not None and not math.isnan(v)]
        return sum(v <= x for v in kept) / len(kept)

    e = [[row[4] for row in side] for side in (before, after)]
    assert found["e"] == (0.25, 0.5, max(abs(share(e[0], x) - share(e[1], x)) for x in (0, 1, 2.5, 7)))


def test_drift_covers_every_shared_feature(spark, small):
    found = requests.feature_drift(spark, small).collect()
    assert len(found) == 30 and all(0 <= row["distance"] <= 1 for row in found)
