"""Running counters against plain Python.  All events are made up for the tests."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from ringfence.operators import counters

START = datetime.datetime(2026, 1, 5)


def _events(spark, count):
    choose = random.Random(7)
    rows = [(i, START + datetime.timedelta(seconds=choose.randrange(0, 7200, 30)), choose.choice(["a", "a", "b", f"d{i % 50}", None]),
             choose.choice([f"p{choose.randrange(30)}", None])) for i in range(count)]
    return rows, spark.createDataFrame(rows, "id long, ts timestamp, device string, person string")


@pytest.mark.parametrize("large", [0, 100, 10**9])
def test_keys_of_any_size_are_counted_alike(spark, monkeypatch, large):
    monkeypatch.setattr(counters, "LARGE_GROUP_ROWS", large)
    rows, events = _events(spark, 600)
    expected, seen, people = {}, {}, {}
    for i, _, device, person in sorted(rows, key=lambda row: (row[1], row[0])):
        if device is None:
            expected[i] = None, None
            continue
        seen[device] = seen.get(device, 0) + 1
        people.setdefault(device, set()).update({person} - {None})
        expected[i] = seen[device], len(people[device] - {person})
    reuse = {r.id: r.n for r in counters.running_count(events, "device", "ts", "id", "n").collect()}
    shared = {r.id: r.n for r in counters.distinct_so_far(events, "device", "person", "ts", "id", "n").collect()}
    assert {i: (reuse[i], shared[i]) for i in reuse} == expected and len(shared) == len(rows)


def test_few_bytes_are_shuffled_for_an_event(spark):
    """Most keys have few rows, which need to meet once only."""
    def written() -> int:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_"))

    events = spark.range(200_000).select("id", F.timestamp_seconds(F.xxhash64("id") % 10**6 + 10**9).alias("ts"),
                                         F.md5((F.col("id") % 50_000).cast("string")).alias("device"), F.md5(F.col("id").cast("string")).alias("person"))
    before = written()
    counters.distinct_so_far(events, "device", "person", "ts", "id", "n").agg(F.sum("n")).collect()
    assert written() - before < 200_000 * 150
