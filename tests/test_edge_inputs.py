"""Inputs that the delivered tables rarely hold; all values here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from ringfence.operators.monitoring import population_stability
from ringfence.operators.preprocessing import fit_vocabulary
from ringfence.plans.extract import CSV_OPTIONS, applications, read_csv
from ringfence.schema import EXTRACT_COLUMN_NAMES


def test_files_with_different_header_orders_are_read_by_their_own_header(spark, odd):
    rows = applications(spark, odd).select(*EXTRACT_COLUMN_NAMES).persist()
    path = tempfile.mkdtemp()
    half = F.pmod("application_id", F.lit(2)) == 0
    rows.where(half).write.mode("append").options(**CSV_OPTIONS).csv(path)
    rows.where(~half).select(*reversed(EXTRACT_COLUMN_NAMES)).write.mode("append").options(**CSV_OPTIONS).csv(path)
    again = read_csv(spark, path)
    assert again.count() == rows.count()
    assert again.exceptAll(rows).count() == 0


def test_values_with_one_prefix_are_ranked_in_order(spark):
    values = [f"Mozilla/5.0 {i:04d}" for i in range(500)]
    rows = spark.createDataFrame([(v,) for v in reversed(values)], "browser string")
    codes = {r["value"]: r["code"] for r in fit_vocabulary(rows, ["browser"]).collect()}
    assert codes == {v: i for i, v in enumerate(values)}


def test_population_stability_by_hand(spark):
    day = dt.date(2026, 3, 1)
    served = spark.createDataFrame([("a", day, 10), ("a", day, 30), ("b", day, 30)], "v string, day date, fraud_score int")
    expected = spark.createDataFrame([("a", s) for s in (10, 30, 40, 50)], "v string, fraud_score int")
    rows = {r["v"]: r for r in population_stability(served, expected, "v", "day").collect()}
    assert math.isclose(rows["a"]["psi"], 0.25 * math.log(2) - 0.25 * math.log(2 / 3), rel_tol=1e-9)
    assert rows["b"]["psi"] is None and rows["b"]["training_rows"] == 0
