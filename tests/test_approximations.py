"""Approximate monitoring queries stay within their stated error of the exact values."""

from __future__ import annotations

import math

from ringfence.plans import predictions
from ringfence.plans.oracles import reference_sql
from tests.compare import duckdb_views


def test_binned_roc_area_is_within_a_hundredth(spark, data_root):
    for name in ("odd", "sf0.01"):
        folder = f"{data_root}/{name}"
        exact = duckdb_views(folder).execute(reference_sql("roc_auc")).fetchone()
        approx = predictions.roc_auc_binned(spark, folder).first()
        assert approx["n_rows"] == exact[0]
        assert abs(approx["auc_roc_approx"] - exact[2]) <= 0.01


def test_quantiles_are_within_the_rank_tolerance(spark, medium):
    con = duckdb_views(medium)
    rows = predictions.score_quantiles(spark, medium).collect()
    for r in rows:
        values = [v for (v,) in con.execute(
            "SELECT probability FROM (SELECT DISTINCT * FROM prediction_log) "
            "WHERE probability IS NOT NULL AND model_version = ? ORDER BY probability",
            [r["model_version"]]).fetchall()]
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            target = max(1, math.ceil(q * n))
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (r["model_version"], q)
