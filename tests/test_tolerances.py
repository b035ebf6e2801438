"""Queries whose results are approximate, checked against their allowed error."""

import json
import math
import os

import numpy as np
import pytest
from metrospark.plans import  panel_jobs, report_stats


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_rate_quantiles_within_error(spark, folder):
    got = {r["year"]: r for r in report_stats.approx_rate_quantiles(spark, folder).collect()}
    rates = {}
    for r in panel_jobs.enriched_panel(spark, folder).filter("per_100k is not null").collect():
        rates.setdefault(r["year"], []).append(r["per_100k"])
    assert set(got) == set(rates)
    for year, values in rates.items():
        values.sort()
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[year][col]]
            assert positions, (year, col)
            assert min(abs(p - exact_pos) for p in positions) <= slack
