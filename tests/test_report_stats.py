"""Report figures agree with the queries they summarise; the regression agrees
with a direct least-squares solution."""

import math

import numpy as np
import pytest

from metrospark.plans import panel_jobs, report_stats


def test_regression_matches_least_squares(spark, sf001):
    got = {r["term"]: r for r in report_stats.patenting_predictors(spark, sf001).collect()}
    feats = report_stats.region_features(spark, sf001).collect()
    y = np.array([math.log1p(r["patents"]) for r in feats])
    x = np.array(
        [
            [
                math.log(r["population"]),
                math.log(r["population"] / (r["aland"] / 1e6)),
                math.log1p(r["awater"] / 1e6),
                r["metro"],
                1.0,
            ]
            for r in feats
        ]
    )
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    terms = report_stats.PREDICTORS + ["intercept"]
    for term, b in zip(terms, beta):
        assert got[term]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-8)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert got["intercept"]["r2"] == pytest.approx(r2, rel=1e-6)
    assert got["intercept"]["n"] == len(feats)


def test_headline_figures_agree_with_queries(spark, sf001):
    figs = {}
    for r in report_stats.report_headline_stats(spark, sf001).collect():
        figs.setdefault(r["figure"], []).append((r["subject"], r["value"]))
    prof = panel_jobs.panel_profile(spark, sf001).first()
    peak = panel_jobs.peak_year(spark, sf001).first()
    assert figs["first_year"] == [(None, prof["first_year"])]
    assert figs["rows"] == [(None, prof["rows"])]
    assert figs["total"] == [(None, peak["total"])]
    assert figs["peak_year"] == [(None, peak["peak_year"])]
    conc = {r["year"]: r for r in panel_jobs.concentration(spark, sf001).collect()}
    for subject, value in figs["hhi"]:
        assert value == pytest.approx(conc[int(subject)]["hhi"])
    top10 = panel_jobs.top_share_overall(spark, sf001).first()
    assert figs["top10_share"] == [(None, top10["top10_share"])]
    leader = panel_jobs.leaders_overall(spark, sf001, 1).first()
    assert figs["leader_total"] == [(leader["region_name"], leader["value"])]
    growth = panel_jobs.growth_table(spark, sf001).collect()
    assert figs["fastest_growth"][0][1] == max(r["cagr"] for r in growth)
    assert figs["slowest_growth"][0][1] == min(r["cagr"] for r in growth)
    pc = panel_jobs.per_capita_leaders(spark, sf001).filter("rank = 1").first()
    assert figs["per_100k_leader"] == [(pc["region_name"], pc["per_100k"])]
    ss = panel_jobs.shift_share(spark, sf001).collect()
    assert figs["largest_competitive_loss"][0][1] == min(r["cs"] for r in ss)
    assert figs["largest_competitive_gain"][0][1] == max(r["cs"] for r in ss)
