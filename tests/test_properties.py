"""Properties that must hold for any input, checked on generated panels."""

from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metrospark.operators import growth
from metrospark.operators.attribution import exact_reciprocal_sum
from metrospark.operators.concentration import concentration

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

panel_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C", "D", "E", "F", "G"]),
        st.sampled_from([2000, 2001, 2002]),
        st.integers(min_value=0, max_value=50).map(float),
        st.sampled_from(["X", "Y", "Z"]),
    ),
    min_size=1,
    max_size=40,
)

SCHEMA = "region_id string, year int, value double, class_label string"


def _panel(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("region_name", F.col("region_id"))


@SETTINGS
@given(rows=panel_rows)
def test_hhi_bounds(spark, rows):
    df = _panel(spark, rows)
    n_pos = {r["year"]: r["n"] for r in df.filter("value > 0").groupBy("year").agg(F.count("*").alias("n")).collect()}
    for r in concentration(df).collect():
        assert 1.0 / n_pos[r["year"]] - 1e-12 <= r["hhi"] <= 1.0 + 1e-12
        assert 0.0 < r["top5_share"] <= 100.0 + 1e-9


@SETTINGS
@given(rows=panel_rows)
def test_shift_share_identity(spark, rows):
    df = _panel(spark, rows)
    out = {r["region_id"]: r for r in growth.shift_share(df, 2000, 2002, 100).collect()}
    cells = {}
    for region, year, value, cls in rows:
        s, e = cells.get((region, cls), (0.0, 0.0))
        if year == 2000:
            s += value
        elif year == 2002:
            e += value
        cells[(region, cls)] = (s, e)
    tot_s = sum(s for s, _ in cells.values())
    cls_s = {}
    for (_, cls), (s, _) in cells.items():
        cls_s[cls] = cls_s.get(cls, 0.0) + s
    for region, r in out.items():
        if tot_s == 0 or any(cls_s[c] == 0 for (reg, c) in cells if reg == region):
            continue  # undefined national or class growth makes parts NULL
        zero_start = sum(e for (reg, _), (s, e) in cells.items() if reg == region and s == 0)
        gap = r["actual_change"] - (r["ns"] + r["im"] + r["cs"])
        assert abs(gap - zero_start) <= 0.2 + 1e-9


def _half_even(x: Fraction, digits: int) -> float:
    """Exact round half to even of a rational number."""
    exact = x * 10**digits
    floor = exact.numerator // exact.denominator
    rest = exact - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        floor += 1
    return float(Decimal(floor) / Decimal(10**digits))


@SETTINGS
@given(
    groups=st.lists(
        st.tuples(st.sampled_from(["g", "h", "k"]), st.integers(min_value=1, max_value=64)),
        min_size=1,
        max_size=120,
    )
)
def test_reciprocal_sums_round_exactly(spark, groups):
    df = spark.createDataFrame(groups, "g string, n long")
    got = {r["g"]: r["value"] for r in exact_reciprocal_sum(df, ["g"], "n", 3).collect()}
    want = {}
    for g, n in groups:
        want[g] = want.get(g, Fraction(0)) + Fraction(1, n)
    assert got == {g: _half_even(v, 3) for g, v in want.items()}


def test_rounding_helper_matches_decimal():
    assert _half_even(Fraction(1, 16), 3) == 0.062
    assert _half_even(Fraction(127, 2000), 3) == float(Decimal("0.0635").quantize(Decimal("0.001"), ROUND_HALF_EVEN))
