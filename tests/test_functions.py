from pyspark.sql import functions as F

from metrospark.functions import (
    code_to_region_id,
    coerce_count,
    first_owner,
    html_cell_text,
    is_digit_code,
    normalize_name,
    pad_code,
    round_exact_half_even,
    round_half_even,
    safe_ratio,
    space_or_aviation,
    year_prefix,
)


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_normalize_name_keeps_accents_as_separators(spark):
    assert _one(spark, normalize_name, "Cañon City, CO", "string") == "CA ON CITY CO"
    assert _one(spark, normalize_name, "  alpha--beta,  xx ", "string") == "ALPHA BETA XX"


def test_coerce_count(spark):
    cases = {"1,234": 1234.0, "-": 0.0, "": 0.0, "NaN": 0.0, None: 0.0, " 7 ": 7.0, "n/a": 0.0, "1d": 0.0, "0": 0.0}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["c"] for r in df.select("v", coerce_count("v").alias("c")).collect()}
    assert got == cases


def test_region_codes(spark):
    df = spark.createDataFrame([("141410",), ("777",), (" 12345 ",), ("-- Subtotal --",), ("123\n",)], "v string")
    rows = df.select("v", code_to_region_id("v").alias("id"), is_digit_code("v").alias("ok")).collect()
    got = {r["v"]: (r["id"], r["ok"]) for r in rows}
    assert got["141410"] == ("41410", True)
    assert got["777"] == ("00777", True)
    assert got[" 12345 "] == ("12345", True)
    assert got["-- Subtotal --"][1] is False
    assert got["123\n"][1] is True  # trailing white space is trimmed first
    assert _one(spark, pad_code, "1234567", "string") == "1234567"  # never truncated


def test_first_owner_and_category(spark):
    rows = [
        (["Zed", "Acme"], "Acme"),
        (["Zed", ""], "(unassigned)"),
        (["Zed", None], "(unassigned)"),
        ([], "(unassigned)"),
        (None, "(unassigned)"),
    ]
    df = spark.createDataFrame(
        [([{"name": n} for n in names] if names is not None else None, want) for names, want in rows],
        "a array<struct<name:string>>, want string",
    )
    for r in df.select(first_owner("a").alias("got"), "want").collect():
        assert r["got"] == r["want"]
    codes = spark.createDataFrame(
        [([{"code": "B64C1"}, {"code": "B64G1"}], "Space"), ([{"code": "B64C1"}], "Aviation")],
        "c array<struct<code:string>>, want string",
    )
    for r in codes.select(space_or_aviation("c").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_rounding_half_even(spark):
    assert _one(spark, lambda c: round_half_even(c, 3), 0.0625, "double") == 0.062
    assert _one(spark, lambda c: round_half_even(c, 1), 0.25, "double") == 0.2
    # 3 x 1/48 is exactly 0.0625; the double sum is not, the rounding still sees a tie
    third = 3 * (1 / 48)
    df = spark.createDataFrame([(0, third)], "i long, f double")
    assert df.select(round_exact_half_even("i", "f", 3).alias("r")).first()["r"] == 0.062
    df = spark.createDataFrame([(2, 0.0635)], "i long, f double")
    assert df.select(round_exact_half_even("i", "f", 3).alias("r")).first()["r"] == 2.064


def test_safe_ratio_and_year(spark):
    df = spark.createDataFrame([(1.0, 0.0, 20170815, "2017-08-15")], "a double, b double, g long, d string")
    r = df.select(safe_ratio("a", "b").alias("q"), year_prefix("g").alias("y1"), year_prefix("d").alias("y2")).first()
    assert r["q"] is None and r["y1"] == 2017 and r["y2"] == 2017


def test_html_cell_text(spark):
    assert _one(spark, html_cell_text, "<b> A &amp;lt; B &amp; C </b>", "string") == "A &lt; B & C"
    assert _one(spark, html_cell_text, None, "string") == ""
