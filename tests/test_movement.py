"""Worked cases of the jobs on companies, inventors and changes over time.  All rows are
made up."""

import math

import pytest
from pyspark.sql import functions as F
from metrospark.operators.companies import company_profiles, record_owners
from metrospark.operators.filings import filing_year_trend
from metrospark.operators.movement import inventor_moves
from metrospark.operators.rankings import numbered
from metrospark.operators.scope import scope_candidates


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_numbers_follow_the_order_over_many_tasks(spark):
    table = spark.range(5000).repartition(16).select("id", (F.col("id") % 7).alias("n"))
    got = {r.id: r.place for r in numbered(table, [F.desc("n"), F.col("id")], "place").collect()}
    want = sorted(range(5000), key=lambda i: (-(i % 7), i))
    assert got == {i: k for k, i in enumerate(want, 1)}
    assert numbered(table.filter("false"), [F.col("id")], "place").count() == 0


def test_a_missing_name_leaves_a_record_without_owner(spark):
    records = [("1", ["b", "a"]), ("2", [None, "a"]), ("3", []), ("4", None), ("5", [""])]
    assert rows(record_owners(spark.createDataFrame(records, "patent_id string, assignee_organizations array<string>"))) == [("1", "a")]


def test_spellings_of_a_company(spark):
    counts = [
        (2000, "Space", "Acme, Inc.", 2),
        (2001, "Aviation", "ACME INC", 2),
        (2001, "Aviation", " acme inc", 1),
        (1999, "Space", "Élan", 5),
        (1999, "Space", "élan", 1),
        (1999, "Space", "--", 9),
        (1999, "Space", "(unassigned)", 9),
    ]
    owners = [("A", "Region A", "acme  inc", 0.5), ("B", "Region B", "Acme Inc", 0.25), ("B", "Region B", "ACME-INC", 0.25)]
    got = company_profiles(
        spark.createDataFrame(counts, "year int, category string, owner string, records long"),
        spark.createDataFrame(owners, "region_id string, region_name string, owner string, value double"),
    )
    assert rows(got) == [
        ("ACME INC", 3, 3, 2, 2, 2000, 2001, 2001, "A", "Region A"),
        ("Élan", 2, 0, 6, 1, 1999, 1999, 1999, None, None),
    ]


def test_expected_grants(spark):
    # Filed in 2020: one grant at once and one after a year; in 2021 as many at once.
    granted = [(2020, 2020, "Space"), (2021, 2020, "Space"), (2021, 2021, "Space"), (2021, 2021, "Aviation"), (2019, 2021, "Space")]
    got = filing_year_trend(spark.createDataFrame(granted, "year int, filed int, category string"), 1976, 2021)
    assert rows(got) == [(2020, "Space", 2, 2.0), (2021, "Aviation", 1, 1.0), (2021, "Space", 1, 2.0)]
    # Nothing was granted in the year of filing, so the growth from there is unknown.
    late = spark.createDataFrame([(2020, 2019, "Space"), (2021, 2021, "Space")], "year int, filed int, category string")
    assert rows(filing_year_trend(late, 1976, 2021)) == [(2019, "Space", 1, 1.0), (2021, "Space", 1, None)]


def test_moves_of_inventors(spark):
    placed = [
        ("i", "1", 2000, ["A"]),
        ("i", "2", 2001, ["A", "B"]),  # a tie goes to A
        ("i", "3", 2003, ["B"]),
        ("i", "4", 2004, None),
        ("i", "5", 2005, ["A"]),
        ("i", "5", 2005, ["B"]),
        ("i", "6", 2005, ["A"]),
        ("j", "3", 2003, ["B"]),
    ]
    table = spark.createDataFrame(placed, "inventor_id string, patent_id string, year int, region_ids array<string>")
    names = spark.createDataFrame([("A", "Region A"), ("B", "Region B")], "region_id string, region_name string")
    want = [("A", "B", 2003, "Region A", "Region B", 1), ("B", "A", 2005, "Region B", "Region A", 1)]
    assert rows(inventor_moves(table, names)) == want
    assert rows(inventor_moves(table.union(table), names)) == want


def test_classes_near_the_scope(spark):
    cpc = [("1", "B64", "B64C"), ("1", "F02", "F02K"), ("1", "F02", "F02K"), ("2", "F02", "F02K"), ("3", "A01", "A01B"), ("9", "F02", "F02K")]
    table = spark.createDataFrame(cpc, "patent_id string, subsection_id string, group_id string")
    patents = spark.createDataFrame([("1",), ("2",), ("3",), ("4",)], "patent_id string")
    got = {r[0]: r[1:] for r in rows(scope_candidates(table, patents))}
    assert got == {"A01B": (1, 0, 1, 0.0, 0.0), "F02K": (2, 1, 1, 50.0, pytest.approx(1.5))}
    outside = {r[0]: r[-1] for r in rows(scope_candidates(table, patents.filter("patent_id > '1'")))}
    assert outside == {"A01B": None, "F02K": None}
    assert scope_candidates(table, patents.filter("false")).count() == 0
