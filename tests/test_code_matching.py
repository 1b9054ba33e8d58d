"""Prefix and range matching of code anchors, on rows made up for the test."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st

from phenoanchor.operators import code_matching
from phenoanchor.operators.code_matching import range_prefixes


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(0, 3000))
def test_prefixes_cover_exactly_the_range(a, b):
    prefixes = range_prefixes(f"{a:04}", f"{b:04}")
    covered = [n for n in range(10_000) if f"{n:04}".startswith(tuple(prefixes))]
    assert covered == list(range(a, b + 1)) and len(prefixes) <= 18 * 4


def test_few_prefixes_for_wide_ranges():
    assert range_prefixes("400", "599") == ["4", "5"] and range_prefixes("000", "999") == [""]
    assert range_prefixes("480", "488") == [str(n) for n in range(480, 489)] and range_prefixes("9", "1") == []
    assert range_prefixes("0" * 30, "9" * 30) == [""]


def test_rules(spark):
    codes = {"1": "428.0", "2": "4280", "3": "42801", "4": "428", "5": "48", "6": "4811", "7": "4x1", "8": "v62", "9": "V62.1", "10": ""}
    features = spark.createDataFrame([(p, c, 1.0) for p, c in codes.items()] + [("11", "aspirin", 1.0)], "patient_id string, feature string, value double")
    records = spark.createDataFrame(list(codes.items()), "patient_id string, code string")
    anchors = [("Heart", "428.0"), ("Lung", "480-488"), ("Lung", "488-480"), ("Lung", "48-488"), ("Upper", "V62"), ("Drug", "aspirin"),
               ("Drug", "4 28"), ("None", "9999"), ("Blank", "")]
    catalog = spark.createDataFrame(anchors, "phenotype string, anchor string")
    got = {r[0]: tuple(r)[1:] for r in code_matching.anchor_match_variants(features, records, catalog).collect()}
    assert got == {
        "Heart": (1, 2, 3, 1, 3),  # '428.0' itself, '4280', and the longer '42801'
        "Lung": (0, 0, 0, 1, 1),  # '4811', but not the shorter '48'
        "Upper": (0, 0, 1, 0, 1),  # case counts: 'V62.1', not 'v62'
        "Drug": (1, 1, 1, 1, 1),
        "None": (0, 0, 0, 0, 0),
        "Blank": (1, 1, 1, 1, 1),
    }
