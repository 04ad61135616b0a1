"""Dumps with other field names, on small invented rows."""

import datetime as dt
from ludica.plans.wide_histograms import COUNTS, fold_histograms

T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def test_wide_histograms_keep_zeros_and_skip_text(spark):
    schema = "BGGId long, " + ", ".join(f"{c} string" for c in COUNTS) + ", total_ratings string, fileRow long"
    blank = [None] * 9
    rows = [(1, "5", *blank, "5", 1), (1, " 0", "n/a", "", *[None] * 4, "12.0", None, "0x4", "99", 2), (2, "n/a", *blank, None, 1), (3, "0", *blank, "0", 1)]
    got = {r.BGGId: (r.distribution, r.votes, r.pctGE8, r.ratingsTotal) for r in fold_histograms(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: ({"1": 0.0, "8": 12.0, "10": 4.0}, 16.0, 100.0, 116.0), 2: ({}, None, None, 2.0), 3: ({"1": 0.0}, 0.0, None, 3.0)}
