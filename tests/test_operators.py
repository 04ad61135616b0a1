"""Operators checked against brute-force Python versions on small rows built here."""

import random

from pyspark.sql import functions as F

from ludica.functions.tags import clean_tags
from ludica.operators.components import connected_components
from ludica.operators.positions import number_rows
from ludica.operators.tables import Warehouse


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    got = {r.id: r.position for r in number_rows(df, [F.col("v"), F.col("id")]).collect()}
    expected = {i: pos + 1 for pos, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # A long chain, the slow case for plain label propagation.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    nodes += [f"c{i:03d}" for i in range(41)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(ndf, edf).collect()}
    assert got == _union_find(nodes, edges)


def test_clean_tags_trims_drops_and_dedupes(spark):
    df = spark.createDataFrame([([" A ", "A", "", None, "(Uncredited)", "b", "\tb"],), (None,)], "t array<string>")
    got = [r.c for r in df.select(clean_tags("t", drop=("(Uncredited)",)).alias("c")).collect()]
    assert got == [["A", "b"], []]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite("t", spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, s string, n long"))
    src = spark.createDataFrame([(2, "B"), (3, "C")], "k long, s string")
    first = sorted(map(tuple, wh.upsert("t", src, ["k"]).collect()))
    second = sorted(map(tuple, wh.upsert("t", src, ["k"]).collect()))
    assert first == second == [(1, "a", 10), (2, "B", None), (3, "C", None)]


def test_delete_where_keeps_null_years(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite("g", spark.createDataFrame([(1, 999), (2, None), (3, -5), (4, 2000)], "id long, year int"))
    kept, deleted = wh.delete_where("g", F.col("year") < 1000)
    assert deleted == 2
    assert sorted(r.id for r in kept.collect()) == [2, 4]


def test_append_once_skips_committed_and_ignores_leftovers(spark, scratch):
    import os

    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1,), (2,)], "k long")
    # A made-up leftover of a stopped attempt: a load folder without a commit marker.
    leftover = os.path.join(scratch, "t", "load-batch-1-19990101000000000000-deadbeef")
    os.makedirs(leftover)
    with open(os.path.join(leftover, "part-0.parquet"), "wb") as fh:
        fh.write(b"partial")
    assert wh.read_appended("t") is None
    assert wh.append_once("t", rows, "batch-1") is True
    assert wh.append_once("t", rows, "batch-1") is False
    assert sorted(r.k for r in wh.read_appended("t").collect()) == [1, 2]
    assert os.path.exists(leftover)


def test_row_count_recorded_with_each_version(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite("e", spark.createDataFrame([], "k long"))
    assert wh.has_rows("e") is False
    wh.overwrite("e", spark.createDataFrame([(5,)], "k long"))
    assert wh.has_rows("e") is True
    assert wh.has_rows("e", F.col("k") > 9) is False
