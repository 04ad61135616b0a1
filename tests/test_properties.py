"""Properties that must hold for any input: checked on generated rows."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludica.operators.positions import number_rows
from ludica.operators.tables import Warehouse
from ludica.plans.catalogue import mechanic_stats, theme_buckets_of

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=40)


@SETTINGS
@given(st.lists(st.integers(0, 9), min_size=1, max_size=60), st.integers(1, 5))
def test_positions_are_a_sorted_permutation(spark, vs, parts):
    df = spark.createDataFrame(list(enumerate(vs)), "id long, v long").repartition(parts)
    rows = number_rows(df, [F.col("v"), F.col("id")], "p").collect()
    assert sorted(r.p for r in rows) == list(range(1, len(vs) + 1))
    ordered = [r.id for r in sorted(rows, key=lambda r: r.p)]
    assert ordered == [i for i, _ in sorted(enumerate(vs), key=lambda x: (x[1], x[0]))]


@SETTINGS
@given(st.lists(st.integers(0, 1200), min_size=1, max_size=30))
def test_theme_buckets_add_up(spark, counts):
    df = spark.createDataFrame([([f"t{i}" for i in range(n)],) for n in counts], "themes array<string>")
    assert sum(r.gamesCount for r in theme_buckets_of(df).collect()) == len(counts)


games = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from([7.5, 8.25, 9.0, 9.5])),
        st.lists(st.sampled_from(["Dice", "Draft", "Grid", " dice"]), max_size=4),
        st.one_of(st.none(), st.integers(0, 1000)),
    ),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(games, st.integers(1, 7))
def test_mechanic_stats_ignore_partitioning(spark, rows, parts):
    data = [(i, r, 7.0, 1.0, (o, 0), o, m) for i, (r, m, o) in enumerate(rows)]
    schema = ("bggId long, avgRating double, bayesAvg double, stdDev double, "
              "popularity struct<numOwned:long,numWants:long>, numRatings long, mechanics array<string>")
    df = spark.createDataFrame(data, schema)
    one = sorted(map(tuple, mechanic_stats(df.coalesce(1)).collect()))
    many = sorted(map(tuple, mechanic_stats(df.repartition(parts)).collect()))
    assert one == many


@SETTINGS
@given(st.dictionaries(st.integers(0, 9), st.text(max_size=3), max_size=8),
       st.dictionaries(st.integers(0, 9), st.text(max_size=3), min_size=1, max_size=8))
def test_upsert_is_idempotent(spark, target, source):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ludica-prop-"))
    wh.overwrite("t", spark.createDataFrame(sorted(target.items()) or [(0, "x")], "k long, v string"))
    src = spark.createDataFrame(sorted(source.items()), "k long, v string")
    once = sorted(map(tuple, wh.upsert("t", src, ["k"]).collect()))
    twice = sorted(map(tuple, wh.upsert("t", src, ["k"]).collect()))
    expected = {**(dict(target) if target else {0: "x"}), **source}
    assert once == twice == sorted(expected.items())
