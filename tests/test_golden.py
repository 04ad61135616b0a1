"""Golden results on a six-game catalogue and on small edge cases, all rows built here (invented)."""

import datetime as dt
import math
import os
import tempfile

import pytest

from ludica.operators.tables import Warehouse
from ludica.plans import catalogue, runlog, summaries
from ludica.plans.credits import flag_names
from ludica.sources.csv import read_csv_text, read_lines_lenient
from ludica.sources.inputs import DESIGNER_LINKS, GAME_DOCS, PUBLISHER_LINKS, RATING_HISTOGRAMS, RUN_LOG

T0 = dt.datetime(2024, 1, 1)


def _game(gid, name, year, avg, bayes, sd, owned, ratings, mechanics, themes, designers, publishers):
    return (gid, name, year, avg, bayes, sd, (owned, 0), ratings, {}, mechanics,
            [f"t{i}" for i in range(themes)], [], designers, [], publishers, T0)


GAMES = [
    _game(1, "Alder", 2020, 9.0, 8.0, 1.0, 100, 300, ["Dice", "Draft"], 6, ["Ann", "Bo"], ["P"]),
    _game(2, "Birch", 2020, 8.5, None, None, 900, 200, ["Dice"], 5, ["Ann"], ["P", "Q"]),
    _game(3, "Cedar", 2021, 8.0, 8.0, 2.0, 900, 499, ["Draft"], 11, ["Cy"], ["Q"]),
    _game(4, "Dogwood", 2021, None, 6.0, None, 0, 0, ["Dice"], 0, ["Ann"], ["P"]),
    _game(5, "Elm", None, 9.5, 7.0, 0.5, 50, 700, [], 6, [], ["P"]),
    _game(6, "Fir", -2200, 7.0, 5.0, 1.5, 10, 250, ["Grid"], 0, ["Di", "Di"], ["R"]),
]
HISTOGRAMS = [
    (1, {"7.9": 2.0, "8.0": 1.0, "10.0": 1.0}, T0),
    (2, None, T0),
    (3, {"1": 0.0, "8": 0.0}, T0),
    (4, {}, T0),
    (5, {"9": 3.0}, T0),
    (6, {"BGGId": 6.0, "7.0": 1.0, "8.0": 3.0}, T0),
]


@pytest.fixture(scope="module")
def six(spark):
    root = tempfile.mkdtemp(prefix="ludica-six-")
    for name, schema, rows in (
        ("game_docs", GAME_DOCS, GAMES),
        ("rating_histograms", RATING_HISTOGRAMS, HISTOGRAMS),
        ("designer_links", DESIGNER_LINKS, []),
        ("publisher_links", PUBLISHER_LINKS, []),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _rows(df, key):
    return {r[key]: r for r in df.collect()}


def test_top_mechanics_and_summary(spark, six):
    got = {r.mechanic: tuple(r)[1:] for r in catalogue.top_mechanics(spark, six).collect()}
    assert got == {"Dice": (2, 8.75, 8.0, 500, 1000, 1.0), "Draft": (1, 9.0, 8.0, 300, 100, 1.0)}
    summary = _rows(summaries.build_mechanic_stats(spark, six), "mechanic")
    assert (summary["Dice"].avgBayes, summary["Dice"].avgStdDev) == (8.25, 0.5)


def test_themes(spark, six):
    top = catalogue.most_themed(spark, six).orderBy("position").collect()
    assert [r.bggId for r in top] == [3, 5, 1, 2, 6, 4]
    assert math.isclose(top[0].avgThemes, 28 / 6)
    assert math.isclose(catalogue.most_themed(spark, six, k=2).first().avgThemes, 8.5)
    buckets = {r.bucket: r.gamesCount for r in catalogue.theme_buckets(spark, six).collect()}
    assert buckets == {"0": 3, "6": 2, "11": 1}


def test_pairs(spark, six):
    top = {(r.designer, r.publisher): tuple(r)[2:] for r in catalogue.top_pairs(spark, six).collect()}
    assert top == {("Ann", "P"): (3, 500, 8.75), ("Di", "R"): (2, 500, 7.0)}
    stats = {(r.designer, r.publisher): r for r in summaries.build_pair_stats(spark, six).collect()}
    assert len(stats) == 5 and math.isclose(stats[("Ann", "P")].avgRating, 23.5 / 3)


def test_years(spark, six):
    got = {r.year: tuple(r)[1:] for r in catalogue.yearly_averages(spark, six).collect()}
    assert got == {-2200: (7.0, 1, 10), 2020: (8.75, 2, 1000), 2021: (8.0, 2, 900)}
    summary = _rows(summaries.build_yearly_stats(spark, six), "year")
    assert summary[2021].avgRating == 7.0
    best = _rows(catalogue.best_per_year(spark, six), "year")
    assert [best[y].bestId for y in (-2200, 2020, 2021)] == [6, 1, 3]
    assert all(best[y].mostOwnedId == best[y].bestId for y in best)


def test_quality_and_popularity(spark, six):
    got = {r.bggId: (r.rankQuality, r.rankPopularity) for r in catalogue.quality_vs_popularity(spark, six).collect()}
    assert got == {1: (1, 3), 2: (6, 1), 3: (2, 2), 4: (4, 6), 5: (3, 4), 6: (5, 5)}
    small = {r.bggId: (r.rankQuality, r.rankPopularity) for r in catalogue.quality_vs_popularity_of(
        catalogue.load_current_games(spark, six, ["exportedAt", "numRatings", "name", "bayesAvg", "popularity"]),
        spark.read.parquet(os.path.join(six, "rating_histograms.parquet")), k=2).collect()}
    assert small == {1: (1, None), 3: (2, 2), 2: (None, 1)}
    pct = {r.bggId: r.pctGE8 for r in catalogue.quality_vs_popularity(spark, six).collect()}
    assert pct == {1: 50.0, 2: None, 3: None, 4: None, 5: 100.0, 6: 30.0}


def test_rank_cache_and_totals(spark, six):
    cache = {r.bggId: (r.rankQuality, r.rankPopularity) for r in summaries.build_rank_cache(spark, six).collect()}
    assert cache == {1: (1, 2), 2: (5, 1), 3: (1, 1), 4: (3, 5), 5: (2, 3), 6: (4, 4)}
    totals = {r.gameId: r.total for r in catalogue.histogram_stats(spark, six).collect()}
    assert totals == {1: 4.0, 2: None, 3: 0.0, 4: None, 5: 3.0, 6: 10.0}


def test_theme_bucket_bounds(spark):
    counts = [0, 5, 6, 10, 11, 999, 1000]
    df = spark.createDataFrame([([f"t{i}" for i in range(n)],) for n in counts], "themes array<string>")
    got = {r.bucket: r.gamesCount for r in catalogue.theme_buckets_of(df).collect()}
    assert got == {"0": 2, "6": 2, "11": 2, "other": 1}


def test_matrix_fold_and_pair_counts(spark, scratch):
    path = os.path.join(scratch, "designers.csv")
    with open(path, "w") as fh:
        fh.write("id,A,B\n1,1,0\n1,0,1\n1,0,0\n2,1\n,1,1\n3,1.0,0\n4,1,1,1\n")
    designers = flag_names(read_csv_text(spark, path))
    assert {r.id: r.names for r in designers.collect()} == {"1": ["B"], "2": ["A"], "4": ["A", "B"]}
    pub_path = os.path.join(scratch, "publishers.csv")
    with open(pub_path, "w") as fh:
        fh.write("id,P,Q\n1,1,0\n4,1,0\n9,0,1\n")
    counts = summaries.pair_counts_table(read_csv_text(spark, path), read_csv_text(spark, pub_path))
    assert {(r.designer, r.publisher): r.gamesCount for r in counts.collect()} == {("A", "P"): 1, ("B", "P"): 2}


def test_lenient_credit_record(spark, scratch):
    from ludica.plans.credits import split_tokens

    path = os.path.join(scratch, "credits.csv")
    with open(path, "w") as fh:
        fh.write('BGGId,Designer\n1,"Doe, J",,0\n')
    row = read_lines_lenient(spark, path).select("raw", split_tokens("raw").alias("names")).first()
    assert row.raw == "1,Doe, J,,0"
    assert row.names == ["1", "Doe", "J", "0"]


def test_update_matched_never_inserts(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite("t", spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"))
    src = spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string")
    assert sorted(map(tuple, wh.update_matched("t", src, ["k"], ["v"]).collect())) == [(1, "a"), (2, "c")]


def test_compare_variants_report(spark, scratch):
    def run(minute, query, variant, ms, index_set=None):
        return (T0 + dt.timedelta(minutes=minute), "v1", query, variant, index_set, "h", ms, None)

    rows = [run(0, "X", "baseline", 10.0), run(1, "X", "baseline", 40.0), run(2, "X", "optimized", 8.0, "i1"),
            run(3, "X", "optimized", 5.0, "i2"), run(4, "Y", "baseline", 3.0)]
    spark.createDataFrame(rows, RUN_LOG).write.parquet(os.path.join(scratch, "run_log.parquet"))
    got = {r.queryId: (r.speedup, r.indexSet) for r in runlog.compare_variants(spark, scratch).collect()}
    assert got == {"X": ("5.00", "i2"), "Y": ("n/a", "none")}
    maxima = {r.variant: r.maxMs for r in runlog.overall_max_latency(spark, scratch).collect()}
    assert maxima == {"baseline": 40.0, "optimized": 8.0}
