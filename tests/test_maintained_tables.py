"""Tables that are changed in parts: keyed merges, summaries kept by differences, sittings, layouts."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ludica.operators.tables import Warehouse
from ludica.plans import filter_layout, histogram_lookup, summaries
from ludica.sources.inputs import read_input
from ludica.streaming import ratings as streaming
from ludica.streaming import sessions
from tests.compare import _key, _norm


def rows_of(df):
    rounded = [F.round(c, 8).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*rounded).collect()), key=_key)


def partitions(tables, name):
    return {r[0].rpartition("/")[0] for r in tables.read(name).select("_metadata.file_path").distinct().collect()}


def test_merge_writes_only_touched_partitions(spark, scratch):
    tables = Warehouse(spark, scratch)
    tables.overwrite_keyed("t", spark.range(5000).select("id", F.lit("old").alias("v")), ["id"], buckets=100)
    before = partitions(tables, "t")
    changed = spark.createDataFrame([(i, "new") for i in [*range(6), 9000]], "id long, v string")
    tables.merge_keyed("t", changed, spark.createDataFrame([(10,), (11,), (-1,)], "id long"))
    assert len(before - partitions(tables, "t")) <= 10
    table = tables.read("t")
    assert table.count() == 4999 and table.where("v = 'new'").count() == 7 and table.where("id in (10, 11)").isEmpty()
    version = tables.current_path("t")
    tables.merge_keyed("t", changed.limit(0))
    assert tables.current_path("t") == version


def test_stopped_merge_leaves_the_old_table(spark, scratch, monkeypatch):
    tables = Warehouse(spark, scratch)
    tables.overwrite_keyed("t", spark.range(100), ["id"], buckets=5)
    monkeypatch.setattr(Warehouse, "_commit_parts", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        tables.merge_keyed("t", spark.range(100, 120))
    assert tables.read("t").count() == 100


def test_layout_lets_each_filter_skip_most_games(spark, sf001):
    for r in filter_layout.layout_games_for_filters(spark, sf001).collect():
        assert r.matching <= r.gamesRead <= r.matching + r.games / 2
    docs = read_input(spark, sf001, "game_docs")
    table = filter_layout.warehouse_for(spark, sf001).read(filter_layout.TABLE)
    assert table.columns == docs.columns and table.count() == docs.select("bggId").distinct().count()


def test_histograms_are_found_under_any_id(spark):
    old = spark.createDataFrame([(1, "7", {"8": 2.0}), (0, "", {"9": 1.0}), (2, None, None)], "BGGId long, _id string, dist map<string,double>")
    new = spark.createDataFrame([(7, 3, {"5": 1.0}, 1), (3, 3, {"6": 1.0}, 2)], "gameId long, id long, ratingsDistribution map<string,double>, line long")
    found = {r.key: (r.source, r.distribution) for r in histogram_lookup.last_by_id([("old", old, []), ("new", new, ["line"])]).collect()}
    assert found == {"1": ("old", {"8": 2.0}), "2": ("old", None), "7": ("new", {"5": 1.0}), "3": ("new", {"6": 1.0})}


def test_late_ratings_join_sittings_in_any_order(spark, scratch):
    at = lambda minute: dt.datetime(2020, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    rows = [(g, "Ann ", 7.0, at(m), at(m)) for g, m in [(1, 0), (2, 29), (3, 60), (1, 59), (4, 200)]]  # made up for the test
    for order in ([0, 2, 4, 1, 3, 2], [3, 1, 0, 4, 2]):
        tables = Warehouse(spark, f"{scratch}/{order[0]}")
        none = streaming.empty_log(spark).withColumn("user", F.lit(""))
        tables.overwrite_keyed(sessions.SESSION_ROWS, none.select("user", *sessions.RATING_COLUMNS), ["user"])
        tables.overwrite_keyed(sessions.SESSIONS, sessions.sessions_of(none), ["user"])
        for n, i in enumerate(order):
            batch = spark.createDataFrame([rows[i]], streaming.USER_RATINGS).withColumn("user", F.lit("ann"))
            for _ in range(2):  # a replayed batch changes nothing
                sessions.add_ratings(tables, batch, f"b{n}")
        found = sorted((r.ratings, r.games) for r in tables.read(sessions.SESSIONS).collect())
        assert found == [(1, 1), (4, 3)]
