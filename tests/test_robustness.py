"""Jobs on input as it really arrives: files out of order, folders of part files, odd cells, new columns."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from ludica.operators.salting import salted_join
from ludica.operators.tables import Warehouse
from ludica.plans import credits, ratings, summaries
from ludica.streaming import ratings as streaming


def _log_in_parts(sf_dir: str, folder: bool) -> str:
    """A catalogue with only the rating log, as five files whose names do not follow the log order."""
    src = tempfile.mkdtemp(prefix="ludica-parts-")
    log = pd.read_parquet(os.path.join(sf_dir, "user_ratings.parquet"))
    if folder:
        os.mkdir(os.path.join(src, "user_ratings.parquet"))
    for name, at in zip((3, 1, 5, 2, 4), range(5)):
        part = log.iloc[at * len(log) // 5 : (at + 1) * len(log) // 5 + 40]  # the overlap is delivered twice
        part.to_parquet(os.path.join(src, f"user_ratings.parquet/part-{name}.parquet" if folder else f"user_ratings_{name}.parquet"))
    return src


def test_a_backlog_of_many_files_is_one_batch(spark, sf0001):
    src = _log_in_parts(sf0001, folder=True)
    valid = ratings.valid_rows(ratings.read_ratings(spark, sf0001))
    assert streaming.streaming_game_ratings(spark, src).agg(F.sum("ratings")).first()[0] == valid.count()
    assert len(summaries.warehouse_for(spark, src)._committed(f"{streaming.GAME_RATINGS}_runs", "load-")) == 1


def test_daily_counts_read_a_backlog_at_once(spark, sf0001):
    src = _log_in_parts(sf0001, folder=True)
    on_time = ratings.valid_rows(ratings.read_ratings(spark, sf0001)).where(~streaming.is_late())
    assert streaming.streaming_daily_counts(spark, src).agg(F.sum("ratings")).first()[0] == on_time.count()
    assert len(summaries.warehouse_for(spark, src)._committed(f"{streaming.DAILY_COUNTS}_runs", "load-")) == 1


def test_latest_ratings_read_a_backlog_at_once(spark, sf0001):
    src = _log_in_parts(sf0001, folder=True)
    assert streaming.streaming_latest_ratings(spark, src).count() == ratings.latest_user_ratings(spark, sf0001).count()
    assert len(summaries.warehouse_for(spark, src)._committed(f"{streaming.LATEST_RATINGS}_runs", "load-")) == 1


def test_streams_count_every_row_in_any_file_order(spark, sf0001, monkeypatch):
    monkeypatch.setattr(streaming, "BATCH_BYTES", 1)  # every file is a batch of its own
    valid = ratings.valid_rows(ratings.read_ratings(spark, sf0001))
    counts = {r.BGGId: r["count"] for r in valid.groupBy("BGGId").count().collect()}
    on_time = {r.day: r["count"] for r in valid.where(~streaming.is_late()).groupBy(F.to_date("ratedAt").alias("day")).count().collect()}
    latest = ratings.latest_user_ratings(spark, sf0001).count()
    for folder in (False, True):
        src = _log_in_parts(sf0001, folder)
        for _ in range(2):  # the second run finds nothing new
            assert {r.BGGId: r.ratings for r in streaming.streaming_game_ratings(spark, src).collect()} == counts
        assert {r.day: r.ratings for r in streaming.streaming_daily_counts(spark, src).collect()} == on_time
        assert streaming.streaming_latest_ratings(spark, src).count() == latest


def test_appended_loads_keep_all_columns(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("t", spark.range(2).select(F.col("id").alias("k")))
    wh.append("t", spark.range(2).select(F.col("id").alias("k"), F.lit("x").alias("v")))
    assert sorted(wh.read_appended("t").columns) == ["k", "v"] and wh.read_appended("t").where("v = 'x'").count() == 2


def test_salted_join_matches_a_plain_join(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("u"))
    keyed = spark.range(2).select(F.col("id").alias("k"), F.lit(1).alias("one"))
    for how in ("inner", "left"):
        assert sorted(salted_join(rows, keyed, "k", "u", how).collect(), key=str) == sorted(rows.join(keyed, "k", how).collect(), key=str)


def test_salted_join_never_broadcasts_the_repeated_side(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("u"))
    plan = salted_join(rows, spark.range(2).withColumnRenamed("id", "k"), "k", "u")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_communities_are_built_from_stored_credits(spark, sf0001):
    plan = credits.creator_communities(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
