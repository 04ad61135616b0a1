"""Sittings in which a user rates several games, kept up to date while two deliveries of the log stream in.

A late rating can extend a sitting, or join two into one. So the distinct ratings are kept by user. A batch adds
its own, and all sittings are worked out again in the table partitions that hold a user of it; no other partition
is written. The result depends on the set of ratings alone, not on their order, the batches or a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludica.operators.tables import Warehouse
from ludica.plans.ratings import RATING_COLUMNS, VALID_RATINGS_SQL, clean_user
from ludica.session import default_warehouse
from ludica.streaming.ratings import empty_log, rating_stream, run_stream

SESSIONS, SESSION_ROWS = "rating_sessions", "rating_session_rows"
DELIVERIES = "user_ratings{,_late,_[0-9]*}.parquet"
GAP_MICROS = 30 * 60 * 1_000_000  # a longer pause ends a sitting


def sessions_of(rows: DataFrame) -> DataFrame:
    """(user, startedAt, endedAt, ratings, games) of distinct ratings with the cleaned `user`."""
    timeline = Window.partitionBy("user").orderBy("ratedAt")
    pause = F.unix_micros("ratedAt") - F.unix_micros(F.lag("ratedAt").over(timeline))
    marked = rows.withColumn("_starts", F.coalesce(pause > GAP_MICROS, F.lit(True)).cast("int"))
    # Ratings of the same moment have no order between them, but at most one of them starts a sitting.
    numbered = marked.withColumn("_session", F.sum("_starts").over(timeline))
    return numbered.groupBy("user", "_session").agg(
        F.min("ratedAt").alias("startedAt"), F.max("ratedAt").alias("endedAt"), F.count("*").alias("ratings"),
        F.countDistinct("BGGId").alias("games"),
    ).drop("_session")


def add_ratings(tables: Warehouse, batch: DataFrame, label: str) -> None:
    """Add a batch of valid ratings to the tables. A batch that was already added under its label changes nothing."""
    if not tables.has_version(SESSIONS, label):
        if not tables.has_version(SESSION_ROWS, label):
            touched = tables.partitions_with(SESSION_ROWS, batch)
            known = tables.read(SESSION_ROWS).where(tables.in_partitions(SESSION_ROWS, touched))
            rows = known.unionByName(batch.select("user", *RATING_COLUMNS)).distinct()
            tables.replace_partitions(SESSION_ROWS, touched, rows, label)
        touched = tables.partitions_with(SESSIONS, batch)
        rows = tables.read(SESSION_ROWS).where(tables.in_partitions(SESSIONS, touched))
        tables.replace_partitions(SESSIONS, touched, sessions_of(rows), label)


def streaming_rating_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's sittings over both deliveries of the rating log."""
    tables = Warehouse(spark, default_warehouse(spark, source_dir))
    if tables.current_path(SESSIONS) is None:
        none = empty_log(spark).withColumn("user", clean_user())
        tables.overwrite_keyed(SESSION_ROWS, none.select("user", *RATING_COLUMNS), ["user"])
        tables.overwrite_keyed(SESSIONS, sessions_of(none), ["user"])
    ratings = rating_stream(spark, source_dir, files=DELIVERIES).withColumn("user", clean_user())
    run_stream(ratings, tables, SESSIONS, lambda batch, label: add_ratings(tables, batch, label))
    return tables.read(SESSIONS)


# Reference SQL (DuckDB dialect): the sittings once both deliveries are read.
STREAMING_RATING_SESSIONS_SQL = f"""
WITH both_logs AS (SELECT * FROM user_ratings UNION ALL SELECT * FROM user_ratings_late),
v AS ({VALID_RATINGS_SQL.replace("FROM user_ratings", "FROM both_logs")}),
s AS (SELECT *, coalesce(epoch_us(ratedAt) - epoch_us(lag(ratedAt) OVER t) > {GAP_MICROS}, true) AS starts FROM v
      WINDOW t AS (PARTITION BY "user" ORDER BY ratedAt, loggedAt, BGGId, Rating, Username)),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY "user" ORDER BY ratedAt, loggedAt, BGGId, Rating, Username
                                                     ROWS UNBOUNDED PRECEDING) AS nth FROM s)
SELECT "user", min(ratedAt) AS startedAt, max(ratedAt) AS endedAt, count(*) AS ratings, count(DISTINCT BGGId) AS games
FROM n GROUP BY "user", nth
"""
