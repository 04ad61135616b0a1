"""Structured Streaming jobs over the growing user rating log.

The log lands as Parquet files in the catalogue folder; each job reads it with the file stream source
in whatever order its files arrive. No row is too late to count. The counting jobs keep the distinct rows
that they have counted; a repeat carries the same `loggedAt`, so a batch is compared only with the rows of
the log days that it touches.

Tables are merge-on-read: every micro-batch reduces its own rows by key and appends them as one run
(a load folder labelled with the batch id), so a batch costs work in proportion to the batch, not to
the table. The current table is the key-merge of all runs, and a compaction writes it as one table
version. A restart replays the last uncommitted batch from the stream checkpoint; a run that is
already committed is skipped, so no row is counted twice or missed. Offsets and state live in the
stream checkpoint under the warehouse, on the same shared storage as the tables.

The jobs process everything available and stop (`availableNow`), which is how a scheduled job or a
test drives them; a long-running service starts the same query with a processing-time trigger.
A backlog is read in few, large batches: every batch has a fixed cost and is compared with earlier ones, so one
batch for each file would make a long log cost more than in proportion to its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.functions.text import utc_day
from ludica.operators.tables import Warehouse
from ludica.plans.ratings import LATE_AFTER_MICROS, RATING_COLUMNS, clean_user, good_rating, has_user
from ludica.session import default_warehouse
from ludica.sources.inputs import USER_RATINGS

# The log and later parts of it, each a Parquet file or a folder of part files.
LOG_FILES = "user_ratings{,_[0-9]*}.parquet"
BATCH_BYTES = 64 << 30  # of log files in one batch, about
DAY_MICROS = 86_400_000_000


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], USER_RATINGS)


def all_runs(wh: Warehouse, name: str, none: DataFrame) -> DataFrame:
    """The runs of a table so far, or `none` while no valid row has arrived."""
    runs = wh.read_appended(name)
    return none if runs is None else runs


def rating_stream(spark: SparkSession, source_dir: str, files: str = LOG_FILES) -> DataFrame:
    """The rating log as a stream of valid rows, repeated deliveries included."""
    stream = (
        spark.readStream.schema(USER_RATINGS)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{source_dir.rstrip('/')}/{files}")
    )
    return stream.where(has_user() & good_rating())


def new_rows(wh: Warehouse, name: str, batch: DataFrame, label: str) -> DataFrame:
    """Distinct rows of a batch that no earlier batch held, kept as one load of the table `name`.

    A replayed batch gets the rows that were kept for it the first time.
    """
    if not wh.has_load(name, label):
        rows, known = batch.select(*RATING_COLUMNS).distinct(), wh.read_appended(name)
        if known is not None:
            days = [r.day for r in batch.select(utc_day("loggedAt").alias("day")).distinct().collect()]
            touched = utc_day("loggedAt").isin([d for d in days if d is not None]) | F.col("loggedAt").isNull()
            rows = rows.subtract(known.where(touched).select(*RATING_COLUMNS))
        wh.append_once(name, rows, label)
    return wh.read_load(name, label)


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def run_stream(stream: DataFrame, wh: Warehouse, name: str, on_batch) -> None:
    """Drive `stream` through `on_batch(batch_df, label)` until everything available is processed."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Batches that only advance the watermark carry no rows and leave the tables as they are.
        if not batch.isEmpty():
            on_batch(batch, batch_label(batch_id))

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{wh.root}/_streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------------------------------------
# Per-game counts and means
# --------------------------------------------------------------------------------------------
GAME_RATINGS = "streaming_game_ratings"


def game_partials(rows: DataFrame) -> DataFrame:
    """Per game: ratings, sum of ratings and latest log time of some rows (sums merge by adding)."""
    return rows.groupBy("BGGId").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("Rating").alias("ratingSum"), F.max("loggedAt").alias("lastLoggedAt")
    )


def merge_game_partials(runs: DataFrame) -> DataFrame:
    return runs.groupBy("BGGId").agg(
        F.sum("ratings").alias("ratings"), F.sum("ratingSum").alias("ratingSum"), F.max("lastLoggedAt").alias("lastLoggedAt")
    )


def streaming_game_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-game rating counts, means and latest log time, kept up to date as the rating log grows."""
    wh = Warehouse(spark, default_warehouse(spark, source_dir))
    runs = f"{GAME_RATINGS}_runs"
    run_stream(
        rating_stream(spark, source_dir), wh, GAME_RATINGS,
        lambda batch, label: wh.append_once(runs, game_partials(new_rows(wh, f"{GAME_RATINGS}_rows", batch, label)), label),
    )
    table = wh.overwrite(GAME_RATINGS, merge_game_partials(all_runs(wh, runs, game_partials(empty_log(spark)))))
    return table.select(
        "BGGId", "ratings", (F.col("ratingSum") / F.col("ratings")).alias("meanRating"), "lastLoggedAt"
    )


# --------------------------------------------------------------------------------------------
# Latest rating per (game, user)
# --------------------------------------------------------------------------------------------
LATEST_RATINGS = "streaming_latest_ratings"


def _recency() -> Column:
    return F.struct("ratedAt", "loggedAt", "Rating")


def latest_by_key(rows: DataFrame) -> DataFrame:
    """Per (game, user), the row that is latest by ratedAt, then loggedAt, then larger Rating.

    The order does not depend on arrival, so runs merge in any order with the same result.
    """
    latest = rows.groupBy("BGGId", "user").agg(
        F.max_by(F.struct("Rating", "ratedAt", "loggedAt"), _recency()).alias("_r")
    )
    return latest.select("BGGId", "user", "_r.Rating", "_r.ratedAt", "_r.loggedAt")


def streaming_latest_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert each user's latest rating per game into a table as ratings arrive (order-independent)."""
    wh = Warehouse(spark, default_warehouse(spark, source_dir))
    runs = f"{LATEST_RATINGS}_runs"

    def on_batch(batch: DataFrame, label: str) -> None:
        rows = batch.select("BGGId", clean_user().alias("user"), "Rating", "ratedAt", "loggedAt")
        wh.append_once(runs, latest_by_key(rows), label)

    run_stream(rating_stream(spark, source_dir), wh, LATEST_RATINGS, on_batch)
    none = empty_log(spark).withColumn("user", clean_user())
    table = wh.overwrite(LATEST_RATINGS, latest_by_key(all_runs(wh, runs, none)))
    return table.select("BGGId", "user", "Rating", "ratedAt")


# --------------------------------------------------------------------------------------------
# Daily counts, leaving out late rows
# --------------------------------------------------------------------------------------------
DAILY_COUNTS = "streaming_daily_counts"
DAILY_FINAL = "streaming_daily_counts_final"
LATE_ROWS = "streaming_late_ratings"
PROGRESS = "streaming_daily_progress"


def is_late() -> Column:
    return (F.unix_micros("loggedAt") - F.unix_micros("ratedAt")) > F.lit(LATE_AFTER_MICROS)


def day_partials(rows: DataFrame) -> DataFrame:
    """Per (day, game): on-time rows and their rating sum."""
    return (
        rows.where(~is_late())
        .groupBy(utc_day("ratedAt").alias("day"), "BGGId")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("Rating").alias("ratingSum"))
    )


def daily_from_partials(runs: DataFrame) -> DataFrame:
    per_game = runs.groupBy("day", "BGGId").agg(F.sum("rows").alias("rows"), F.sum("ratingSum").alias("ratingSum"))
    return per_game.groupBy("day").agg(
        F.sum("rows").cast("long").alias("ratings"),
        F.count(F.lit(1)).alias("games"),
        (F.sum("ratingSum") / F.sum("rows")).alias("meanRating"),
    )


def _final_after(day: Column) -> Column:
    """Microseconds at which a day's row is final: its end plus the lateness allowance."""
    return (F.unix_date(day).cast("long") + F.lit(1)) * F.lit(DAY_MICROS) + F.lit(LATE_AFTER_MICROS)


def streaming_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily on-time rating counts from the stream; rows logged more than 48 hours late go to a side table.

    A day is final once rows logged 48 hours after its end have been read. Each batch appends the days
    that became final with it (those whose finality point lies between the previous and the new
    greatest log time read) to their own table, so every day is emitted exactly once. The returned
    result covers every day with an on-time row, final or not.
    """
    wh = Warehouse(spark, default_warehouse(spark, source_dir))
    runs = f"{DAILY_COUNTS}_runs"

    def on_batch(batch: DataFrame, label: str) -> None:
        batch = new_rows(wh, f"{DAILY_COUNTS}_rows", batch, label).persist()
        try:
            wh.append_once(LATE_ROWS, batch.where(is_late()).select(*RATING_COLUMNS), label)
            wh.append_once(runs, day_partials(batch), label)
            progress = wh.read_appended(PROGRESS)
            before = None if progress is None else progress.agg(F.max("seen")).first()[0]
            seen = batch.agg(F.max(F.unix_micros("loggedAt"))).first()[0]
            if seen is None or (before is not None and seen <= before):
                return
            final = _final_after(F.col("day"))
            newly = final <= F.lit(seen) if before is None else (final > F.lit(before)) & (final <= F.lit(seen))
            days = daily_from_partials(wh.read_appended(runs)).where(newly)
            wh.append_once(DAILY_FINAL, days, label)
            wh.append_once(PROGRESS, spark.range(1).select(F.lit(seen).alias("seen")), label)
        finally:
            batch.unpersist()

    run_stream(rating_stream(spark, source_dir), wh, DAILY_COUNTS, on_batch)
    table = wh.overwrite(DAILY_COUNTS, daily_from_partials(all_runs(wh, runs, day_partials(empty_log(spark)))))
    return table.select("day", "ratings", "games", "meanRating")


# Reference SQL (DuckDB dialect): once the whole log is read, each streaming table equals a batch result.
def _valid_sql() -> str:
    from ludica.plans.ratings import VALID_RATINGS_SQL

    return VALID_RATINGS_SQL


STREAMING_GAME_RATINGS_SQL = f"""
SELECT BGGId, count(*) AS ratings, avg(Rating) AS meanRating, max(loggedAt) AS lastLoggedAt
FROM ({_valid_sql()}) GROUP BY BGGId
"""

STREAMING_LATEST_RATINGS_SQL = f"""
SELECT BGGId, "user", Rating, ratedAt FROM ({_valid_sql()})
QUALIFY row_number() OVER (PARTITION BY BGGId, "user" ORDER BY ratedAt DESC, loggedAt DESC, Rating DESC) = 1
"""

STREAMING_DAILY_COUNTS_SQL = f"""
SELECT CAST(ratedAt AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ratings, count(DISTINCT BGGId) AS games, avg(Rating) AS meanRating
FROM ({_valid_sql()}) WHERE epoch_us(loggedAt) - epoch_us(ratedAt) <= 172800000000 GROUP BY 1
"""
