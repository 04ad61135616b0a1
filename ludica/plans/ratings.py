"""Questions over the user rating log, the catalogue's largest table.

The log is skewed: one game holds about a tenth of all rows and popularity falls off steeply after it.
Every job here therefore groups on keys that include the user where it can, relies on partial
(map-side) aggregation before each shuffle, and never gathers one game's rows into a single task:
per-game statistics are sums and counts, merged partially; quantiles use the mergeable
`percentile_approx` sketch; distinct raters are counted after removing repeats of (game, user).

Cleaning rules shared by all jobs:

* a row is valid when `Username` is non-empty after trimming white space and `Rating` is between 1
  and 10 inclusive;
* `user` is the trimmed, lower-cased name;
* exact repeated deliveries (rows equal in all five columns) count once;
* a user's current rating of a game is the row with the latest `ratedAt`, then the latest
  `loggedAt`, then the larger `Rating`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludica.functions.histograms import histogram_total
from ludica.functions.text import strip_ws, utc_day
from ludica.operators.latest import latest_histograms
from ludica.operators.salting import salted_join
from ludica.sources.inputs import read_input

RATING_COLUMNS = ["BGGId", "Username", "Rating", "ratedAt", "loggedAt"]
MIN_RATING = 1.0
MAX_RATING = 10.0
LATE_AFTER_MICROS = 48 * 3600 * 1_000_000
MICROS_PER_HOUR = 3600 * 1_000_000


def read_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "user_ratings")


def clean_user(col: Column | str = "Username") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(strip_ws(c))


def has_user() -> Column:
    return F.col("Username").isNotNull() & (strip_ws(F.col("Username")) != "")


def good_rating() -> Column:
    return F.col("Rating").isNotNull() & F.col("Rating").between(MIN_RATING, MAX_RATING)


def valid_rows(ratings: DataFrame) -> DataFrame:
    """Valid rows with the cleaned `user`, exact repeats removed; re-rates are kept."""
    return (
        ratings.where(has_user() & good_rating())
        .select(*RATING_COLUMNS)
        .dropDuplicates(RATING_COLUMNS)
        .withColumn("user", clean_user())
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (BGGId, user): the user's current rating, plus `versions`.

    Two aggregations, each merged partially before its shuffle, so even a (game, user) pair with a
    huge number of copies is folded map-side instead of landing in one task. The first folds exact
    repeats and re-logged copies of one version (keeping the latest log time); the second picks the
    current version and counts the distinct (ratedAt, Rating) versions. Both keys hold the user, so
    a hugely popular game spreads over many tasks.
    """
    valid = ratings.where(has_user() & good_rating()).select(
        "BGGId", clean_user().alias("user"), "Rating", "ratedAt", "loggedAt"
    )
    versions = valid.groupBy("BGGId", "user", "ratedAt", "Rating").agg(F.max("loggedAt").alias("loggedAt"))
    latest = versions.groupBy("BGGId", "user").agg(
        F.max_by(F.struct("Rating", "ratedAt"), F.struct("ratedAt", "loggedAt", "Rating")).alias("_cur"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(
        "BGGId", "user", F.col("_cur.Rating").alias("Rating"), F.col("_cur.ratedAt").alias("ratedAt"), "versions"
    )


def latest_user_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's current rating of each game, after cleaning names, bad values and repeats."""
    return current_ratings(read_ratings(spark, source_dir))


# Reference SQL: the same rules written as plain SQL over the raw log.
VALID_RATINGS_SQL = """
SELECT DISTINCT BGGId, Username, Rating, ratedAt, loggedAt, lower(trim(Username)) AS "user"
FROM user_ratings
WHERE Username IS NOT NULL AND trim(Username) <> '' AND Rating IS NOT NULL AND Rating BETWEEN 1 AND 10
"""

LATEST_USER_RATINGS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY BGGId, "user" ORDER BY ratedAt DESC, loggedAt DESC, Rating DESC) AS rn,
             count(DISTINCT (ratedAt, Rating)) OVER (PARTITION BY BGGId, "user") AS versions FROM v)
SELECT BGGId, "user", Rating, ratedAt, CAST(versions AS BIGINT) AS versions FROM r WHERE rn = 1
"""


def game_stats_of(current: DataFrame) -> DataFrame:
    """Per game: raters, mean, population spread, share of ratings at 8+, latest rating time."""
    return current.groupBy("BGGId").agg(
        F.count(F.lit(1)).alias("raters"),
        F.avg("Rating").alias("meanRating"),
        F.stddev_pop("Rating").alias("stdDev"),
        (F.lit(100.0) * F.avg(F.when(F.col("Rating") >= 8, 1.0).otherwise(0.0))).alias("pctGE8"),
        F.max("ratedAt").alias("lastRatedAt"),
    )


def game_stats_from_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute each game's rater count, mean, spread and share of high ratings from user ratings."""
    ratings = read_ratings(spark, source_dir)
    return game_stats_of(current_ratings(ratings).select("BGGId", "Rating", "ratedAt"))


GAME_STATS_FROM_RATINGS_SQL = f"""
WITH c AS ({LATEST_USER_RATINGS_SQL})
SELECT BGGId, count(*) AS raters, avg(Rating) AS meanRating, stddev_pop(Rating) AS stdDev,
       100.0 * avg(CASE WHEN Rating >= 8 THEN 1.0 ELSE 0.0 END) AS pctGE8, max(ratedAt) AS lastRatedAt
FROM c GROUP BY BGGId
"""


def rating_bucket(col: Column | str = "Rating") -> Column:
    """Rating rounded to the nearest whole number, halves up (7.5 -> '8'), as text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c + F.lit(0.5)).cast("int").cast("string")


def histogram_from_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the per-game vote histogram (one row per non-empty bucket) from current user ratings."""
    current = current_ratings(read_ratings(spark, source_dir))
    return current.groupBy("BGGId", rating_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("votes"))


HISTOGRAM_FROM_RATINGS_SQL = f"""
WITH c AS ({LATEST_USER_RATINGS_SQL})
SELECT BGGId, CAST(CAST(floor(Rating + 0.5) AS INTEGER) AS VARCHAR) AS bucket, count(*) AS votes
FROM c GROUP BY ALL
"""


def histogram_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored histogram total against the count of current user ratings, per game of either table."""
    hist = latest_histograms(read_input(spark, source_dir, "rating_histograms")).select(
        "gameId", histogram_total("distribution").alias("histogramTotal")
    )
    raters = (
        current_ratings(read_ratings(spark, source_dir))
        .groupBy(F.col("BGGId").alias("gameId"))
        .agg(F.count(F.lit(1)).alias("raters"))
    )
    joined = hist.join(raters, "gameId", "full")
    return joined.select(
        "gameId",
        "histogramTotal",
        F.coalesce("raters", F.lit(0)).cast("long").alias("raters"),
        (F.col("histogramTotal") - F.coalesce("raters", F.lit(0))).alias("diff"),
    )


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: games rated, mean rating and the first and last rating time."""
    current = current_ratings(read_ratings(spark, source_dir))
    return current.groupBy("user").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("Rating").alias("meanRating"),
        F.min("ratedAt").alias("firstRatedAt"),
        F.max("ratedAt").alias("lastRatedAt"),
    )


USER_ACTIVITY_SQL = f"""
WITH c AS ({LATEST_USER_RATINGS_SQL})
SELECT "user", count(*) AS games, avg(Rating) AS meanRating, min(ratedAt) AS firstRatedAt, max(ratedAt) AS lastRatedAt
FROM c GROUP BY "user"
"""


def rater_harshness(spark: SparkSession, source_dir: str, min_games: int = 20) -> DataFrame:
    """Per user with at least `min_games` games: mean of (own rating - that game's mean rating).

    The per-game means are joined back on the game id. Each game's ratings are spread over several tasks
    by user, so none receives all ratings of the most rated game.
    """
    current = current_ratings(read_ratings(spark, source_dir)).select("BGGId", "user", "Rating")
    means = current.groupBy("BGGId").agg(F.avg("Rating").alias("_gameMean"))
    offsets = salted_join(current, means, "BGGId", "user").select("user", (F.col("Rating") - F.col("_gameMean")).alias("_off"))
    per_user = offsets.groupBy("user").agg(F.count(F.lit(1)).alias("games"), F.avg("_off").alias("meanOffset"))
    return per_user.where(F.col("games") >= min_games)


RATER_HARSHNESS_SQL = f"""
WITH c AS ({LATEST_USER_RATINGS_SQL}),
m AS (SELECT BGGId, avg(Rating) AS gm FROM c GROUP BY BGGId)
SELECT "user", count(*) AS games, avg(Rating - gm) AS meanOffset FROM c JOIN m USING (BGGId)
GROUP BY "user" HAVING count(*) >= 20
"""


def daily_rating_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day of rating: ratings, distinct raters, distinct games and mean rating.

    Two distinct counts in one aggregate would make Spark expand every row once per distinct column.
    Instead each distinct count is its own narrow (day, key) de-duplication followed by a count, and
    the three per-day results (one row per day) are joined. The de-duplicated input is one plan that
    Spark computes once and reuses.
    """
    rows = valid_rows(read_ratings(spark, source_dir)).select(
        utc_day("ratedAt").alias("day"), "user", "BGGId", "Rating"
    )
    totals = rows.groupBy("day").agg(F.count(F.lit(1)).alias("ratings"), F.avg("Rating").alias("meanRating"))
    raters = rows.select("day", "user").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("raters"))
    games = rows.select("day", "BGGId").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("games"))
    return totals.join(raters, "day").join(games, "day").select("day", "ratings", "raters", "games", "meanRating")


DAILY_RATING_VOLUME_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT CAST(ratedAt AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ratings, count(DISTINCT "user") AS raters,
       count(DISTINCT BGGId) AS games, avg(Rating) AS meanRating FROM v GROUP BY 1
"""


def bayes_average_from_ratings(spark: SparkSession, source_dir: str, pseudo_votes: float = 100.0) -> DataFrame:
    """Shrunk average per game: (m * prior + sum) / (m + n), prior = mean of all current ratings.

    The prior is a scalar subquery over the same aggregation, so it is computed on the executors
    (partial sums merged into one row) and never passes through driver code.
    """
    current = current_ratings(read_ratings(spark, source_dir)).select("BGGId", "Rating")
    prior = current.agg(F.avg("Rating")).scalar()
    per_game = current.groupBy("BGGId").agg(F.count(F.lit(1)).alias("raters"), F.sum("Rating").alias("_sum"))
    m = F.lit(float(pseudo_votes))
    return per_game.select(
        "BGGId", "raters", ((m * prior + F.col("_sum")) / (m + F.col("raters"))).alias("bayesAvg")
    )


BAYES_AVERAGE_FROM_RATINGS_SQL = f"""
WITH c AS ({LATEST_USER_RATINGS_SQL}), p AS (SELECT avg(Rating) AS prior FROM c)
SELECT BGGId, count(*) AS raters, (100 * any_value(p.prior) + sum(Rating)) / (100 + count(*)) AS bayesAvg
FROM c, p GROUP BY BGGId
"""


def late_rating_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day of rating: rows, rows logged more than 48 hours late, their share, and the worst delay."""
    rows = read_ratings(spark, source_dir).dropDuplicates(RATING_COLUMNS)
    delay = F.unix_micros("loggedAt") - F.unix_micros("ratedAt")
    per_day = rows.groupBy(utc_day("ratedAt").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(LATE_AFTER_MICROS)).alias("lateRows"),
        F.max(delay).alias("_maxDelay"),
    )
    return per_day.select(
        "day",
        "rows",
        "lateRows",
        (F.col("lateRows") / F.col("rows")).alias("lateShare"),
        (F.col("_maxDelay") / F.lit(float(MICROS_PER_HOUR))).alias("maxDelayHours"),
    )


LATE_RATING_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM user_ratings),
d AS (SELECT CAST(ratedAt AT TIME ZONE 'UTC' AS DATE) AS day, epoch_us(loggedAt) - epoch_us(ratedAt) AS delay FROM r)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay > 172800000000) AS lateRows,
       count(*) FILTER (WHERE delay > 172800000000) / count(*) AS lateShare, max(delay) / 3600000000.0 AS maxDelayHours
FROM d GROUP BY day
"""


def approx_distinct_raters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raters per game, exactly: pairs of game and user are made distinct, then counted.

    Both steps aggregate partially, so neither a popular game nor a great number of games with few
    raters needs more memory than its rows.
    """
    valid = read_ratings(spark, source_dir).where(has_user() & good_rating())
    return valid.select("BGGId", clean_user().alias("user")).distinct().groupBy("BGGId").agg(F.count("*").alias("raters"))


APPROX_DISTINCT_RATERS_SQL = f"""
SELECT BGGId, count(DISTINCT "user") AS raters FROM ({VALID_RATINGS_SQL}) GROUP BY BGGId
"""


def game_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game and month: ratings and their mean, the month before, and the running total and mean.

    Ratings are summed per month first, so the running figures need only a game's months in one place.
    """
    month = F.trunc(utc_day("ratedAt"), "month")
    months = valid_rows(read_ratings(spark, source_dir)).groupBy("BGGId", month.alias("month")).agg(
        F.count("*").alias("ratings"), F.sum("Rating").alias("_sum")
    )
    order = Window.partitionBy("BGGId").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mean, total = F.col("_sum") / F.col("ratings"), F.sum("ratings").over(so_far)
    return months.select(
        "BGGId",
        "month",
        "ratings",
        mean.alias("meanRating"),
        F.lag(mean).over(order).alias("previousMean"),
        total.alias("totalRatings"),
        (F.sum("_sum").over(so_far) / total).alias("runningMean"),
    )


GAME_RATING_TREND_SQL = f"""
WITH m AS (SELECT BGGId, CAST(date_trunc('month', ratedAt AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS ratings,
                  avg(Rating) AS meanRating, sum(Rating) AS s FROM ({VALID_RATINGS_SQL}) GROUP BY ALL)
SELECT BGGId, month, ratings, meanRating, lag(meanRating) OVER w AS previousMean,
       CAST(sum(ratings) OVER w AS BIGINT) AS totalRatings, sum(s) OVER w / sum(ratings) OVER w AS runningMean
FROM m WINDOW w AS (PARTITION BY BGGId ORDER BY month)
"""


def approx_rating_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact rater count and approximate quartiles of each game's current ratings.

    `percentile_approx` keeps a bounded, mergeable summary per game, so the hot game is summarised
    partially in every task instead of being sorted in one.
    """
    current = current_ratings(read_ratings(spark, source_dir)).select("BGGId", "Rating")
    q = current.groupBy("BGGId").agg(
        F.count(F.lit(1)).alias("raters"),
        F.percentile_approx("Rating", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select("BGGId", "raters", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


HISTOGRAM_DRIFT_SQL = f"""
WITH h AS (SELECT gameId, distribution FROM rating_histograms QUALIFY row_number() OVER (PARTITION BY gameId
           ORDER BY exportedAt DESC, list_sum(map_values(distribution)) DESC NULLS LAST) = 1),
ht AS (SELECT gameId, CASE WHEN cardinality(distribution) > 0
              THEN list_sum(list_transform(map_values(distribution), lambda x: coalesce(x, 0))) END AS total FROM h),
c AS ({LATEST_USER_RATINGS_SQL}),
r AS (SELECT BGGId, count(*) AS raters FROM c GROUP BY BGGId)
SELECT coalesce(ht.gameId, r.BGGId) AS gameId, ht.total AS histogramTotal, coalesce(r.raters, 0) AS raters,
       ht.total - coalesce(r.raters, 0) AS diff
FROM ht FULL JOIN r ON ht.gameId = r.BGGId
"""
