"""Analytic questions over the current games of the nested dump.

Every job starts from the current copy of each game (see `current_games`) and is one declarative plan:
a pruned scan, one aggregation to pick current copies, and the question's own shuffle. Results without
a limit are returned unordered; sorting them is left to the reader, so no job pays for a global sort
it does not need. Top-k lists use
`orderBy().limit()` (a distributed TakeOrderedAndProject) and positions are numbered only after the
limit, over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludica.functions.histograms import histogram_keep, histogram_total, mean_vote, pct_at_least
from ludica.functions.numbers import nonzero
from ludica.functions.tags import array_count, clean_tags, pairs_within
from ludica.operators.latest import current_games, latest_histograms
from ludica.operators.ranking import dense_rank_desc
from ludica.sources.inputs import read_input

CURRENT_GAMES_SQL = (
    "SELECT * FROM game_docs QUALIFY row_number() OVER "
    "(PARTITION BY bggId ORDER BY exportedAt DESC, numRatings DESC NULLS LAST) = 1"
)
LATEST_HISTOGRAMS_SQL = (
    "SELECT gameId, distribution FROM rating_histograms QUALIFY row_number() OVER (PARTITION BY gameId "
    "ORDER BY exportedAt DESC, list_sum(map_values(distribution)) DESC NULLS LAST) = 1"
)


def load_current_games(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    return current_games(read_input(spark, source_dir, "game_docs"), columns)


def _owned() -> F.Column:
    return F.col("popularity.numOwned")


# --------------------------------------------------------------------------------------------
# Mechanics of highly rated games
# --------------------------------------------------------------------------------------------
def mechanic_stats(games: DataFrame, min_rating: float = 8.0) -> DataFrame:
    """Per mechanic of games rated strictly above `min_rating`: count and rating statistics.

    Mechanics compare as stored; a mechanic repeated in one game counts each time.
    """
    rows = games.where(F.col("avgRating") > F.lit(min_rating)).selectExpr(
        "explode(mechanics) AS mechanic", "avgRating", "bayesAvg", "stdDev", "numRatings",
        "popularity.numOwned AS numOwned",
    )
    return rows.groupBy("mechanic").agg(
        F.expr("count(1) AS gamesCount"),
        F.expr("avg(avgRating) AS avgAvgRating"),
        F.expr("avg(bayesAvg) AS avgBayes"),
        F.expr("CAST(coalesce(sum(numRatings), 0) AS BIGINT) AS sumNumRatings"),
        F.expr("CAST(coalesce(sum(numOwned), 0) AS BIGINT) AS sumNumOwned"),
        F.expr("avg(stdDev) AS avgStdDev"),
    )


def top_mechanics(spark: SparkSession, source_dir: str, min_rating: float = 8.0) -> DataFrame:
    """Per mechanic, count and rating statistics of games rated above `min_rating` (whole result)."""
    games = load_current_games(
        spark, source_dir, ["exportedAt", "numRatings", "avgRating", "bayesAvg", "stdDev", "popularity", "mechanics"]
    )
    return mechanic_stats(games, min_rating)


TOP_MECHANICS_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
m AS (SELECT unnest(mechanics) AS mechanic, avgRating, bayesAvg, stdDev, numRatings,
             popularity.numOwned AS numOwned FROM cur WHERE avgRating > 8)
SELECT mechanic, count(*) AS gamesCount, avg(avgRating) AS avgAvgRating, avg(bayesAvg) AS avgBayes,
       CAST(coalesce(sum(numRatings), 0) AS BIGINT) AS sumNumRatings,
       CAST(coalesce(sum(numOwned), 0) AS BIGINT) AS sumNumOwned, avg(stdDev) AS avgStdDev
FROM m GROUP BY mechanic
"""


# --------------------------------------------------------------------------------------------
# Theme counts
# --------------------------------------------------------------------------------------------
def _theme_rows(games: DataFrame) -> DataFrame:
    return games.selectExpr(
        "bggId", "name", "coalesce(array_size(themes), 0) AS themesCount", "avgRating", "popularity.numOwned AS numOwned"
    )


def _themed_order() -> list[F.Column]:
    return [F.desc("themesCount"), F.desc_nulls_last("avgRating"), F.asc("bggId")]


def most_themed_of(games: DataFrame, k: int = 100) -> DataFrame:
    order = "themesCount DESC, avgRating DESC NULLS LAST, bggId"
    top = _theme_rows(games).orderBy(*_themed_order()).limit(k)
    # Numbering and the mean run over the k kept rows only.
    return top.selectExpr(
        f"CAST(row_number() OVER (ORDER BY {order}) AS INT) AS position",
        "bggId",
        "name",
        "themesCount",
        "avgRating",
        "numOwned",
        "avg(themesCount) OVER () AS avgThemes",
    )


def most_themed(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The k games with the most themes (then rating, then id), with the mean theme count of those k."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "name", "themes", "avgRating", "popularity"])
    return most_themed_of(games, k)


MOST_THEMED_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
t AS (SELECT bggId, name, CAST(coalesce(len(themes), 0) AS INTEGER) AS themesCount, avgRating,
             popularity.numOwned AS numOwned FROM cur
      ORDER BY themesCount DESC, avgRating DESC NULLS LAST, bggId LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY themesCount DESC, avgRating DESC NULLS LAST, bggId) AS INTEGER) AS position,
       bggId, name, themesCount, avgRating, numOwned, avg(themesCount) OVER () AS avgThemes FROM t
"""

THEME_BUCKET_BOUNDS = (0, 6, 11, 1000)


def theme_buckets_of(games: DataFrame, bounds: tuple[int, ...] = THEME_BUCKET_BOUNDS) -> DataFrame:
    """Counts of games per half-open theme-count range labelled by its lower bound, else 'other'."""
    count = array_count("themes")
    label = None
    for lo, hi in zip(bounds, bounds[1:]):
        cond = (count >= lo) & (count < hi)
        label = F.when(cond, F.lit(str(lo))) if label is None else label.when(cond, F.lit(str(lo)))
    label = label.otherwise(F.lit("other"))
    return games.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("gamesCount"))


def theme_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of all current games by theme-count range."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "themes"])
    return theme_buckets_of(games)


THEME_BUCKETS_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}), c AS (SELECT coalesce(len(themes), 0) AS n FROM cur)
SELECT CASE WHEN n >= 0 AND n < 6 THEN '0' WHEN n >= 6 AND n < 11 THEN '6'
            WHEN n >= 11 AND n < 1000 THEN '11' ELSE 'other' END AS bucket, count(*) AS gamesCount
FROM c GROUP BY bucket
"""


# --------------------------------------------------------------------------------------------
# Designer and publisher pairs
# --------------------------------------------------------------------------------------------
def pair_rows(games: DataFrame, designers: str = "designers", publishers: str = "publishers") -> DataFrame:
    """Every designer x publisher combination of each game (repeats kept); empty lists give none."""
    others = [c for c in games.columns if c not in (designers, publishers)]
    return games.selectExpr(f"explode({designers}) AS designer", publishers, *others).selectExpr(
        f"explode({publishers}) AS publisher", "designer", *others
    )


def top_pairs_of(games: DataFrame, min_ratings: int = 500, k: int = 20) -> DataFrame:
    pairs = pair_rows(games.select("designers", "publishers", "numRatings", "avgRating"))
    stats = pairs.groupBy("designer", "publisher").agg(
        F.expr("count(1) AS gamesCount"),
        F.expr("CAST(coalesce(sum(numRatings), 0) AS BIGINT) AS sumNumRatings"),
        F.expr("avg(avgRating) AS avgRating"),
    )
    return (
        stats.where(F.col("sumNumRatings") >= min_ratings)
        .orderBy(F.desc("gamesCount"), "designer", "publisher")
        .limit(k)
        .select("designer", "publisher", "gamesCount", "sumNumRatings", "avgRating")
    )


def top_pairs(spark: SparkSession, source_dir: str, min_ratings: int = 500, k: int = 20) -> DataFrame:
    """The k most frequent designer-publisher pairs among pairs with at least `min_ratings` ratings."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "designers", "publishers", "avgRating"])
    return top_pairs_of(games, min_ratings, k)


TOP_PAIRS_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
d AS (SELECT unnest(designers) AS designer, publishers, numRatings, avgRating FROM cur),
p AS (SELECT designer, unnest(publishers) AS publisher, numRatings, avgRating FROM d)
SELECT designer, publisher, count(*) AS gamesCount, CAST(coalesce(sum(numRatings), 0) AS BIGINT) AS sumNumRatings,
       avg(avgRating) AS avgRating
FROM p GROUP BY designer, publisher HAVING coalesce(sum(numRatings), 0) >= 500
ORDER BY gamesCount DESC, designer, publisher LIMIT 20
"""


# --------------------------------------------------------------------------------------------
# Years
# --------------------------------------------------------------------------------------------
def yearly_averages_of(games: DataFrame) -> DataFrame:
    return (
        games.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.expr("avg(avgRating) AS avgRating"),
            F.expr("count(1) AS gamesCount"),
            F.expr("CAST(coalesce(sum(popularity.numOwned), 0) AS BIGINT) AS sumOwned"),
        )
    )


def yearly_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per publication year (0 and negative years included): mean rating, games, total owners."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "year", "avgRating", "popularity"])
    return yearly_averages_of(games)


YEARLY_AVERAGES_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL})
SELECT year, avg(avgRating) AS avgRating, count(*) AS gamesCount,
       CAST(coalesce(sum(popularity.numOwned), 0) AS BIGINT) AS sumOwned
FROM cur WHERE year IS NOT NULL GROUP BY year
"""


def best_game_order() -> F.Column:
    """Ordering key for 'best game': rating desc, owners desc (nulls last in both), then id asc."""
    return F.struct(
        F.col("avgRating").isNotNull(),
        F.col("avgRating"),
        _owned().isNotNull(),
        _owned(),
        -F.col("bggId"),
    )


def best_per_year_of(games: DataFrame) -> DataFrame:
    """Per non-null year, the first game by rating then owners, reported as both the best and the most
    owned game: the report has always named one game in both places, and existing readers rely on it."""
    best = (
        games.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.max_by(
                F.struct("bggId", "name", "avgRating", _owned().alias("numOwned")), best_game_order()
            ).alias("b")
        )
    )
    return best.select(
        "year",
        F.col("b.bggId").alias("bestId"),
        F.col("b.name").alias("bestName"),
        F.col("b.avgRating").alias("bestAvgRating"),
        F.col("b.bggId").alias("mostOwnedId"),
        F.col("b.name").alias("mostOwnedName"),
        F.col("b.numOwned").alias("mostOwnedNumOwned"),
    )


def best_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per publication year, the best-rated game (ties to more owners, then smaller id)."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "year", "name", "avgRating", "popularity"])
    return best_per_year_of(games)


BEST_PER_YEAR_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
r AS (SELECT year, bggId, name, avgRating, popularity.numOwned AS numOwned,
             row_number() OVER (PARTITION BY year ORDER BY avgRating DESC NULLS LAST,
                                popularity.numOwned DESC NULLS LAST, bggId) AS rn
      FROM cur WHERE year IS NOT NULL)
SELECT year, bggId AS bestId, name AS bestName, avgRating AS bestAvgRating, bggId AS mostOwnedId,
       name AS mostOwnedName, numOwned AS mostOwnedNumOwned FROM r WHERE rn = 1
"""


# --------------------------------------------------------------------------------------------
# Quality against popularity
# --------------------------------------------------------------------------------------------
def _top_list(games: DataFrame, order_sql: str, rank_name: str, k: int) -> DataFrame:
    top = games.selectExpr("bggId", "name", f"{order_sql} AS _v").orderBy(F.desc_nulls_last("_v"), "bggId").limit(k)
    return top.selectExpr(
        "bggId",
        f"name AS name_{rank_name}",
        f"CAST(row_number() OVER (ORDER BY _v DESC NULLS LAST, bggId) AS INT) AS {rank_name}",
    )


def quality_vs_popularity_of(games: DataFrame, histograms: DataFrame, k: int = 100) -> DataFrame:
    quality = _top_list(games, "bayesAvg", "rankQuality", k)
    popular = _top_list(games, "popularity.numOwned", "rankPopularity", k)
    merged = quality.join(popular, on="bggId", how="full").select(
        "bggId",
        F.nullif(F.coalesce("name_rankQuality", "name_rankPopularity"), F.lit("")).alias("name"),
        "rankQuality",
        "rankPopularity",
    )
    # At most 2k ids: a proven bound, so the id list is broadcast and only their histograms are read.
    ids = F.broadcast(merged.select(F.col("bggId").alias("gameId")))
    hist = latest_histograms(histograms.join(ids, "gameId", "left_semi"))
    pct = hist.select(F.col("gameId").alias("bggId"), pct_at_least("distribution").alias("pctGE8"))
    # The shares (one row per listed game) are broadcast, so the histogram work runs in its own
    # parallel stage. The joined list (at most 2k rows, built from two top-k lists) is then ordered
    # in one task: quality rank, then unranked games by popularity rank.
    out = merged.join(F.broadcast(pct), "bggId", "left")
    return (
        out.select("bggId", "name", "rankQuality", "rankPopularity", "pctGE8")
        .coalesce(1)
        .sortWithinPartitions(F.asc_nulls_last("rankQuality"), F.asc_nulls_last("rankPopularity"))
    )


def quality_vs_popularity(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """Top k by shrunk average merged with top k by owners, with each game's share of votes at 8+."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "name", "bayesAvg", "popularity"])
    return quality_vs_popularity_of(games, read_input(spark, source_dir, "rating_histograms"), k)


QUALITY_VS_POPULARITY_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
q AS (SELECT bggId, name, CAST(row_number() OVER (ORDER BY bayesAvg DESC NULLS LAST, bggId) AS INTEGER) AS rankQuality
      FROM (SELECT * FROM cur ORDER BY bayesAvg DESC NULLS LAST, bggId LIMIT 100)),
p AS (SELECT bggId, name, CAST(row_number() OVER (ORDER BY popularity.numOwned DESC NULLS LAST, bggId) AS INTEGER) AS rankPopularity
      FROM (SELECT * FROM cur ORDER BY popularity.numOwned DESC NULLS LAST, bggId LIMIT 100)),
h AS ({LATEST_HISTOGRAMS_SQL}),
hs AS (SELECT gameId,
              list_sum(list_transform(map_entries(distribution), lambda e: coalesce(e.value, 0))) AS total,
              list_sum(list_transform(list_filter(map_entries(distribution),
                        lambda e: TRY_CAST(trim(e.key) AS DOUBLE) >= 8), lambda e: coalesce(e.value, 0))) AS keep
       FROM h WHERE cardinality(distribution) > 0)
SELECT coalesce(q.bggId, p.bggId) AS bggId, nullif(coalesce(q.name, p.name), '') AS name, rankQuality, rankPopularity,
       CASE WHEN hs.total IS NULL OR hs.total = 0 THEN NULL ELSE 100.0 * coalesce(hs.keep, 0) / hs.total END AS pctGE8
FROM q FULL JOIN p ON q.bggId = p.bggId LEFT JOIN hs ON hs.gameId = coalesce(q.bggId, p.bggId)
"""


# --------------------------------------------------------------------------------------------
# Tags: artists, mechanics, themes
# --------------------------------------------------------------------------------------------
def _rated() -> F.Column:
    """avgRating where rated: null and 0.0 (unrated) are ignored by means."""
    return nonzero("avgRating")


def artist_counts_of(games: DataFrame) -> DataFrame:
    rows = games.select(F.explode(clean_tags("artists")).alias("artist"), _rated().alias("rating"))
    return rows.groupBy("artist").agg(F.count(F.lit(1)).alias("games"), F.avg("rating").alias("meanRating"))


def artist_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per artist (trimmed, case kept), games credited and their mean rating."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "artists", "avgRating"])
    return artist_counts_of(games)


ARTIST_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
a AS (SELECT DISTINCT bggId, trim(unnest(artists)) AS artist, nullif(avgRating, 0) AS rating FROM cur)
SELECT artist, count(*) AS games, avg(rating) AS meanRating FROM a WHERE artist <> '' GROUP BY artist
"""


def mechanic_cooccurrence_of(games: DataFrame, min_games: int = 5) -> DataFrame:
    """Pairs of mechanics sharing at least `min_games` games, with lift = P(a,b) / (P(a) P(b))."""
    sets = games.select(clean_tags("mechanics").alias("mechs"))
    # Number of games as a scalar subquery: merged from partial counts, never a driver-side action.
    n_games = games.agg(F.count(F.lit(1)).cast("double")).scalar()
    singles = sets.select(F.explode("mechs").alias("m")).groupBy("m").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        sets.select(F.explode(pairs_within("mechs")).alias("p"))
        .groupBy(F.col("p.a").alias("mechanicA"), F.col("p.b").alias("mechanicB"))
        .agg(F.count(F.lit(1)).alias("games"))
        .where(F.col("games") >= min_games)
    )
    a = singles.select(F.col("m").alias("mechanicA"), F.col("n").alias("nA"))
    b = singles.select(F.col("m").alias("mechanicB"), F.col("n").alias("nB"))
    return (
        pairs.join(a, "mechanicA")
        .join(b, "mechanicB")
        .select(
            "mechanicA",
            "mechanicB",
            "games",
            (F.col("games") * n_games / (F.col("nA") * F.col("nB"))).alias("lift"),
        )
    )


def mechanic_cooccurrence(spark: SparkSession, source_dir: str, min_games: int = 5) -> DataFrame:
    """How often two mechanics appear on the same game, with lift."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "mechanics"])
    return mechanic_cooccurrence_of(games, min_games)


MECHANIC_COOCCURRENCE_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
m AS (SELECT DISTINCT bggId, trim(unnest(mechanics)) AS mech FROM cur),
m2 AS (SELECT * FROM m WHERE mech <> ''),
n AS (SELECT count(*) AS n FROM cur),
s AS (SELECT mech, count(*) AS c FROM m2 GROUP BY mech),
p AS (SELECT a.mech AS mechanicA, b.mech AS mechanicB, count(*) AS games FROM m2 a JOIN m2 b
      ON a.bggId = b.bggId AND a.mech < b.mech GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT mechanicA, mechanicB, games, games * n.n * 1.0 / (sa.c * sb.c) AS lift
FROM p, n, s sa, s sb WHERE sa.mech = mechanicA AND sb.mech = mechanicB
"""


def theme_trend_by_year_of(games: DataFrame, first_year: int = 1900, last_year: int = 2026) -> DataFrame:
    games = games.where(F.col("year").between(first_year, last_year))
    per_year = games.groupBy("year").agg(F.count(F.lit(1)).alias("yearGames"))
    per_theme = (
        games.select("year", F.explode(clean_tags("themes")).alias("theme"))
        .groupBy("year", "theme")
        .agg(F.count(F.lit(1)).alias("games"))
    )
    return per_theme.join(per_year, "year").select(
        F.col("year").cast("int"), "theme", "games", (F.col("games") / F.col("yearGames")).alias("share")
    )


def theme_trend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year (1900-2026) and theme, games and the share of that year's games."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "year", "themes"])
    return theme_trend_by_year_of(games)


THEME_TREND_BY_YEAR_SQL = f"""
WITH cur AS (SELECT * FROM ({CURRENT_GAMES_SQL}) WHERE year BETWEEN 1900 AND 2026),
y AS (SELECT year, count(*) AS n FROM cur GROUP BY year),
t AS (SELECT DISTINCT bggId, year, trim(unnest(themes)) AS theme FROM cur)
SELECT t.year, theme, count(*) AS games, count(*) * 1.0 / any_value(y.n) AS share
FROM t JOIN y ON t.year = y.year WHERE theme <> '' GROUP BY t.year, theme
"""


def mechanic_trend_by_year_of(games: DataFrame, first_year: int = 1900, last_year: int = 2026) -> DataFrame:
    rows = games.where(F.col("year").between(first_year, last_year)).select(
        "year", F.explode(clean_tags("mechanics")).alias("mechanic"), _rated().alias("rating")
    )
    return rows.groupBy("year", "mechanic").agg(
        F.count(F.lit(1)).alias("games"), F.avg("rating").alias("meanRating")
    )


def mechanic_trend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year (1900-2026) and mechanic, games and their mean rating."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "year", "mechanics", "avgRating"])
    return mechanic_trend_by_year_of(games)


MECHANIC_TREND_BY_YEAR_SQL = f"""
WITH cur AS (SELECT * FROM ({CURRENT_GAMES_SQL}) WHERE year BETWEEN 1900 AND 2026),
t AS (SELECT DISTINCT bggId, year, trim(unnest(mechanics)) AS mechanic, nullif(avgRating, 0) AS rating FROM cur)
SELECT year, mechanic, count(*) AS games, avg(rating) AS meanRating FROM t WHERE mechanic <> '' GROUP BY year, mechanic
"""


def decade_summary_of(games: DataFrame, first_year: int = 1000, last_year: int = 2026) -> DataFrame:
    games = games.where(F.col("year").between(first_year, last_year)).withColumn(
        "decade", (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int")
    )
    totals = games.groupBy("decade").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(_rated()).alias("meanRating"),
        F.coalesce(F.sum(_owned()), F.lit(0)).cast("long").alias("sumOwned"),
    )
    counts = (
        games.select("decade", F.explode(clean_tags("mechanics")).alias("mechanic"))
        .groupBy("decade", "mechanic")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most games first, then the smallest name.
    top = counts.groupBy("decade").agg(
        F.min_by("mechanic", F.struct(-F.col("n"), F.col("mechanic"))).alias("topMechanic")
    )
    return totals.join(top, "decade", "left").select("decade", "games", "meanRating", "sumOwned", "topMechanic")


def decade_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per decade (years 1000-2026): games, mean rating, total owners and the most common mechanic."""
    games = load_current_games(
        spark, source_dir, ["exportedAt", "numRatings", "year", "avgRating", "popularity", "mechanics"]
    )
    return decade_summary_of(games)


DECADE_SUMMARY_SQL = f"""
WITH cur AS (SELECT *, CAST(year - year % 10 AS INTEGER) AS decade FROM ({CURRENT_GAMES_SQL})
             WHERE year BETWEEN 1000 AND 2026),
tot AS (SELECT decade, count(*) AS games, avg(nullif(avgRating, 0)) AS meanRating,
               CAST(coalesce(sum(popularity.numOwned), 0) AS BIGINT) AS sumOwned FROM cur GROUP BY decade),
m AS (SELECT DISTINCT bggId, decade, trim(unnest(mechanics)) AS mechanic FROM cur),
c AS (SELECT decade, mechanic, count(*) AS n FROM m WHERE mechanic <> '' GROUP BY decade, mechanic),
top AS (SELECT decade, mechanic AS topMechanic FROM c
        QUALIFY row_number() OVER (PARTITION BY decade ORDER BY n DESC, mechanic) = 1)
SELECT tot.decade, games, meanRating, sumOwned, topMechanic FROM tot LEFT JOIN top ON tot.decade = top.decade
"""


def best_per_mechanic_of(games: DataFrame, k: int = 3) -> DataFrame:
    rows = games.where(F.col("bayesAvg").isNotNull() & (F.col("bayesAvg") != 0)).select(
        F.explode(clean_tags("mechanics")).alias("mechanic"), "bggId", "name", "bayesAvg"
    )
    # row_number() <= k is planned as a WindowGroupLimit that also runs before the shuffle,
    # so a mechanic carried by a large share of games ships at most k rows per input partition.
    w = Window.partitionBy("mechanic").orderBy(F.desc("bayesAvg"), F.asc("bggId"))
    return (
        rows.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("mechanic", F.col("position").cast("int"), "bggId", "name", "bayesAvg")
    )


def best_per_mechanic(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Per mechanic, the k games with the highest shrunk average (unranked games left out)."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "name", "bayesAvg", "mechanics"])
    return best_per_mechanic_of(games, k)


BEST_PER_MECHANIC_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
m AS (SELECT DISTINCT bggId, name, bayesAvg, trim(unnest(mechanics)) AS mechanic FROM cur
      WHERE bayesAvg IS NOT NULL AND bayesAvg <> 0),
r AS (SELECT mechanic, CAST(row_number() OVER (PARTITION BY mechanic ORDER BY bayesAvg DESC, bggId) AS INTEGER) AS position,
             bggId, name, bayesAvg FROM m WHERE mechanic <> '')
SELECT * FROM r WHERE position <= 3
"""


# --------------------------------------------------------------------------------------------
# Rank lists, fit, samples
# --------------------------------------------------------------------------------------------
def rank_list_positions_of(games: DataFrame) -> DataFrame:
    entries = games.select("bggId", F.explode("ranks").alias("list", "value"))
    numeric = F.col("value").rlike(r"^[0-9]+\z")
    digits = F.regexp_replace("value", "^0+(?=[0-9])", "")  # of equal length, digits sort like numbers of any size
    position = F.when(numeric, F.struct(F.length(digits), digits))
    return entries.groupBy("list").agg(
        F.count_if(numeric).alias("ranked"),
        F.count_if(~numeric | F.col("value").isNull()).alias("unranked"),
        F.min_by(F.when(numeric, F.col("bggId")), F.when(numeric, F.struct(position, F.col("bggId")))).alias("bestId"),
    )


def rank_list_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ranked list: games with a numeric position, games without one, and the best-ranked game."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "ranks"])
    return rank_list_positions_of(games)


RANK_LIST_POSITIONS_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
e AS (SELECT bggId, unnest(map_entries(ranks)) AS e FROM cur),
r AS (SELECT bggId, e.key AS list, e.value AS value, regexp_full_match(e.value, '[0-9]+') AS num FROM e)
SELECT list, count(*) FILTER (WHERE num) AS ranked, count(*) FILTER (WHERE NOT num OR value IS NULL) AS unranked,
       arg_min(bggId, (TRY_CAST(value AS DECIMAL(38,0)), bggId)) FILTER (WHERE num) AS bestId
FROM r GROUP BY list
"""


def quality_popularity_fit_of(games: DataFrame) -> DataFrame:
    pts = games.where(
        F.col("bayesAvg").isNotNull() & (F.col("bayesAvg") > 0) & _owned().isNotNull()
    ).select(F.log10(F.lit(1.0) + _owned()).alias("x"), F.col("bayesAvg").alias("y"))
    agg = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("vx"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    return agg.select(
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).otherwise(1.0)).alias(
            "r2"
        ),
    )


def quality_popularity_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of shrunk average against log10(1 + owners), over ranked games."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "bayesAvg", "popularity"])
    return quality_popularity_fit_of(games)


QUALITY_POPULARITY_FIT_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
p AS (SELECT log10(1 + popularity.numOwned) AS x, bayesAvg AS y FROM cur
      WHERE bayesAvg IS NOT NULL AND bayesAvg > 0 AND popularity.numOwned IS NOT NULL)
SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2 FROM p
"""


def sample_valid_games(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """A handful of current games whose publication year is at least 1000."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "name", "year"])
    return games.where(F.col("year") >= 1000).orderBy("bggId").limit(n).select("bggId", "name", "year")


# --------------------------------------------------------------------------------------------
# Histograms and global rank
# --------------------------------------------------------------------------------------------
def histogram_stats_of(histograms: DataFrame) -> DataFrame:
    latest = latest_histograms(histograms)
    total = histogram_total("distribution")
    keep = histogram_keep("distribution")
    return latest.select(
        "gameId",
        total.alias("total"),
        keep.alias("keep"),
        F.when(total.isNotNull() & (total != 0), F.lit(100.0) * keep / total).alias("pctGE8"),
        mean_vote("distribution").alias("meanVote"),
    )


def histogram_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game: vote total, votes at 8+, their share and the mean vote, from its latest histogram."""
    return histogram_stats_of(read_input(spark, source_dir, "rating_histograms"))


HISTOGRAM_STATS_SQL = f"""
WITH h AS ({LATEST_HISTOGRAMS_SQL}),
e AS (SELECT gameId, distribution, map_entries(distribution) AS es FROM h),
s AS (SELECT gameId, distribution,
        CASE WHEN cardinality(distribution) > 0 THEN list_sum(list_transform(es, lambda x: coalesce(x.value, 0))) END AS total,
        CASE WHEN cardinality(distribution) > 0 THEN coalesce(list_sum(list_transform(list_filter(es,
             lambda x: TRY_CAST(trim(x.key) AS DOUBLE) >= 8), lambda x: coalesce(x.value, 0))), 0) END AS keep,
        list_sum(list_transform(list_filter(es, lambda x: TRY_CAST(trim(x.key) AS DOUBLE) IS NOT NULL),
             lambda x: coalesce(x.value, 0))) AS w,
        list_sum(list_transform(list_filter(es, lambda x: TRY_CAST(trim(x.key) AS DOUBLE) IS NOT NULL),
             lambda x: TRY_CAST(trim(x.key) AS DOUBLE) * coalesce(x.value, 0))) AS wx
      FROM e)
SELECT gameId, total, keep, CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE 100.0 * keep / total END AS pctGE8,
       CASE WHEN w IS NULL OR w = 0 THEN NULL ELSE wx / w END AS meanVote FROM s
"""


def global_dense_rank_bayes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of every current game by shrunk average (null read as 0), computed bucket-parallel."""
    games = load_current_games(spark, source_dir, ["exportedAt", "numRatings", "bayesAvg"])
    values = games.select("bggId", F.coalesce(F.col("bayesAvg"), F.lit(0.0)).alias("value"))
    return dense_rank_desc(values, "value", "rank").select("bggId", "value", "rank")


GLOBAL_DENSE_RANK_BAYES_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL})
SELECT bggId, coalesce(bayesAvg, 0.0) AS value,
       CAST(dense_rank() OVER (ORDER BY coalesce(bayesAvg, 0.0) DESC) AS BIGINT) AS rank FROM cur
"""
