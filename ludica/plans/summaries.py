"""Summary tables of the current games and the queries served from them.

Each builder computes its summary as one plan over the current games and writes it to the catalogue's
warehouse: the mechanic summary is replaced whole; the theme-count, pair and yearly summaries are
upserted by key (other rows stay); the rank cache is written in one pass. Summaries fill nulls where
the direct queries ignore them (a missing shrunk average falls back to the average rating, a missing
spread counts as 0), and the rank cache ranks densely where the direct query numbers positions.

A served query probes its summary with a one-row read and answers from it when it holds a row,
falling back to the direct plan when it is empty or was never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.functions.histograms import pct_at_least
from ludica.functions.tags import array_count
from ludica.operators.latest import current_games, latest_histograms
from ludica.operators.ranking import dense_rank_desc
from ludica.operators.tables import Warehouse
from ludica.plans import catalogue as cat
from ludica.plans.credits import credit_entries, flag_names
from ludica.plans.catalogue import pair_rows
from ludica.plans.games import BUILD_GAMES_SQL, build_games_table
from ludica.session import computed_once, default_warehouse
from ludica.sources.inputs import read_input

MECHANIC_STATS = "mechanic_stats"
THEME_COUNTS = "theme_count_rank"
PAIR_STATS = "designer_publisher_stats"
YEARLY_STATS = "yearly_stats"
RANK_CACHE = "rank_cache"
GAMES = "games"  # the normalised games table, written first by a full refresh


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, default_warehouse(spark, source_dir))


def _games(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    base = ["exportedAt", "numRatings"]
    return current_games(read_input(spark, source_dir, "game_docs"), base + [c for c in columns if c not in base])


# --------------------------------------------------------------------------------------------
# Builders: the computed summaries
# --------------------------------------------------------------------------------------------
def mechanic_stats_table(games: DataFrame, min_rating: float = 8.0) -> DataFrame:
    rows = games.where(F.col("avgRating") > F.lit(min_rating)).select(
        F.explode("mechanics").alias("mechanic"),
        "avgRating",
        F.coalesce("bayesAvg", "avgRating").alias("bayes"),
        F.coalesce("stdDev", F.lit(0.0)).alias("spread"),
        "numRatings",
        F.col("popularity.numOwned").alias("numOwned"),
    )
    return rows.groupBy("mechanic").agg(
        F.count(F.lit(1)).alias("gamesCount"),
        F.avg("avgRating").alias("avgAvgRating"),
        F.avg("bayes").alias("avgBayes"),
        F.coalesce(F.sum("numRatings"), F.lit(0)).cast("long").alias("sumNumRatings"),
        F.coalesce(F.sum("numOwned"), F.lit(0)).cast("long").alias("sumNumOwned"),
        F.avg("spread").alias("avgStdDev"),
    )


def theme_counts_table(games: DataFrame) -> DataFrame:
    return games.select(
        "bggId",
        "name",
        array_count("themes").cast("int").alias("themesCount"),
        "avgRating",
        F.coalesce(F.col("popularity.numOwned"), F.lit(0)).cast("long").alias("numOwned"),
    )


def pair_stats_table(games: DataFrame, designers: DataFrame, publishers: DataFrame) -> DataFrame:
    """Per (designer, publisher): combinations over games (repeats multiply), ratings, mean rating.

    `designers` and `publishers` are (bggId, name, copies) entries. A game with a designer listed `a`
    times and a publisher listed `b` times contributes `a * b` combinations, so repeats are counted
    without materialising them.
    """
    pairs = designers.select("bggId", F.col("name").alias("designer"), F.col("copies").alias("_a")).join(
        publishers.select("bggId", F.col("name").alias("publisher"), F.col("copies").alias("_b")), "bggId"
    )
    rated = pairs.join(games.select("bggId", "numRatings", F.coalesce("avgRating", "bayesAvg").alias("_r")), "bggId")
    weight = F.col("_a") * F.col("_b")
    stats = rated.groupBy("designer", "publisher").agg(
        F.sum(weight).alias("gamesCount"),
        F.coalesce(F.sum(weight * F.col("numRatings")), F.lit(0)).cast("long").alias("sumNumRatings"),
        (F.sum(weight * F.col("_r")) / F.sum(F.when(F.col("_r").isNotNull(), weight))).alias("avgRating"),
    )
    return stats.select(
        "designer",
        "publisher",
        F.concat("designer", F.lit("||"), "publisher").alias("pair"),
        F.col("gamesCount").cast("long").alias("gamesCount"),
        "sumNumRatings",
        "avgRating",
    )


def pair_stats_of(spark: SparkSession, source_dir: str, games: DataFrame) -> DataFrame:
    return pair_stats_table(
        games,
        credit_entries(spark, source_dir, games, "designers"),
        credit_entries(spark, source_dir, games, "publishers"),
    )


def yearly_stats_table(games: DataFrame) -> DataFrame:
    return (
        games.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.avg(F.coalesce("avgRating", "bayesAvg")).alias("avgRating"),
            F.count(F.lit(1)).alias("gamesCount"),
            F.coalesce(F.sum("popularity.numOwned"), F.lit(0)).cast("long").alias("sumOwned"),
        )
    )


def rank_cache_table(games: DataFrame, histograms: DataFrame) -> DataFrame:
    """Dense ranks by shrunk average and by owners (null read as 0), plus the share of votes at 8+."""
    base = games.select(
        "bggId",
        "name",
        F.coalesce("bayesAvg", F.lit(0.0)).alias("_q"),
        F.coalesce(F.col("popularity.numOwned"), F.lit(0)).cast("double").alias("_p"),
    )
    ranked = dense_rank_desc(dense_rank_desc(base, "_q", "rankQuality"), "_p", "rankPopularity")
    return with_share_of_high_votes(ranked, histograms).select("bggId", "name", "rankQuality", "rankPopularity", "pctGE8")


def with_share_of_high_votes(games: DataFrame, histograms: DataFrame) -> DataFrame:
    """Adds `pctGE8`, the share of votes at 8 or above in each game's latest histogram."""
    pct = latest_histograms(histograms).select(
        F.col("gameId").alias("bggId"), pct_at_least("distribution").alias("pctGE8")
    )
    return games.join(pct, "bggId", "left")


# --------------------------------------------------------------------------------------------
# Builder jobs: compute and write
# --------------------------------------------------------------------------------------------
def build_mechanic_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the per-mechanic summary of highly rated games with null fallbacks (table replaced)."""
    table = mechanic_stats_table(
        _games(spark, source_dir, ["avgRating", "bayesAvg", "stdDev", "popularity", "mechanics"])
    )
    return warehouse_for(spark, source_dir).overwrite(MECHANIC_STATS, table)


def build_theme_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current game with its theme count, rating and owners, upserted by game id."""
    table = computed_once(theme_counts_table(_games(spark, source_dir, ["name", "themes", "avgRating", "popularity"])))
    warehouse_for(spark, source_dir).upsert(THEME_COUNTS, table, ["bggId"])
    return table


def build_pair_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per designer-publisher pair (credits filled from the link files), upserted by the pair."""
    games = _games(spark, source_dir, ["designers", "publishers", "avgRating", "bayesAvg"])
    table = computed_once(pair_stats_of(spark, source_dir, games))
    warehouse_for(spark, source_dir).upsert(PAIR_STATS, table, ["designer", "publisher"])
    return table


def build_yearly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: mean rating with fallback, game count and owners, upserted by year."""
    table = computed_once(yearly_stats_table(_games(spark, source_dir, ["year", "avgRating", "bayesAvg", "popularity"])))
    warehouse_for(spark, source_dir).upsert(YEARLY_STATS, table, ["year"])
    return table


def build_rank_cache(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense quality and popularity ranks and the share of 8+ votes for every game, written in one pass."""
    games = computed_once(_games(spark, source_dir, ["name", "bayesAvg", "popularity"]))  # ranked twice
    table = rank_cache_table(games, read_input(spark, source_dir, "rating_histograms"))
    return warehouse_for(spark, source_dir).overwrite(RANK_CACHE, table)


def pair_counts_table(designer_flags: DataFrame, publisher_flags: DataFrame) -> DataFrame:
    d = flag_names(designer_flags).select("id", F.col("names").alias("designers"))
    p = flag_names(publisher_flags).select("id", F.col("names").alias("publishers"))
    pairs = pair_rows(d.join(p, "id").select("designers", "publishers"))
    counts = pairs.groupBy("designer", "publisher").agg(F.count(F.lit(1)).alias("gamesCount"))
    return counts.select(
        "designer",
        "publisher",
        "gamesCount",
        F.lit(None).cast("long").alias("sumNumRatings"),
        F.lit(None).cast("double").alias("avgRating"),
    )


def build_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Designer-publisher co-credit counts from the two indicator matrices, upserted into the pair table.

    Matrix rows carry no ratings, so the upserted rows have null rating columns.
    """
    matrices = (read_input(spark, source_dir, name) for name in ("designer_flags", "publisher_flags"))
    table = computed_once(pair_counts_table(*matrices))
    written = table.withColumn("pair", F.concat("designer", F.lit("||"), "publisher"))
    warehouse_for(spark, source_dir).upsert(PAIR_STATS, written, ["designer", "publisher"])
    return table


# --------------------------------------------------------------------------------------------
# Served queries
# --------------------------------------------------------------------------------------------
MECHANIC_COLUMNS = ["mechanic", "gamesCount", "avgAvgRating", "avgBayes", "sumNumRatings", "sumNumOwned", "avgStdDev"]


def served_mechanics(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top mechanics from the mechanic summary, or computed directly the same way when it is empty."""
    wh = warehouse_for(spark, source_dir)
    order = [F.desc("gamesCount"), F.asc("mechanic")]
    table = wh.read_if_rows(MECHANIC_STATS)
    if table is not None:
        return table.orderBy(*order).limit(k).select(*MECHANIC_COLUMNS)
    # Computed directly, the summary's own aggregates give the rows the table would hold.
    table = mechanic_stats_table(
        _games(spark, source_dir, ["avgRating", "bayesAvg", "stdDev", "popularity", "mechanics"])
    )
    return table.orderBy(*order).limit(k).select(*MECHANIC_COLUMNS)


def served_themes(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top most-themed games from the theme-count summary, or directly when it is empty."""
    wh = warehouse_for(spark, source_dir)
    order = [F.desc("themesCount"), F.desc_nulls_last("avgRating"), F.asc("bggId")]
    cols = ["bggId", "name", "themesCount", "avgRating", "numOwned"]
    summary = wh.read_if_rows(THEME_COUNTS)
    if summary is not None:
        return summary.orderBy(*order).limit(k).select(*cols)
    table = theme_counts_table(_games(spark, source_dir, ["name", "themes", "avgRating", "popularity"]))
    return table.orderBy(*order).limit(k).select(*cols)


def served_pairs(spark: SparkSession, source_dir: str, k: int = 5, min_ratings: int = 500) -> DataFrame:
    """Top pairs from the pair summary when it has a qualifying row, else the direct top 20."""
    wh = warehouse_for(spark, source_dir)
    qualifies = F.col("sumNumRatings") >= min_ratings
    cols = ["designer", "publisher", "gamesCount", "sumNumRatings", "avgRating"]
    summary = wh.read_if_rows(PAIR_STATS, qualifies)
    if summary is not None:
        return (
            summary.where(qualifies)
            .orderBy(F.desc("gamesCount"), "designer", "publisher")
            .limit(k)
            .select(*cols)
        )
    return cat.top_pairs(spark, source_dir)


def served_years(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """First years of the yearly summary, or the best game of the first years when it is empty."""
    wh = warehouse_for(spark, source_dir)
    summary = wh.read_if_rows(YEARLY_STATS)
    if summary is not None:
        return (
            summary.orderBy("year")
            .limit(k)
            .select(
                "year",
                "avgRating",
                "gamesCount",
                "sumOwned",
                F.lit(None).cast("long").alias("bestId"),
                F.lit(None).cast("string").alias("bestName"),
                F.lit(None).cast("double").alias("bestAvgRating"),
            )
        )
    best = cat.best_per_year_of(_games(spark, source_dir, ["year", "name", "avgRating", "popularity"]))
    return best.orderBy("year").limit(k).select(
        "year",
        F.lit(None).cast("double").alias("avgRating"),
        F.lit(None).cast("long").alias("gamesCount"),
        F.lit(None).cast("long").alias("sumOwned"),
        "bestId",
        "bestName",
        "bestAvgRating",
    )


def served_ranks(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top games of the rank cache by quality rank, or the top by shrunk average when it is empty."""
    wh = warehouse_for(spark, source_dir)
    summary = wh.read_if_rows(RANK_CACHE)
    if summary is not None:
        # Dense ranks start at 1 and have no gaps, so the first k rows have rank <= k: a selective
        # filter (pruned by file statistics) ahead of the small sort.
        return (
            summary.where(F.col("rankQuality") <= k)
            .orderBy("rankQuality", "bggId")
            .limit(k)
            .select(
                "bggId", "name", "rankQuality", "rankPopularity", "pctGE8", F.lit(None).cast("double").alias("bayesAvg")
            )
        )
    games = _games(spark, source_dir, ["name", "bayesAvg"])
    return games.orderBy(F.desc_nulls_last("bayesAvg"), "bggId").limit(k).select(
        "bggId",
        "name",
        F.lit(None).cast("long").alias("rankQuality"),
        F.lit(None).cast("long").alias("rankPopularity"),
        F.lit(None).cast("double").alias("pctGE8"),
        "bayesAvg",
    )


# --------------------------------------------------------------------------------------------
# Full refresh
# --------------------------------------------------------------------------------------------
def refresh_all_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the games table, then replace all five summaries; one row per table with its row count.

    Each table is swapped in only when its new version is complete, so a stopped refresh leaves the
    previous versions current and rerunning it produces the same tables.
    """
    wh = warehouse_for(spark, source_dir)
    games_tbl = wh.overwrite(GAMES, build_games_table(spark, source_dir))
    cols = ["name", "year", "avgRating", "bayesAvg", "stdDev", "popularity", "mechanics", "themes", "designers", "publishers"]
    games = computed_once(_games(spark, source_dir, cols))  # they feed all five summaries
    written = {
        GAMES: games_tbl,
        MECHANIC_STATS: wh.overwrite(MECHANIC_STATS, mechanic_stats_table(games)),
        THEME_COUNTS: wh.overwrite(THEME_COUNTS, theme_counts_table(games)),
        PAIR_STATS: wh.overwrite(PAIR_STATS, pair_stats_of(spark, source_dir, games)),
        YEARLY_STATS: wh.overwrite(YEARLY_STATS, yearly_stats_table(games)),
        RANK_CACHE: wh.overwrite(RANK_CACHE, rank_cache_table(games, read_input(spark, source_dir, "rating_histograms"))),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the summaries and the served queries.
# --------------------------------------------------------------------------------------------
BUILD_MECHANIC_STATS_SQL = f"""
WITH cur AS ({cat.CURRENT_GAMES_SQL}),
m AS (SELECT unnest(mechanics) AS mechanic, avgRating, coalesce(bayesAvg, avgRating) AS bayes,
             coalesce(stdDev, 0) AS spread, numRatings, popularity.numOwned AS numOwned FROM cur WHERE avgRating > 8)
SELECT mechanic, count(*) AS gamesCount, avg(avgRating) AS avgAvgRating, avg(bayes) AS avgBayes,
       CAST(coalesce(sum(numRatings), 0) AS BIGINT) AS sumNumRatings,
       CAST(coalesce(sum(numOwned), 0) AS BIGINT) AS sumNumOwned, avg(spread) AS avgStdDev
FROM m GROUP BY mechanic
"""

BUILD_THEME_COUNTS_SQL = f"""
WITH cur AS ({cat.CURRENT_GAMES_SQL})
SELECT bggId, name, CAST(coalesce(len(themes), 0) AS INTEGER) AS themesCount, avgRating,
       CAST(coalesce(popularity.numOwned, 0) AS BIGINT) AS numOwned FROM cur
"""

BUILD_YEARLY_STATS_SQL = f"""
WITH cur AS ({cat.CURRENT_GAMES_SQL})
SELECT year, avg(coalesce(avgRating, bayesAvg)) AS avgRating, count(*) AS gamesCount,
       CAST(coalesce(sum(popularity.numOwned), 0) AS BIGINT) AS sumOwned
FROM cur WHERE year IS NOT NULL GROUP BY year
"""


def _pair_stats_sql() -> str:
    from ludica.plans.credits import _filled_games_sql

    return f"""
WITH {_filled_games_sql()},
d AS (SELECT unnest(fd) AS designer, fp, numRatings, coalesce(avgRating, bayesAvg) AS r FROM g),
p AS (SELECT designer, unnest(fp) AS publisher, numRatings, r FROM d)
SELECT designer, publisher, designer || '||' || publisher AS pair, count(*) AS gamesCount,
       CAST(coalesce(sum(numRatings), 0) AS BIGINT) AS sumNumRatings, avg(r) AS avgRating
FROM p GROUP BY designer, publisher
"""


BUILD_PAIR_STATS_SQL = _pair_stats_sql()

BUILD_RANK_CACHE_SQL = f"""
WITH cur AS ({cat.CURRENT_GAMES_SQL}),
h AS ({cat.LATEST_HISTOGRAMS_SQL}),
hs AS (SELECT gameId,
              list_sum(list_transform(map_entries(distribution), lambda e: coalesce(e.value, 0))) AS total,
              coalesce(list_sum(list_transform(list_filter(map_entries(distribution),
                        lambda e: TRY_CAST(trim(e.key) AS DOUBLE) >= 8), lambda e: coalesce(e.value, 0))), 0) AS keep
       FROM h WHERE cardinality(distribution) > 0)
SELECT bggId, name,
       CAST(dense_rank() OVER (ORDER BY coalesce(bayesAvg, 0) DESC) AS BIGINT) AS rankQuality,
       CAST(dense_rank() OVER (ORDER BY coalesce(popularity.numOwned, 0) DESC) AS BIGINT) AS rankPopularity,
       CASE WHEN hs.total IS NULL OR hs.total = 0 THEN NULL ELSE 100.0 * hs.keep / hs.total END AS pctGE8
FROM cur LEFT JOIN hs ON hs.gameId = cur.bggId
"""

SERVED_MECHANICS_SQL = f"""
SELECT * FROM ({BUILD_MECHANIC_STATS_SQL}) ORDER BY gamesCount DESC, mechanic LIMIT 5
"""

SERVED_THEMES_SQL = f"""
SELECT * FROM ({BUILD_THEME_COUNTS_SQL}) ORDER BY themesCount DESC, avgRating DESC NULLS LAST, bggId LIMIT 5
"""

SERVED_PAIRS_SQL = f"""
SELECT designer, publisher, gamesCount, sumNumRatings, avgRating FROM ({BUILD_PAIR_STATS_SQL})
WHERE sumNumRatings >= 500 ORDER BY gamesCount DESC, designer, publisher LIMIT 5
"""

SERVED_YEARS_SQL = f"""
SELECT year, avgRating, gamesCount, sumOwned, CAST(NULL AS BIGINT) AS bestId, CAST(NULL AS VARCHAR) AS bestName,
       CAST(NULL AS DOUBLE) AS bestAvgRating
FROM ({BUILD_YEARLY_STATS_SQL}) ORDER BY year LIMIT 5
"""

SERVED_RANKS_SQL = f"""
SELECT bggId, name, rankQuality, rankPopularity, pctGE8, CAST(NULL AS DOUBLE) AS bayesAvg
FROM ({BUILD_RANK_CACHE_SQL}) ORDER BY rankQuality, bggId LIMIT 5
"""


def _pair_counts_sql() -> str:
    from ludica.plans.credits import _fold_matrix_sql

    return f"""
WITH d AS ({_fold_matrix_sql("designer_flags", "designers")}),
p AS ({_fold_matrix_sql("publisher_flags", "publishers")}),
x AS (SELECT unnest(d.names) AS designer, p.names AS pn FROM d JOIN p USING (id)),
y AS (SELECT designer, unnest(pn) AS publisher FROM x)
SELECT designer, publisher, count(*) AS gamesCount, CAST(NULL AS BIGINT) AS sumNumRatings, CAST(NULL AS DOUBLE) AS avgRating
FROM y GROUP BY designer, publisher
"""


BUILD_PAIR_COUNTS_SQL = _pair_counts_sql()


def _refresh_counts_sql() -> str:
    tables = {
        GAMES: BUILD_GAMES_SQL,
        MECHANIC_STATS: BUILD_MECHANIC_STATS_SQL,
        THEME_COUNTS: BUILD_THEME_COUNTS_SQL,
        PAIR_STATS: BUILD_PAIR_STATS_SQL,
        YEARLY_STATS: BUILD_YEARLY_STATS_SQL,
        RANK_CACHE: BUILD_RANK_CACHE_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS \"table\", CAST(count(*) AS BIGINT) AS rows FROM ({sql})" for name, sql in tables.items()
    )


# Reference SQL (DuckDB dialect): row counts of every table a full refresh writes.
REFRESH_ALL_SUMMARIES_SQL = _refresh_counts_sql()
