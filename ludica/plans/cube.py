"""Figures for a dashboard that filters the catalogue by decade, mechanic and theme in any combination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.functions.tags import clean_tags
from ludica.plans.catalogue import CURRENT_GAMES_SQL, load_current_games

FIRST_YEAR, LAST_YEAR = 1000, 2026
KEYS = ("decade", "mechanic", "theme")


def catalogue_cube_of(games: DataFrame) -> DataFrame:
    """Games, mean rating and owners for every combination of decade, mechanic and theme; null stands for any.

    A game counts once in each row that it fits, so subtotals aren't sums of their parts over tags. Over decades
    they are, since a game has at most one: those subtotals are added up from rows that are already grouped.
    """
    decade = F.when(F.col("year").between(FIRST_YEAR, LAST_YEAR), F.col("year") - F.pmod("year", F.lit(10))).cast("int")
    or_any = lambda tags: F.explode(F.concat(clean_tags(tags), F.array(F.lit(None).cast("string"))))
    rating, owned = F.nullif(F.col("avgRating"), F.lit(0.0)).alias("rating"), F.col("popularity.numOwned").alias("owned")
    rows = games.select(decade.alias("decade"), or_any("mechanics").alias("mechanic"), "themes", rating, owned)
    rows = rows.select("decade", "mechanic", or_any("themes").alias("theme"), "rating", "owned")
    cells = rows.groupBy(*KEYS).agg(
        F.count("*").alias("games"), F.count("rating").alias("rated"), F.sum("rating").alias("total"), F.sum("owned").alias("owned")
    )
    both = F.explode(F.array_distinct(F.array("decade", F.lit(None).cast("int"))))
    sums = cells.withColumn("decade", both).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("games", "rated", "total", "owned")])
    mean = F.when(F.col("rated") > 0, F.col("total") / F.col("rated")).alias("meanRating")
    return sums.select(*KEYS, "games", mean, F.coalesce("owned", F.lit(0)).cast("bigint").alias("sumOwned"))


def catalogue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The figures over every game's current copy."""
    columns = ["exportedAt", "numRatings", "year", "avgRating", "popularity", "mechanics", "themes"]
    return catalogue_cube_of(load_current_games(spark, source_dir, columns))


CATALOGUE_CUBE_SQL = f"""
WITH cur AS (SELECT *, CASE WHEN year BETWEEN 1000 AND 2026 THEN CAST(year - year % 10 AS INTEGER) END AS dec FROM ({CURRENT_GAMES_SQL})),
d AS (SELECT bggId, dec AS decade FROM cur WHERE dec IS NOT NULL UNION ALL SELECT bggId, NULL FROM cur),
m AS (SELECT * FROM (SELECT DISTINCT bggId, trim(unnest(mechanics)) AS mechanic FROM cur) WHERE mechanic <> ''
      UNION ALL SELECT bggId, NULL FROM cur),
t AS (SELECT * FROM (SELECT DISTINCT bggId, trim(unnest(themes)) AS theme FROM cur) WHERE theme <> ''
      UNION ALL SELECT bggId, NULL FROM cur)
SELECT decade, mechanic, theme, count(*) AS games, avg(nullif(avgRating, 0)) AS meanRating,
       CAST(coalesce(sum(popularity.numOwned), 0) AS BIGINT) AS sumOwned
FROM cur JOIN d USING (bggId) JOIN m USING (bggId) JOIN t USING (bggId)
GROUP BY decade, mechanic, theme
"""
