"""Vote histograms found under whichever id an export gives a game.

Exports name a game in up to four id columns. Every row is reachable under each id that it has, compared as
text, and the last row of an id wins. The rows are reduced to one for each id before the join, so a game never
comes out twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.functions.histograms import histogram_total, histogram_total_sql
from ludica.plans.wide_histograms import RATING_HISTOGRAM_WIDE_SQL, line_histograms
from ludica.sources.inputs import input_path, read_input

ID_COLUMNS = ("gameId", "BGGId", "id", "_id")
HISTOGRAM_COLUMNS = ("distribution", "ratingsDistribution", "dist")  # names of the map, in order of preference


def candidate_ids(df: DataFrame) -> Column:
    """All ids that a row has, as text: null, 0 and empty cells name no game."""
    present = {c.lower(): c for c in df.columns}  # Spark takes names that differ only in case for one
    ids = [F.col(present[c.lower()]).cast("string") for c in ID_COLUMNS if c.lower() in present]
    return F.array_distinct(F.filter(F.array(*ids), lambda i: i.isNotNull() & ~i.isin("", "0")))


def histogram_of(df: DataFrame) -> Column:
    """The map under the first of its usual names that isn't null."""
    return F.coalesce(*[F.col(c) for c in HISTOGRAM_COLUMNS if c in df.columns])


def last_by_id(exports: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """(key, source, distribution): for every id the last row that names it.

    `exports` are given oldest first, each with its name and the SQL expressions by which its rows are ordered.
    """
    rows = None
    for age, (name, df, order) in enumerate(exports):
        named = df.withColumn("distribution", histogram_of(df))
        # Places are compared as numbers; an export with fewer of them has nulls, which come first.
        places = [F.expr(order[i]).cast("decimal(38,6)") if i < len(order) else F.lit(None).cast("decimal(38,6)") for i in range(2)]
        part = named.select(
            F.explode(candidate_ids(df)).alias("key"), F.struct(F.lit(age), *places).alias("place"), F.lit(name).alias("source"), "distribution"
        )
        rows = part if rows is None else rows.unionByName(part)
    last = rows.groupBy("key").agg(F.max_by(F.struct("source", "distribution"), "place").alias("last"))
    return last.select("key", "last.*")


def attach_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every game with its latest histogram from either export, and where it was found."""
    maps = read_input(spark, source_dir, "rating_histograms")
    wide, _ = line_histograms(spark.read.parquet(input_path(source_dir, "histogram_wide")))
    found = last_by_id([
        ("rating_histograms", maps, ["unix_micros(exportedAt)", histogram_total_sql("distribution")]),
        ("histogram_wide", wide, ["fileRow"]),
    ])
    games = read_input(spark, source_dir, "game_docs").select("bggId").distinct()
    joined = games.join(found, F.col("bggId").cast("string") == F.col("key"), "left")
    return joined.select("bggId", "source", "distribution", histogram_total("distribution").alias("votes"))


# Reference SQL (DuckDB dialect): the wide export is the later one, so its rows win.
ATTACH_HISTOGRAMS_SQL = f"""
WITH wide AS (SELECT BGGId, distribution FROM ({RATING_HISTOGRAM_WIDE_SQL}) WHERE BGGId <> 0),
maps AS (SELECT gameId, distribution FROM rating_histograms WHERE gameId <> 0 QUALIFY row_number() OVER (
  PARTITION BY gameId ORDER BY exportedAt DESC, list_sum(map_values(distribution)) DESC NULLS LAST) = 1),
found AS (SELECT g.bggId, CASE WHEN w.BGGId IS NOT NULL THEN 'histogram_wide' WHEN m.gameId IS NOT NULL THEN 'rating_histograms' END AS source,
       CASE WHEN w.BGGId IS NOT NULL THEN w.distribution ELSE m.distribution END AS distribution
FROM (SELECT DISTINCT bggId FROM game_docs) g LEFT JOIN wide w ON w.BGGId = g.bggId LEFT JOIN maps m ON m.gameId = g.bggId)
SELECT *, CASE WHEN cardinality(distribution) > 0 THEN list_sum(list_transform(map_values(distribution), lambda v: coalesce(v, 0))) END AS votes FROM found
"""
