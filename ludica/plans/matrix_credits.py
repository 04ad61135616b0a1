"""Pair statistics of credits that only the indicator matrices know.

A matrix names people by its column headers. These are turned into display names, paired within each game, and
the pairs that the game already has from its own lists or the link files are taken out, whatever their spelling
in upper or lower case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.functions.text import strip_ws
from ludica.operators.latest import current_games
from ludica.plans.credits import _filled_games_sql, _fold_matrix_sql, credit_entries, flag_names
from ludica.sources.inputs import read_input

ROLES = {"designer": ("designer_flags", "designers"), "publisher": ("publisher_flags", "publishers")}


def named_credits(matrix: DataFrame, names: DataFrame) -> DataFrame:
    """(id, name): each person flagged on a game once, by display name where `names` (header, name) has one."""
    flags = flag_names(matrix).select("id", F.explode("names").alias("header"))
    display = names.groupBy("header").agg(F.min("name").alias("display"))
    return flags.join(F.broadcast(display), "header", "left").select("id", F.coalesce("display", "header").alias("name")).distinct()


def pairs_not_known(flagged: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (bggId, designer, publisher) of `flagged` that `known` lacks, names compared trimmed and without case."""
    plain = lambda name: F.lower(strip_ws(name))
    keys = lambda df: df.withColumns({"_d": plain("designer"), "_p": plain("publisher")})
    return keys(flagged).join(keys(known).select("bggId", "_d", "_p"), ["bggId", "_d", "_p"], "left_anti").drop("_d", "_p")


def pair_stats_from_matrices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per designer and publisher credited together only in the matrices: games, ratings and mean rating."""
    games = current_games(read_input(spark, source_dir, "game_docs"), ["exportedAt", "numRatings", "avgRating", "bayesAvg", "designers", "publishers"])
    names = read_input(spark, source_dir, "credit_names")
    flagged, listed = {}, {}
    for role, (matrix, column) in ROLES.items():
        people = named_credits(read_input(spark, source_dir, matrix), names.where(F.col("role") == role))
        flagged[role] = people.withColumnRenamed("name", role)
        listed[role] = credit_entries(spark, source_dir, games, column).select("bggId", F.col("name").alias(role))
    ids = games.select("bggId", F.col("bggId").cast("string").alias("id"))
    pairs = flagged["designer"].join(flagged["publisher"], "id").join(ids, "id").drop("id")
    # Only games with a flagged pair matter, so that no other game's lists are paired.
    candidates = pairs.select("bggId").distinct()
    known = listed["designer"].join(candidates, "bggId", "left_semi").join(listed["publisher"], "bggId")
    new = pairs_not_known(pairs, known)
    rated = new.join(games.select("bggId", "numRatings", F.coalesce("avgRating", "bayesAvg").alias("rating")), "bggId")
    return rated.groupBy("designer", "publisher").agg(
        F.count("*").alias("gamesCount"), F.coalesce(F.sum("numRatings"), F.lit(0)).alias("sumNumRatings"), F.avg("rating").alias("avgRating")
    )


def _named_sql(role: str) -> str:
    matrix, column = ROLES[role]
    return f"""(
  SELECT DISTINCT id, coalesce(n.name, header) AS {role} FROM (SELECT id, unnest(names) AS header FROM ({_fold_matrix_sql(matrix, column)}))
  LEFT JOIN (SELECT header, min(name) AS name FROM credit_names WHERE role = '{role}' GROUP BY header) n USING (header))"""


# Reference SQL (DuckDB dialect) for the pairs that only the matrices credit.
PAIR_STATS_FROM_MATRICES_SQL = f"""
WITH {_filled_games_sql()},
known AS (SELECT DISTINCT bggId, lower(trim(designer)) AS d, lower(trim(unnest(fp))) AS p FROM (SELECT bggId, unnest(fd) AS designer, fp FROM g)),
pairs AS (SELECT cur.*, designer, publisher FROM {_named_sql("designer")} JOIN {_named_sql("publisher")} USING (id) JOIN cur ON CAST(bggId AS VARCHAR) = id)
SELECT designer, publisher, count(*) AS gamesCount, CAST(coalesce(sum(numRatings), 0) AS BIGINT) AS sumNumRatings,
       avg(coalesce(avgRating, bayesAvg)) AS avgRating
FROM pairs WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.bggId = pairs.bggId AND k.d = lower(trim(designer)) AND k.p = lower(trim(publisher)))
GROUP BY designer, publisher
"""
