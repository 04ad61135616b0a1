"""Rating histograms that arrive as one count column per rating value, folded into the map form.

Cells are raw text. Those that hold no number are left out of the map; counts of zero stay in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.functions.histograms import histogram_total, pct_at_least
from ludica.functions.numbers import with_cell_numbers
from ludica.operators.latest import latest_by
from ludica.sources.inputs import input_path

RATINGS = range(1, 11)
COUNTS = [f"rating_{r}" for r in RATINGS]
STATED_TOTAL = "total_ratings"


def line_histograms(lines: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Every line with its counts as the map `distribution`, and the column with the number in each cell."""
    typed, number = with_cell_numbers(lines, [*COUNTS, STATED_TOTAL])
    entries = F.array(*[F.struct(F.lit(str(r)).alias("key"), F.col(number[c]).alias("value")) for r, c in zip(RATINGS, COUNTS)])
    return typed.withColumn("distribution", F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))), number


def fold_histograms(lines: DataFrame) -> DataFrame:
    """One row per game, from its last line: the map, its votes, and the share of votes at 8 or above.

    `ratingsTotal` adds up every number on the line, the id and the stated total included, which is how the
    file's own importer defines it; `votes` is the sum to use.
    """
    cells = [*COUNTS, STATED_TOTAL]
    latest = latest_by(lines.where("BGGId is not null"), ["BGGId"], ["fileRow"], cells)
    typed, number = line_histograms(latest)
    folded = typed.select(
        "BGGId",
        "distribution",
        sum((F.coalesce(number[c], F.lit(0.0)) for c in cells), F.col("BGGId").cast("double")).alias("ratingsTotal"),
    )
    votes, share = histogram_total("distribution"), pct_at_least("distribution")
    return folded.select("BGGId", "distribution", votes.alias("votes"), share.alias("pctGE8"), "ratingsTotal")


def rating_histogram_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide histogram export in the form of the other histograms."""
    return fold_histograms(spark.read.parquet(input_path(source_dir, "histogram_wide")))


_NUMBER = "TRY_CAST(nullif(trim({0}), '') AS DOUBLE)"
RATING_HISTOGRAM_WIDE_SQL = f"""
WITH latest AS (SELECT * FROM histogram_wide QUALIFY row_number() OVER (PARTITION BY BGGId ORDER BY fileRow DESC) = 1),
cells AS (
  SELECT BGGId, [{", ".join(f"{{'k': '{r}', 'v': {_NUMBER.format(c)}}}" for r, c in zip(RATINGS, COUNTS))}] AS e,
         {_NUMBER.format(STATED_TOTAL)} AS stated FROM latest),
kept AS (SELECT BGGId, list_filter(e, lambda x: x.v IS NOT NULL) AS e, stated FROM cells),
sums AS (
  SELECT *, list_sum(list_transform(e, lambda x: x.v)) AS votes,
         coalesce(list_sum(list_transform(list_filter(e, lambda x: x.k IN ('8', '9', '10')), lambda x: x.v)), 0) AS high FROM kept)
SELECT BGGId, map_from_entries(list_transform(e, lambda x: (x.k, x.v))) AS distribution, votes,
       CASE WHEN votes <> 0 THEN 100 * high / votes END AS pctGE8, BGGId + coalesce(votes, 0) + coalesce(stated, 0) AS ratingsTotal
FROM sums
"""
