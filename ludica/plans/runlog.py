"""Reports over the log of analytic query timings.

Each run appends one row: when it ran, which query and variant ('baseline' or 'optimized'), the index
set of an optimized run, and its duration in milliseconds. Variants compare as exact strings, so a
stray spelling such as 'Optimized' is reported under neither variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.functions.numbers import is_finite
from ludica.functions.text import iso_millis_utc, shortest_number_text
from ludica.operators.positions import number_rows
from ludica.session import default_warehouse
from ludica.sources.inputs import read_input

BASELINE = "baseline"
OPTIMIZED = "optimized"
VARIANTS = (BASELINE, OPTIMIZED)


def read_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "run_log")


def _ms_of(variant: str) -> Column:
    return F.when(F.col("variant") == F.lit(variant), F.col("ms"))


def variant_min_max(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: min and max `ms` of each variant side by side (nulls ignored; null without such rows)."""
    aggs = []
    for v in VARIANTS:
        aggs += [F.min(_ms_of(v)).alias(f"{v}Min"), F.max(_ms_of(v)).alias(f"{v}Max")]
    return runs.groupBy(*keys).agg(*aggs)


def format_ratio(numerator: Column, denominator: Column) -> Column:
    """Ratio with exactly two decimals, or 'n/a' when either side is missing or 0."""
    ok = numerator.isNotNull() & denominator.isNotNull() & (numerator != 0) & (denominator != 0)
    return F.when(ok, F.format_string("%.2f", numerator / denominator)).otherwise(F.lit("n/a"))


def compare_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per query id: min and max time per variant, speedup of the maxima, latest index set, first run."""
    runs = read_runs(spark, source_dir)
    is_opt = F.col("variant") == F.lit(OPTIMIZED)
    stats = runs.groupBy("queryId").agg(
        F.min(_ms_of(BASELINE)).alias("baselineMin"),
        F.max(_ms_of(BASELINE)).alias("baselineMax"),
        F.min(_ms_of(OPTIMIZED)).alias("optimizedMin"),
        F.max(_ms_of(OPTIMIZED)).alias("optimizedMax"),
        # Latest optimized run: max_by skips rows whose ordering value is null (non-optimized rows).
        F.max_by(F.col("indexSet"), F.when(is_opt, F.col("ts"))).alias("_indexSet"),
        F.min("ts").alias("firstSeen"),
    )
    return stats.select(
        "queryId",
        "baselineMin",
        "baselineMax",
        "optimizedMin",
        "optimizedMax",
        format_ratio(F.col("baselineMax"), F.col("optimizedMax")).alias("speedup"),
        F.coalesce("_indexSet", F.lit("none")).alias("indexSet"),
        "firstSeen",
    ).orderBy("firstSeen", "queryId")


COMPARE_VARIANTS_SQL = """
SELECT queryId,
  min(ms) FILTER (WHERE variant = 'baseline') AS baselineMin, max(ms) FILTER (WHERE variant = 'baseline') AS baselineMax,
  min(ms) FILTER (WHERE variant = 'optimized') AS optimizedMin, max(ms) FILTER (WHERE variant = 'optimized') AS optimizedMax,
  CASE WHEN max(ms) FILTER (WHERE variant = 'baseline') IS NULL OR max(ms) FILTER (WHERE variant = 'optimized') IS NULL
         OR max(ms) FILTER (WHERE variant = 'baseline') = 0 OR max(ms) FILTER (WHERE variant = 'optimized') = 0 THEN 'n/a'
       ELSE printf('%.2f', max(ms) FILTER (WHERE variant = 'baseline') / max(ms) FILTER (WHERE variant = 'optimized')) END
    AS speedup,
  coalesce(arg_max(indexSet, ts) FILTER (WHERE variant = 'optimized'), 'none') AS indexSet,
  min(ts) AS firstSeen
FROM run_log GROUP BY queryId
"""


def overall_max_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest finite run time and number of finite runs, for each of the two variants (both rows always)."""
    runs = read_runs(spark, source_dir)
    finite = is_finite("ms")
    aggs = []
    for v in VARIANTS:
        hit = (F.col("variant") == F.lit(v)) & finite
        aggs += [F.max(F.when(hit, F.col("ms"))).alias(f"{v}_max"), F.count_if(hit).alias(f"{v}_runs")]
    one = runs.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(v).alias("variant"), F.col(f"{v}_max").alias("maxMs"), F.col(f"{v}_runs").alias("runs")) for v in VARIANTS]
    )
    return one.select(F.inline(rows))


OVERALL_MAX_LATENCY_SQL = """
SELECT v.variant, max(r.ms) FILTER (WHERE isfinite(r.ms)) AS maxMs, count(r.ms) FILTER (WHERE isfinite(r.ms)) AS runs
FROM (VALUES ('baseline'), ('optimized')) v(variant) LEFT JOIN run_log r ON r.variant = v.variant GROUP BY v.variant
"""


def latency_min_max_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (query, dataset version): min and max time of both variants side by side."""
    return variant_min_max(read_runs(spark, source_dir), ["queryId", "datasetVersion"])


LATENCY_MIN_MAX_PIVOT_SQL = """
SELECT queryId, datasetVersion,
  min(ms) FILTER (WHERE variant = 'baseline') AS baselineMin, max(ms) FILTER (WHERE variant = 'baseline') AS baselineMax,
  min(ms) FILTER (WHERE variant = 'optimized') AS optimizedMin, max(ms) FILTER (WHERE variant = 'optimized') AS optimizedMax
FROM run_log GROUP BY queryId, datasetVersion
"""


def median_latency_per_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (query, variant): runs with a time and the exact median time (mean of the middle two when even).

    Times are numbered in one parallel sort and the middle lines of each group looked up, so no task holds
    a group's times.
    """
    runs = read_runs(spark, source_dir).select("queryId", "variant", "ms")
    keys = [F.col("queryId"), F.col("variant")]
    lines = number_rows(runs, [*keys, F.col("ms").asc_nulls_last()], "line")
    groups = lines.groupBy(*keys).agg(F.count("ms").alias("runs"), F.min("line").alias("_first"))
    middle = F.expr("array(_first + greatest(runs - 1, 0) div 2, _first + runs div 2)")
    wanted = groups.select(*keys, "runs", F.explode(middle).alias("line"))
    found = wanted.join(lines.select("line", "ms"), "line", "left")
    return found.groupBy(*keys, "runs").agg(F.avg(F.when(F.col("runs") > 0, F.col("ms"))).alias("medianMs"))


MEDIAN_LATENCY_PER_QUERY_SQL = """
SELECT queryId, variant, count(ms) AS runs, median(ms) AS medianMs FROM run_log GROUP BY queryId, variant
"""

METRICS_CSV_COLUMNS = ["queryId", "variant", "indexSet", "ms", "ts", "pipelineHash"]


def metrics_rows(runs: DataFrame) -> DataFrame:
    """The run log as the text fields of the metrics CSV, in time order, numbered from 1."""
    text = runs.select(
        "queryId",
        "variant",
        F.coalesce("indexSet", F.lit("")).alias("indexSet"),
        F.coalesce(shortest_number_text("ms"), F.lit("")).alias("ms"),
        iso_millis_utc("ts").alias("ts"),
        "pipelineHash",
        F.col("ts").alias("_ts"),
    )
    order = [F.col("_ts"), F.col("queryId"), F.col("variant"), F.col("pipelineHash"), F.col("ms"), F.col("indexSet")]
    numbered = number_rows(text, order, "line")
    return numbered.select("line", *METRICS_CSV_COLUMNS)


# Reference SQL (DuckDB dialect) for the exported rows, with the same tie-breaks after the time.
EXPORT_METRICS_CSV_SQL = """
WITH r AS (SELECT queryId, variant, coalesce(indexSet, '') AS indexSet,
                  coalesce(regexp_replace(CAST(ms AS VARCHAR), '\\.0$', ''), '') AS ms,
                  strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS tsText, pipelineHash, ts FROM run_log)
SELECT CAST(row_number() OVER (ORDER BY ts, queryId, variant, pipelineHash, ms, indexSet) AS BIGINT) AS line,
       queryId, variant, indexSet, ms, tsText AS ts, pipelineHash FROM r
"""


def write_metrics_csv(rows: DataFrame, path: str) -> None:
    """One CSV file with a header in a new folder `path`; fields holding a comma, quote or line break are
    quoted, quotes doubled. An existing folder is an error, never replaced.

    A single file has a single writer: one task receives the numbered rows and sorts them, spilling as needed.
    White space around a field is part of it and is kept.
    """
    (
        rows.repartition(1)
        .sortWithinPartitions("line")
        .select(*METRICS_CSV_COLUMNS)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def export_metrics_csv(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the run log as one CSV file in time order; returns the written fields with their line numbers."""
    rows = metrics_rows(read_runs(spark, source_dir))
    from ludica.operators.tables import _stamp

    # A new folder every time: an existing export is never replaced.
    path = target or f"{default_warehouse(spark, source_dir)}/exports/run_metrics-{_stamp()}"
    write_metrics_csv(rows, path)
    return rows
