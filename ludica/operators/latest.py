"""Keep the newest copy of each key.

Dumps repeat records: a game exported again later with moved counts, a histogram re-exported, a line
repeated under a new line number. All of these reduce to "per key, the row with the greatest ordering
key", expressed as one aggregation with `max_by`. The aggregation is partial on the map side, so
repeated copies of one key are merged before the shuffle and a hot key never gathers its rows in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def latest_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row whose ordering (SQL expressions, compared left to right, nulls lowest)
    is greatest. Keeps `columns`."""
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = ", ".join(_q(c) for c in columns) if columns else "1 AS _"
    row = F.expr(f"max_by(struct({payload}), struct({', '.join(order)})) AS _row")
    out = df.groupBy(*keys).agg(row)
    return out.selectExpr(*[_q(k) for k in keys], *[f"_row.{_q(c)}" for c in columns])


def current_games(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current copy of every game of the nested dump.

    Per bggId the copy with the latest exportedAt wins; ties go to the larger numRatings (null lowest).
    Only `columns` are carried, so the Parquet scan stays pruned to what the caller uses.
    """
    cols = columns or [c for c in docs.columns if c not in ("bggId",)]
    return latest_by(docs, ["bggId"], ["exportedAt", "numRatings"], cols)


def latest_histograms(hist: DataFrame) -> DataFrame:
    """Per gameId the histogram row with the latest exportedAt; ties go to the larger vote total."""
    from ludica.functions.histograms import histogram_total_sql

    return latest_by(hist, ["gameId"], ["exportedAt", histogram_total_sql("distribution")], ["distribution", "exportedAt"])
