"""Summary tables kept up to date by differences when a partial game dump arrives.

A full refresh reads every game. Here the sums behind each summary are stored next to it. For the games that a
dump changes, what their old figures gave to the sums is taken back and what the new ones give is added; only
summary rows whose sums changed are computed again, and only the table partitions that hold them are written.
Sums of ratings are decimals, so taking back leaves no rounding behind, however many dumps are applied.

Dense ranks are an exception: one new value can move every rank below it. They are worked out again from the
stored games, and the rows that moved are written.

A dump is applied in steps that a stop may separate. First the changed games, old and new, are stored as a
journal entry. Then each table gets a version labelled with that entry, unless it has one. The stored games come
last. The next run first finishes an entry that a stop left open.

The maintained tables have a warehouse folder of their own, so the summaries of a full refresh stay as built.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.operators.latest import current_games, latest_by
from ludica.operators.tables import Warehouse
from ludica.plans.catalogue import CURRENT_GAMES_SQL
from ludica.plans.credits import credit_entries
from ludica.plans.rank_refresh import LATEST_OF_BOTH_SQL
from ludica.plans.summaries import (
    BUILD_MECHANIC_STATS_SQL,
    BUILD_PAIR_STATS_SQL,
    BUILD_RANK_CACHE_SQL,
    BUILD_THEME_COUNTS_SQL,
    BUILD_YEARLY_STATS_SQL,
    MECHANIC_STATS,
    PAIR_STATS,
    RANK_CACHE,
    THEME_COUNTS,
    YEARLY_STATS,
    rank_cache_table,
    theme_counts_table,
)
from ludica.session import default_warehouse
from ludica.sources.inputs import read_input

GAMES, JOURNAL = "summarised_games", "changed_games"
COLUMNS = ["name", "year", "avgRating", "bayesAvg", "stdDev", "popularity", "numRatings", "mechanics", "themes",
           "designers", "publishers", "exportedAt"]
TOLERANCE = 1e-10  # doubles this close, relative to their size, are the same


def _exact(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).try_cast("decimal(30,14)")


def _count(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("long")


@dataclass
class Summary:
    """A summary that is a function of sums: `rows` gives what each game adds, `finish` the columns from the sums."""

    name: str
    keys: list[str]
    rows: Callable[[SparkSession, str, DataFrame], DataFrame]  # columns: keys, n and further numbers to add up
    finish: dict[str, str]


def _mechanic_rows(spark: SparkSession, source_dir: str, games: DataFrame) -> DataFrame:
    return games.where("avgRating > 8").select(
        F.explode("mechanics").alias("mechanic"), F.lit(1).alias("n"), _exact("avgRating").alias("rating"),
        _exact(F.coalesce("bayesAvg", "avgRating")).alias("bayes"), _exact(F.coalesce("stdDev", F.lit(0.0))).alias("spread"),
        _count(F.col("numRatings")).alias("ratings"), _count(F.col("popularity.numOwned")).alias("owned"),
    )


def _year_rows(spark: SparkSession, source_dir: str, games: DataFrame) -> DataFrame:
    rating = F.coalesce("avgRating", "bayesAvg")
    return games.where("year is not null").select(
        "year", F.lit(1).alias("n"), F.coalesce(_exact(rating), _exact(F.lit(0))).alias("rating"),
        rating.isNotNull().cast("long").alias("rated"), _count(F.col("popularity.numOwned")).alias("owned"),
    )


def _pair_rows(spark: SparkSession, source_dir: str, games: DataFrame) -> DataFrame:
    designers, publishers = (credit_entries(spark, source_dir, games, role) for role in ("designers", "publishers"))
    pairs = designers.select("bggId", F.col("name").alias("designer"), F.col("copies").alias("a")).join(
        publishers.select("bggId", F.col("name").alias("publisher"), F.col("copies").alias("b")), "bggId"
    )
    rating, n = F.coalesce("avgRating", "bayesAvg"), F.col("a") * F.col("b")
    figures = games.select("bggId", _count(F.col("numRatings")).alias("ratings"), rating.alias("rating"))
    return pairs.join(figures, "bggId").select(
        "designer", "publisher", n.alias("n"), (n * F.col("ratings")).alias("ratings"),
        F.coalesce(_exact("rating") * n.cast("decimal(18,0)"), F.lit(0)).cast("decimal(38,14)").alias("rating"),
        F.when(F.col("rating").isNotNull(), n).otherwise(0).alias("rated"),
    )


SUMMARIES = [
    Summary(MECHANIC_STATS, ["mechanic"], _mechanic_rows, {
        "gamesCount": "n", "avgAvgRating": "double(rating) / n", "avgBayes": "double(bayes) / n", "sumNumRatings": "ratings",
        "sumNumOwned": "owned", "avgStdDev": "double(spread) / n"}),
    Summary(PAIR_STATS, ["designer", "publisher"], _pair_rows, {
        "pair": "concat(designer, '||', publisher)", "gamesCount": "n", "sumNumRatings": "ratings",
        "avgRating": "try_divide(double(rating), rated)"}),
    Summary(YEARLY_STATS, ["year"], _year_rows, {
        "avgRating": "try_divide(double(rating), rated)", "gamesCount": "n", "sumOwned": "owned"}),
]


def _added_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of each key. Decimals keep their type, so sums can be added again."""
    types = {f.name: "decimal(38,14)" if f.dataType.typeName() == "decimal" else "long" for f in rows.schema if f.name not in keys}
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in types.items()])


def _finished(sums: DataFrame, summary: Summary) -> DataFrame:
    return sums.selectExpr(*summary.keys, *[f"{e} AS {c}" for c, e in summary.finish.items()])


def _same(a: str, b: str, kind: str) -> Column:
    x, y = F.col(a), F.col(b)
    close = F.abs(x - y) <= TOLERANCE * F.greatest(F.abs(x), F.abs(y)) if kind == "double" else F.lit(False)
    return x.eqNullSafe(y) | F.coalesce(close, F.lit(False))


def changed_rows(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `new` that `stored` lacks or has with another value, and their `change`: inserted or updated."""
    values = [c for c in new.columns if c not in keys]
    old = stored.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_known"))
    both = new.join(old, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], "left")
    same = reduce(lambda a, b: a & b, [_same(c, f"_old_{c}", new.schema[c].dataType.typeName()) for c in values])
    change = F.when(F.col("_known").isNull(), "inserted").when(~same, "updated")
    return both.select(*new.columns, change.alias("change")).where("change is not null")


class MaintainedSummaries:
    """The five summaries of one catalogue, their sums and the games that they were made from."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir
        self.tables = Warehouse(spark, f"{default_warehouse(spark, source_dir)}/maintained")

    def start(self, games: DataFrame) -> None:
        """Build everything afresh from the current games (bggId and COLUMNS)."""
        games = self.tables.overwrite_keyed(GAMES, games.select("bggId", *COLUMNS), ["bggId"])
        for s in SUMMARIES:
            sums = self.tables.overwrite_keyed(f"{s.name}_sums", _added_up(s.rows(self.spark, self.source_dir, games), s.keys), s.keys)
            self.tables.overwrite_keyed(s.name, _finished(sums, s), s.keys)
        self.tables.overwrite_keyed(THEME_COUNTS, theme_counts_table(games), ["bggId"])
        self.tables.overwrite_keyed(RANK_CACHE, self._ranks(games), ["bggId"])

    def apply(self, dump: DataFrame) -> DataFrame:
        """Bring all tables up to date with a partial dump: (table, inserted, updated, deleted, unchanged).

        A game's row counts if it was exported after the stored one, or at the same time with as many ratings.
        """
        entry = self._open_entry()
        if entry:
            self._finish(entry)
        new = latest_by(dump, ["bggId"], ["exportedAt", "numRatings"], COLUMNS)
        old = self.tables.read(GAMES).select("bggId", F.struct(*COLUMNS).alias("old"))
        both = new.select("bggId", F.struct(*COLUMNS).alias("new")).join(old, "bggId", "left")
        order = lambda side: F.struct(f"{side}.exportedAt", f"{side}.numRatings")
        newer = F.col("old").isNull() | ((order("new") >= order("old")) & ~F.col("new").eqNullSafe(F.col("old")))
        self.tables.overwrite(JOURNAL, both.where(newer))
        return self._finish(self._open_entry())

    def _open_entry(self) -> str | None:
        """The label of the newest journal entry, unless the stored games already have it."""
        path = self.tables.current_path(JOURNAL)
        label = path and "entry" + path.rpartition("-")[2]
        return label if label and not self.tables.has_version(GAMES, label) else None

    def _finish(self, entry: str) -> DataFrame:
        journal = self.tables.read(JOURNAL)
        before, after = (journal.where(f"{side} is not null").select("bggId", f"{side}.*") for side in ("old", "new"))
        reports = [self._add_differences(s, before, after, entry) for s in SUMMARIES]
        reports.append(self._replace(THEME_COUNTS, ["bggId"], theme_counts_table(after), None, entry))
        stored = self.tables.read(GAMES)
        games = stored.join(after.select("bggId"), "bggId", "left_anti").unionByName(after)
        reports.append(self._replace(RANK_CACHE, ["bggId"], self._ranks(games), None, entry))
        self.tables.merge_keyed(GAMES, after, label=entry)
        return reduce(DataFrame.unionByName, reports)

    def _ranks(self, games: DataFrame) -> DataFrame:
        return rank_cache_table(games, read_input(self.spark, self.source_dir, "rating_histograms"))

    def _add_differences(self, s: Summary, before: DataFrame, after: DataFrame, entry: str) -> DataFrame:
        """The sums of the touched keys with the old figures taken back and the new ones added, and their summary rows."""
        sums = f"{s.name}_sums"
        if not self.tables.has_version(sums, entry):
            given, taken = (s.rows(self.spark, self.source_dir, games) for games in (after, before))
            numbers = [c for c in given.columns if c not in s.keys]
            taken = taken.select(*s.keys, *[(-F.col(c)).alias(c) for c in numbers])
            delta = _added_up(given.unionByName(taken), s.keys)
            delta = delta.where(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in numbers]))
            stored = self.tables.read(sums).join(delta.select(*s.keys), s.keys, "left_semi")
            self.tables.overwrite(f"{sums}_new", _added_up(stored.unionByName(delta), s.keys), entry)
            self.tables.merge_keyed(sums, self.tables.read(f"{sums}_new").where("n > 0"), self.tables.read(f"{sums}_new").where("n = 0"), entry)
        new = self.tables.read(f"{sums}_new")
        return self._replace(s.name, s.keys, _finished(new.where("n > 0"), s), new.where("n = 0"), entry)

    def _replace(self, name: str, keys: list[str], rows: DataFrame, gone: DataFrame | None, entry: str) -> DataFrame:
        """Write the rows that differ from the stored ones, and report the changes. A repeated step changes nothing."""
        stored = self.tables.read(name)
        changes = self.tables.overwrite(f"{name}_changes", changed_rows(stored, rows, keys), entry)
        gone = None if gone is None else stored.select(*keys).join(gone, keys, "left_semi")
        counts = changes.agg(F.count_if(F.col("change") == "inserted"), F.count_if(F.col("change") == "updated")).first()
        deleted, total = gone.count() if gone is not None else 0, stored.count()
        self.tables.merge_keyed(name, changes.drop("change"), gone, entry)
        report = [(name, counts[0], counts[1], deleted, total - counts[1] - deleted)]
        return self.spark.createDataFrame(report, "table string, inserted long, updated long, deleted long, unchanged long")


def apply_partial_dump(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summaries of the current dump, brought up to date with the newer, partial one; one row of changes per table."""
    summaries = MaintainedSummaries(spark, source_dir)
    summaries.start(current_games(read_input(spark, source_dir, "game_docs"), COLUMNS))
    return summaries.apply(read_input(spark, source_dir, "game_docs_new"))


def _changes_sql() -> str:
    doubles = {MECHANIC_STATS: "avgAvgRating avgBayes avgStdDev", PAIR_STATS: "avgRating", YEARLY_STATS: "avgRating", THEME_COUNTS: "avgRating", RANK_CACHE: "pctGE8"}
    others = {MECHANIC_STATS: "gamesCount sumNumRatings sumNumOwned", PAIR_STATS: "pair gamesCount sumNumRatings", YEARLY_STATS: "gamesCount sumOwned",
              THEME_COUNTS: "name themesCount numOwned", RANK_CACHE: "name rankQuality rankPopularity"}
    full = {MECHANIC_STATS: BUILD_MECHANIC_STATS_SQL, PAIR_STATS: BUILD_PAIR_STATS_SQL, YEARLY_STATS: BUILD_YEARLY_STATS_SQL,
            THEME_COUNTS: BUILD_THEME_COUNTS_SQL, RANK_CACHE: BUILD_RANK_CACHE_SQL}
    keys = {s.name: s.keys for s in SUMMARIES}
    reports = []
    for name, before in full.items():
        key = keys.get(name, ["bggId"])
        match = " AND ".join(f"a.{k} = b.{k}" for k in key)
        same = [f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in others[name].split()]
        same += [f"(a.{c} IS NOT DISTINCT FROM b.{c} OR coalesce(abs(a.{c} - b.{c}) <= {TOLERANCE} * greatest(abs(a.{c}), abs(b.{c})), false))" for c in doubles[name].split()]
        reports.append(f"""
SELECT '{name}' AS "table", count(*) FILTER (WHERE b.{key[0]} IS NULL) AS inserted,
       count(*) FILTER (WHERE a.{key[0]} IS NOT NULL AND b.{key[0]} IS NOT NULL AND NOT ({" AND ".join(same)})) AS updated,
       count(*) FILTER (WHERE a.{key[0]} IS NULL) AS deleted, count(*) FILTER (WHERE {" AND ".join(same)} AND {match}) AS unchanged
FROM ({before.replace(CURRENT_GAMES_SQL, LATEST_OF_BOTH_SQL)}) a FULL JOIN ({before}) b ON {match}""")
    return "\nUNION ALL".join(reports)


# Reference SQL (DuckDB dialect): each summary made from both dumps against the one made from the first.
APPLY_PARTIAL_DUMP_SQL = _changes_sql()
