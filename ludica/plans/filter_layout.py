"""A games table laid out so that a filter on any one of several columns skips most of its files.

Sorting by one column helps only filters on that column. Here each of the columns is cut into ranges with
equally many games, and a game's ranges together give its cell. The cells are numbered along a Z-shaped curve,
which interleaves the bits of the ranges, so neighbouring cells are close in all columns. No file holds rows of two cells,
so its least and greatest values are narrow in every column, and a filter on one of them rules most files out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.operators.latest import current_games
from ludica.plans.games import warehouse_for
from ludica.sources.inputs import read_input

TABLE = "games_by_filters"
COLUMNS = {"year": "year", "rating": "avgRating", "owners": "popularity.numOwned"}
CELL_ROWS = 200_000  # games of a cell, about; beyond it the columns are cut more finely
MOST_BITS = 4  # a column has at most 2 ** MOST_BITS ranges
MOST_OWNED = 100


def curve_cell(df: DataFrame, columns: list[str], bits: int) -> Column:
    """The number of each row's cell, with 2 ** bits ranges for every column; null counts as lowest."""
    ranges = 2**bits
    cuts = df.select(*[F.col(c).cast("double").alias(str(i)) for i, c in enumerate(columns)])
    cuts = cuts.approxQuantile(cuts.columns, [i / ranges for i in range(1, ranges)], 0.01)
    places = [reduce(lambda a, b: a + b, [F.coalesce(F.col(c) > cut, F.lit(False)).cast("int") for cut in own], F.lit(0)) for c, own in zip(columns, cuts)]
    bit = lambda place, b, to: F.shiftleft(F.shiftright(place, b).bitwiseAND(F.lit(1)), to)
    return reduce(lambda a, b: a + b, [bit(p, b, b * len(columns) + i) for i, p in enumerate(places) for b in range(bits)])


def write_for_filters(spark: SparkSession, source_dir: str, games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The written table, and per file its number of games and the least and greatest value of each column."""
    tables = warehouse_for(spark, source_dir)
    columns, bits = list(COLUMNS.values()), 2
    stored = tables.overwrite(f"{TABLE}_input", games)
    while bits < MOST_BITS and stored.count() > CELL_ROWS * 2 ** (bits * len(columns)):
        bits += 1
    written = tables.overwrite_in_cells(TABLE, stored, curve_cell(stored, columns, bits), ["bggId"])
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c))
    limits = [f(number(c)).alias(f"{side}_{name}") for name, c in COLUMNS.items() for side, f in (("least", F.min), ("greatest", F.max))]
    files = written.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("games"), *limits)
    return written, tables.overwrite(f"{TABLE}_files", files)


def layout_games_for_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the current games in the layout, and report for one filter on each column what it reads.

    The filters: rated above 8; published in the year with most games; owned as much as the 100th most owned.
    """
    docs = read_input(spark, source_dir, "game_docs")
    games, files = write_for_filters(spark, source_dir, current_games(docs).select(docs.columns))
    years = games.where("year is not null").groupBy("year").count()
    year = years.orderBy(F.desc("count"), "year").limit(1).select("year")
    owned = games.where("popularity.numOwned is not null").orderBy(F.desc("popularity.numOwned")).limit(MOST_OWNED)
    owned = owned.agg(F.min("popularity.numOwned"))
    limits = {"rating": 8.0, "year": (year.first() or [None])[0], "owners": owned.first()[0]}
    limit = {name: F.lit(value).cast("double") for name, value in limits.items()}
    passes = {"rating": F.col("avgRating") > limit["rating"], "year": F.col("year") == limit["year"], "owners": F.col("popularity.numOwned") >= limit["owners"]}
    possible = {
        "rating": F.col("greatest_rating") > limit["rating"],
        "year": limit["year"].between(F.col("least_year"), F.col("greatest_year")),
        "owners": F.col("greatest_owners") >= limit["owners"],
    }
    found = games.agg(F.count("*").alias("games"), *[F.count_if(p & ~F.isnan(F.coalesce("avgRating", F.lit(0.0))) if n == "rating" else p).alias(n) for n, p in passes.items()]).first()
    read = files.agg(*[F.coalesce(F.sum(F.when(p, F.col("games"))), F.lit(0)).alias(n) for n, p in possible.items()]).first()
    rows = [(name, found["games"], found[name], read[name]) for name in passes]
    return spark.createDataFrame(rows, "filter string, games long, matching long, gamesRead long")
