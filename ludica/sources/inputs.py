"""The catalogue's nine input tables and their declared schemas.

Each input is one Parquet dataset `<source_dir>/<name>.parquet`. Reads never infer anything: a
declared schema is either enforced (the load jobs) or used to prune the scan to the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()
_TAGS = T.ArrayType(_S)

GAME_DOCS = T.StructType(
    [
        T.StructField("bggId", _L),
        T.StructField("name", _S),
        T.StructField("year", _I),
        T.StructField("avgRating", _D),
        T.StructField("bayesAvg", _D),
        T.StructField("stdDev", _D),
        T.StructField(
            "popularity", T.StructType([T.StructField("numOwned", _L), T.StructField("numWants", _L)])
        ),
        T.StructField("numRatings", _L),
        T.StructField("ranks", T.MapType(_S, _S)),
        T.StructField("mechanics", _TAGS),
        T.StructField("themes", _TAGS),
        T.StructField("subcategories", _TAGS),
        T.StructField("designers", _TAGS),
        T.StructField("artists", _TAGS),
        T.StructField("publishers", _TAGS),
        T.StructField("exportedAt", _TS),
    ]
)

# Source columns of the flat export, in file order: ten game fields, then 0/1 mechanic columns.
EXPORT_FIELDS = [
    "BGGId",
    "Name",
    "YearPublished",
    "AvgRating",
    "BayesAvgRating",
    "StdDev",
    "NumOwned",
    "NumWant",
    "NumWish",
    "NumUserRatings",
]

RATING_HISTOGRAMS = T.StructType(
    [
        T.StructField("gameId", _L),
        T.StructField("distribution", T.MapType(_S, _D)),
        T.StructField("exportedAt", _TS),
    ]
)

DESIGNER_LINKS = T.StructType(
    [T.StructField("BGGId", _L), T.StructField("Designer", _S), T.StructField("fileRow", _L)]
)
PUBLISHER_LINKS = T.StructType(
    [T.StructField("BGGId", _L), T.StructField("Publisher", _S), T.StructField("fileRow", _L)]
)

USER_RATINGS = T.StructType(
    [
        T.StructField("BGGId", _L),
        T.StructField("Username", _S),
        T.StructField("Rating", _D),
        T.StructField("ratedAt", _TS),
        T.StructField("loggedAt", _TS),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("ts", _TS),
        T.StructField("datasetVersion", _S),
        T.StructField("queryId", _S),
        T.StructField("variant", _S),
        T.StructField("indexSet", _S),
        T.StructField("pipelineHash", _S),
        T.StructField("ms", _D),
        T.StructField("resultSample", _S),
    ]
)

# Tables whose column set is fixed. The export and the two flag matrices are wide tables whose
# columns are discovered from the file (the matrices carry one column per credited name).
DECLARED = {
    "game_docs": GAME_DOCS,
    "game_docs_new": GAME_DOCS,  # it lacks some of the columns, which are null then
    "game_json": T.StructType([T.StructField("fileRow", _L), T.StructField("line", _S)]),
    "credit_names": T.StructType([T.StructField("role", _S), T.StructField("header", _S), T.StructField("name", _S)]),
    "rating_histograms": RATING_HISTOGRAMS,
    "designer_links": DESIGNER_LINKS,
    "publisher_links": PUBLISHER_LINKS,
    "user_ratings": USER_RATINGS,
    "run_log": RUN_LOG,
}

INPUT_TABLES = [
    "game_docs",
    "game_export",
    "rating_histograms",
    "designer_links",
    "publisher_links",
    "designer_flags",
    "publisher_flags",
    "user_ratings",
    "run_log",
]


def input_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan an input table. Fixed tables are read with their declared schema, so no footer inference."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(input_path(source_dir, name))


class SchemaMismatch(ValueError):
    pass


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    def simple(dt: T.DataType) -> str:
        return dt.simpleString()

    return [(f.name, simple(f.dataType)) for f in schema.fields]


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, failing when the file's columns or types differ."""
    found = spark.read.parquet(path).schema
    if _shape(found) != _shape(schema):
        raise SchemaMismatch(f"{path}: expected {_shape(schema)}, found {_shape(found)}")
    return spark.read.schema(schema).parquet(path)
