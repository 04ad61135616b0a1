"""CSV exports of the catalogue, read into the same shapes as the Parquet inputs.

The catalogue's flat export, link files and indicator matrices often arrive as CSV. Spark's header
handling does not fit them: it treats `name` and `Name` as one column, reads a header such as `7.5`
as a nested field, and by default breaks doubled quotes. So every file is read by position (columns
`_c0.._cN`, all text, doubled quotes as escapes, short rows padded with nulls), and the header line,
parsed with the usual CSV rules, names the columns exactly as written (the first of two identical
names wins). Blank lines are skipped.

Each row gets `fileRow`, its 1-based line number in file order (header excluded), so the usual
"later line wins" rules apply as they do to the Parquet inputs. Line numbers come from the
storage order (file, split offset, row within the split) without sorting the rows.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.functions.numbers import cell_number
from ludica.operators.positions import number_in_storage_order


def _first_file(spark: SparkSession, path: str) -> str:
    """The path itself when it is a file; else the first data file in it by name."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isFile():
        return path
    names = sorted(
        st.getPath().toString()
        for st in fs.listStatus(p)
        if st.isFile() and not st.getPath().getName().startswith(("_", "."))
    )
    if not names:
        raise ValueError(f"{path}: no data files")
    return names[0]


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of CSV data: the first line of its first file, parsed with doubled-quote escapes.

    Only the split that starts at offset 0 can hold that line, so the read stops there.
    """
    first = (
        spark.read.text(_first_file(spark, path))
        .where(F.col("_metadata.file_block_start") == 0)
        .limit(1)
        .first()
    )
    if first is None:
        raise ValueError(f"{path}: no header line")
    return next(csv.reader(io.StringIO(first.value)))


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """All cells as text, named by the header, plus `fileRow` (line number in file order).

    `multi_line` allows quoted line breaks inside cells; it makes each file one split, so large
    exports without such cells should pass False to be read in parallel.
    """
    header = read_header(spark, path)
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select("*", "_metadata.file_path", "_metadata.file_block_start")
    )
    numbered = number_in_storage_order(raw, "file_path", "file_block_start", "fileRow")
    seen: set[str] = set()
    columns = []
    for i, name in enumerate(header):
        if name in seen:
            continue
        seen.add(name)
        columns.append(F.col(f"_c{i}").alias(name))
    return numbered.select(*columns, "fileRow")


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The flat game export from CSV: every cell as text, plus `fileRow`."""
    return read_csv_text(spark, path, multi_line)


def read_links_csv(spark: SparkSession, path: str, name_column: str, multi_line: bool = True) -> DataFrame:
    """A link file (game id, one name per line) from CSV: `BGGId long`, the name column, `fileRow`."""
    text = read_csv_text(spark, path, multi_line)
    return text.select(cell_number("BGGId").cast("long").alias("BGGId"), F.col(name_column), "fileRow")


# One CSV field after the start of the line or a comma: a quoted field (doubled quotes inside) or
# anything up to the next comma.
CSV_FIELD = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'


def csv_fields(line: F.Column) -> F.Column:
    """The fields of one CSV line, any number of them; quoted fields lose their quotes.

    A quote that does not open a properly closed field is kept as an ordinary character.
    """
    fields = F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)
    def quoted(f: F.Column) -> F.Column:
        return (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')

    return F.transform(
        fields,
        lambda f: F.when(quoted(f), F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')).otherwise(f),
    )


def read_lines_lenient(spark: SparkSession, path: str) -> DataFrame:
    """Every record after the header as comma-joined fields, tolerating stray quotes: (`fileRow`, `raw`).

    Records may hold any number of fields. Quoted fields are unquoted; after joining, a comma that
    was inside quotes separates tokens like any other, which is what the credit tokeniser expects.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"), "_metadata.file_path", "_metadata.file_block_start")
    numbered = number_in_storage_order(lines, "file_path", "file_block_start", "_line")
    # Each file's first line is its header; one row per file, so the lookup is broadcast.
    firsts = numbered.groupBy("file_path").agg(F.min("_line").alias("_first"))
    body = numbered.join(F.broadcast(firsts), "file_path").where(F.col("_line") > F.col("_first"))
    records = body.where(F.col("line") != "").select(
        F.array_join(csv_fields(F.col("line")), ",").alias("raw"), "file_path", "file_block_start"
    )
    # Filtering and the broadcast join keep each task's rows in storage order.
    renumbered = number_in_storage_order(records, "file_path", "file_block_start", "fileRow")
    return renumbered.select("fileRow", "raw")
