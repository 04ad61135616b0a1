"""Small helpers the training-data operators share: input tables, staged results, slices of long texts."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.session import ensure_checkpoint_dir, ensure_small_batches

BROADCAST_IDS = 1_000_000  # a list of at most so many ids is sent to every executor
PIECE_CHARS = 1 << 20  # a longer text is worked on in slices of about this length


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Stages:
    """Results written once as Parquet in the shared checkpoint folder, so that later jobs reread them.

    A staged result survives lost executors and has no lineage. `release` deletes one that this object
    wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession):
        ensure_small_batches(spark)
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_only(self, *names: str) -> None:
        """Deletes all results written so far but those named, which a caller still reads."""
        for name in self.written - set(names):
            self.release(name)

    def release(self, name: str) -> None:
        if name in self.written:
            self.written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def only_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows whose key is in a staged list of ids; the list is broadcast only when it is short."""
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_semi")


def pieces(text: str | None, size: int = PIECE_CHARS, marks: str = " \n") -> Iterator[str]:
    """Slices of a text that together hold all of it, cut after one of `marks`, or else a space, where there is one."""
    text = text or ""
    start = 0
    while len(text) - start > size:
        last = lambda among: max(text.rfind(mark, start, start + size) for mark in among) + 1
        cut = last(marks) or last(" \n")
        cut = cut if cut > start else start + size
        yield text[start:cut]
        start = cut
    yield text[start:]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label as double) of at most `rows` labelled documents for each of the values 0 and 1.

    The documents with the lowest hash of their id are taken, so the sample is the same on every run.
    Ids or labels that are null or have conflicting labels are left out; of an id that repeats the first text
    counts. The sample is written once, so all jobs that read it learn from the same rows.
    """
    known = labels.select("doc_id", F.col(label).cast("double").alias("y")).where("doc_id is not null and y in (0, 1)")
    known = known.groupBy("doc_id").agg(F.min("y").alias("y"), F.max("y").alias("_most")).where("y = _most").drop("_most")
    order = F.xxhash64("doc_id", F.lit(7)), F.col("doc_id")
    picked = [known.where(F.col("y") == v).orderBy(*order).limit(rows) for v in (0.0, 1.0)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # at most 2 * rows small rows
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "y").agg(F.min("text").alias("text"))
    return Stages(docs.sparkSession).keep("labelled", sample.select("doc_id", "text", "y"))


def prior_shift(labels: DataFrame, label: str, ones: int, zeros: int) -> float:
    """What a logistic intercept fitted on `ones` and `zeros` sampled rows lacks to fit all labelled rows."""
    counts = {r["y"]: r["n"] for r in labels.groupBy(F.col(label).alias("y")).agg(F.count("*").alias("n")).collect()}
    odds = lambda one, zero: math.log((one + 0.5) / (zero + 0.5))
    return odds(counts.get(1, 0), counts.get(0, 0)) - odds(ones, zeros)


def scored(docs: DataFrame, score, remainder: int, modulus: int, threshold: float = 0.3) -> DataFrame:
    """One row per document: its score, the decision at the threshold and whether labels ignored the row."""
    return docs.select(
        "doc_id",
        held_out(F.col("doc_id"), remainder, modulus).alias("held_out"),
        score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id, remainder: int, modulus: int):
    """Whether a document's label is kept for evaluation; a document without an id has no label to keep."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % modulus == remainder, F.lit(False))
