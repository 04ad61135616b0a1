"""Draw the documents that look most like a target collection, by importance resampling.

Words are hashed into buckets. How much more frequent a bucket is in the target than in the corpus is its
gain, and a document's weight is the mean gain of its words. The weight plus Gumbel noise, fixed by the
document's id and a seed, is its score; the highest scores are a sample drawn by weight without replacement.

The scores are written once. The lowest score that is still drawn is found by narrowing an interval with
exact counts over all of them, then in the same way the last id among equal scores. Only the drawn rows are
sorted for their ranks, in ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.common import Stages, read_table
from ludica.operators.positions import number_rows

BUCKETS = 10_000
SECTIONS = 16  # parts into which every count job divides the interval of the cutoff
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"  # letters and digits of ASCII, and everything beyond ASCII


def word_buckets(text: Column) -> Column:
    """The bucket of every word of a text, in order; a null text has none."""
    words = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(1))
    buckets = F.transform(words, lambda w: (F.crc32(w.cast("binary")) % BUCKETS).cast("int"))
    return F.coalesce(buckets, F.array().cast("array<int>"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> Column:
    """A constant array with the gain of each bucket, from the column `buckets` of both tables."""

    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))

    ids = corpus.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket")
    both = ids.join(counts(corpus, "s"), "bucket", "left").join(counts(target, "t"), "bucket", "left").fillna(0)
    total = both.agg(F.sum("s").cast("double"), F.sum("t").cast("double")).first()
    ratio = (F.col("t") + 1) * F.lit(total[0] + BUCKETS) / ((F.col("s") + 1) * F.lit(total[1] + BUCKETS))
    gains = both.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).orderBy("bucket").collect()
    return F.split(F.lit(",".join(str(r["gain"]) for r in gains)), ",").cast("array<long>")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id and a seed on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def last_value(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """(v, n): the greatest v such that at least `wanted` rows have `column` >= v, and how many have more than v.

    Every job counts all rows at several points of the interval that is left.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0  # rows beyond `high`
    while low < high:
        width = high - low
        points = sorted({low + max(1, width * i // SECTIONS) for i in range(1, SECTIONS + 1)})
        found = rows.agg(*[F.count_if(F.col(column) >= p) for p in points]).first()
        enough = [p for p, n in zip(points, found) if n >= wanted]
        short = [(p, n) for p, n in zip(points, found) if n < wanted]
        low = max(enough, default=low)
        if short:
            high, above = short[0][0] - 1, short[0][1]
    return low, above


def drawn_rows(rows: DataFrame, wanted: int) -> DataFrame:
    """The `wanted` rows with the highest score; ties go to the smaller doc_id, then to the smaller row number."""
    if wanted <= 0:
        return rows.limit(0)
    chosen, tied = F.lit(False), F.lit(True)
    left = rows.withColumns({"_doc": -F.col("doc_id"), "_nth": -F.col("row")})
    for column in ("score", "_doc", "_nth"):
        value, above = last_value(left.where(tied), column, wanted)
        chosen = chosen | (tied & (F.col(column) > value))
        tied = tied & (F.col(column) == value)
        wanted -= above
        if left.where(tied).count() == wanted:
            break
    return left.where(chosen | tied).drop("_doc", "_nth")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of `docs`, ranked like the texts of `target`.

    Of the documents with at least `least_words` words `percent` in a hundred are drawn, rounded down; the
    others have no rank. Null and empty texts have no words and weight 0. Rows that repeat an id are scored
    and drawn by themselves. A row without an id has no score and is never drawn. Without documents the
    result is empty; without target texts all buckets are judged against an even spread.
    """
    stages = Stages(docs.sparkSession)
    words = docs.select("doc_id", word_buckets(F.col("text")).alias("buckets"))
    words = stages.keep("words", words.withColumn("row", F.monotonically_increasing_id()))
    gains = bucket_gains(words, target.select(word_buckets(F.col("text")).alias("buckets")))
    n, total = F.size("buckets"), F.aggregate("buckets", F.lit(0).cast("long"), lambda sum_, b: sum_ + F.get(gains, b))
    scored = words.select("row", "doc_id", n.cast("long").alias("n_features"), total.alias("total"))
    mean = F.expr("if(n_features = 0, 0L, (total - pmod(total, n_features)) div n_features)")
    scored = scored.withColumn("weight", mean).drop("total")
    scored = stages.keep("scores", scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    stages.release("words")
    eligible = scored.where((F.col("n_features") >= least_words) & F.col("score").isNotNull()).select("row", "doc_id", "score")
    drawn = drawn_rows(eligible, eligible.count() * percent // 100)
    ranks = number_rows(drawn, [F.desc("score"), F.asc("doc_id"), F.asc("row")], "rank").select("row", "rank")
    return scored.join(ranks, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of all documents, drawn towards the benchmark texts."""
    return resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
