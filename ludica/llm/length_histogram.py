"""Token counts of a corpus for every context limit, from one exact histogram of document lengths.

Documents are encoded once and counted by their number of tokens. Sums over the lengths from the top down
then answer, for any limit: how many documents are longer, how many tokens fit when longer documents are
cut there, and which length a quantile of the documents has. The histogram has one row per distinct
length, whatever the number of documents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludica.llm.byte_bpe import load_vocabulary
from ludica.llm.common import Stages, read_table
from ludica.llm.library_tokens import rank_tokens

BLOCK = 128  # neighbouring lengths summed in one task


def encoded_lengths(docs: DataFrame, vocabulary) -> DataFrame:
    """`length` of every document in tokens; null and empty texts have length 0."""

    def measure(batches):
        tokens = rank_tokens(vocabulary.value)
        for batch in batches:
            yield pd.DataFrame({"length": [tokens.count(t) for t in batch["text"]]})

    return docs.select("text").mapInPandas(measure, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length: n_docs, n_tokens, and for a context limit of that length the sums below.

    n_longer: documents above the limit; truncated_tokens: tokens kept when they are cut to the limit;
    share_within: documents at or below it, so the quantile q is the smallest length with share_within >= q.
    An empty corpus gives no rows. The counts are written once and reread, so no text is encoded twice.
    """
    counts = Stages(lengths.sparkSession).keep("lengths", lengths.groupBy("length").agg(F.count("*").alias("n_docs")))
    counts = counts.withColumns({"block": F.floor(F.col("length") / BLOCK), "n_tokens": F.col("length") * F.col("n_docs")})
    sums = [F.sum("n_docs").alias("block_docs"), F.sum("n_tokens").alias("block_tokens")]
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = counts.groupBy("block").agg(*sums).select(
        "block",
        F.coalesce(F.sum("block_docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("block_docs").over(every).alias("docs"),
        F.sum("block_tokens").over(every).alias("tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("n_docs").over(inside), F.lit(0)) + F.col("docs_above")
    longer_tokens = F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)) + F.col("tokens_above")
    return counts.join(blocks, "block").select(
        "length",
        "n_docs",
        "n_tokens",
        longer.alias("n_longer"),
        (F.col("tokens") - longer_tokens + longer * F.col("length")).alias("truncated_tokens"),
        (1 - longer / F.col("docs")).alias("share_within"),
    )


def token_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length histogram of all documents under the 50k byte-level vocabulary."""
    vocabulary = load_vocabulary(spark, "byte_bpe_50k.tiktoken")
    return length_histogram(encoded_lengths(read_table(spark, source_dir, "documents"), vocabulary))
