"""From raw documents to packed training sequences.

STAGES run in order on all that the stage before has kept: documents of poor quality go, toxic documents
go, one document of each group of near copies stays, and the rest is tokenised and packed. Every stage but
the last returns the columns of its input. `run` writes each stage's result as Parquet and rereads it, so a
lost executor costs a part of one stage and no stage repeats another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm import parity_join, passage_attention, sequence_packing, toxicity_grammar
from ludica.llm.byte_bpe import load_vocabulary
from ludica.llm.common import Stages, only_ids, read_table

THRESHOLD = 0.3  # score from which a document counts as good, or as toxic


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    model = passage_attention.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(passage_attention.scorer(model)(F.col("text")) >= THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    grammar = toxicity_grammar.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_grammar.scorer(grammar)(F.col("text")) < THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word passages.

    Rows are judged by their own text, so different texts under one id all count. Of rows without words one
    stays for each id. Rows without an id cannot be told apart and all stay.
    """
    stages = Stages(spark)
    rows = stages.keep("rows", docs.withColumn("_row", F.monotonically_increasing_id()))
    known = rows.where("doc_id is not null")
    groups = parity_join.similar_groups(known.select(F.col("_row").alias("doc_id"), "text"), width=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("_row"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("_group"))
    placed = known.select("_row", "doc_id").join(groups, "_row")
    wordless = F.when(F.col("_group").isNull(), F.col("doc_id"))
    first = placed.groupBy("_group", wordless.alias("_id")).agg(F.min(F.struct("doc_id", "_row")).alias("_first"))
    chosen = stages.keep("chosen", first.select("_first._row"))
    return only_ids(known, chosen, "_row").unionByName(rows.where("doc_id is null")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents in sequences of 4096 tokens."""
    return sequence_packing.pack_documents(docs, load_vocabulary(spark, "word_bpe_49k.json"))


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near copies", keep_one_copy), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    stages, docs = Stages(spark), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stages.keep(str(number), stage(spark, docs, sf_dir))
        stages.release(str(number - 1))
    return docs
