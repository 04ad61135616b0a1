"""Packing tokenised documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut. The resulting pieces are whole numbers of tokens, at most
one sequence long, so the packing is planned on their length histogram, which has at most `capacity` rows
however large the corpus is:

* Pieces above a third of a sequence fit at most twice into one. They are matched greedily, longest first,
  each with the longest partner that still fits.
* Shorter pieces, longest first, go to the sequence with the smallest gap that takes them.

The plan says for each length which sequences its first, second, ... piece goes to. Spark numbers the
pieces of each length in parallel and looks their places up. No text or piece passes through the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludica.llm.byte_bpe import load_vocabulary
from ludica.llm.common import Stages, read_table
from ludica.llm.library_tokens import WORD_BYTES, word_tokens

CAPACITY = 4096
END = (1).to_bytes(WORD_BYTES, "little")  # closes every document
SALTS = 256  # groups in which the pieces of one length are numbered


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for `counts[length]` pieces of each length: (length, first, sequence, per, offset).

    From its `first`-th piece on, `per` pieces of the length lie in each successive sequence, starting with
    `sequence`, side by side from `offset`; up to the next entry of the length.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: list[int] = []  # sorted sizes of gaps that some sequences have
    holders: dict[int, list[tuple[int, int]]] = {}  # by gap, runs of sequences: first, number
    sequences = 0

    def place(length: int, n: int, sequence: int, per: int, offset: int) -> None:
        plan.append((length, used[length], sequence, per, offset))
        used[length] += n
        left[length] -= n

    def hold(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in holders:
                holders[gap] = []
                insort(gaps, gap)
            holders[gap].append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect_right(large, min(length, capacity - length)) - 1
            while at >= 0 and (not left[large[at]] or large[at] == length and left[length] < 2):
                at -= 1
            partner = large[at] if at >= 0 else 0
            if partner == length:
                n = left[length] // 2
                place(length, 2 * n, sequences, 2, 0)
            else:
                n = min(left[length], left[partner]) if partner else left[length]
                place(length, n, sequences, 1, 0)
                if partner:
                    place(partner, n, sequences, 1, length)
            hold(capacity - length - partner, sequences, n)
            sequences += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                n = -(-left[length] // (capacity // length))
                hold(capacity, sequences, n)
                sequences += n
                continue
            gap = gaps[at]
            first, n = holders[gap].pop()
            per = min(gap // length, left[length])
            taken = min(n, left[length] // per)
            place(length, taken * per, first, per, capacity - gap)
            if not holders[gap] and taken == n:
                del holders[gap]
                gaps.pop(at)
            elif taken < n:
                holders[gap].append((first + taken, n - taken))
            hold(gap - per * length, first, taken)
    return plan


def document_pieces(docs: DataFrame, vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): tokens of each whole document with its end mark, cut at `capacity`.

    A null or empty text is the end mark alone.
    """
    step = capacity * WORD_BYTES

    def cut(batches):
        tokens = word_tokens(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokens.encode(text) + END
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append((doc_id, at // step, at // WORD_BYTES, len(part) // WORD_BYTES, crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def number_pieces(pieces: DataFrame) -> DataFrame:
    """Adds `rank`: 0, 1, ... among the pieces of the same length, numbered in groups side by side."""
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    offsets = sizes.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids_crc32")
    numbered = salted.withColumn("rank", F.row_number().over(inside) - 1)
    numbered = numbered.join(offsets, ["length", "_salt"])
    return numbered.withColumn("rank", F.col("rank") + F.col("_before")).select(*pieces.columns, "rank")


def pack_documents(docs: DataFrame, vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents with their place: sequence_id and offset.

    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    stages = Stages(docs.sparkSession)
    pieces = stages.keep("pieces", document_pieces(docs, vocabulary, capacity))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = np.array(sorted(plan_packing(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    keys = plan[:, 0] << 40 | plan[:, 1]

    def look_up(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            _, first, sequence, per, offset = plan[np.searchsorted(keys, length << 40 | rank, "right") - 1].T
            batch["sequence_id"] = sequence + (rank - first) // per
            batch["offset"] = offset + (rank - first) % per * length
            yield batch

    numbered = number_pieces(pieces)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return numbered.mapInPandas(look_up, schema)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, tokenised with the 49k word vocabulary, packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"), load_vocabulary(spark, "word_bpe_49k.json"))
