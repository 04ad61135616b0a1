"""Byte-level BPE: texts to token ids by a ranked vocabulary, and back.

A merge always takes the lowest rank, leftmost first. For one pre-token the candidate pairs wait in a rank
queue: one bucket per rank holds positions of a linked list of parts, and a two-level bitmap of occupied
buckets gives the lowest rank by find-first-set. Merging a pair only touches its neighbours, and entries
whose pair has meanwhile changed are skipped when they surface. So a pre-token of n bytes costs O(n log n),
also when a text has no space for a million characters.

Texts repeat their words, so each worker remembers the ids of the chunks between white space it has seen.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import pandas as pd
import re
import regex
from pyspark.sql import DataFrame, SparkSession

from ludica.llm.common import pieces, read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The same split, but only at white space: no match of PATTERN crosses an end of these.
CHUNKS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CACHED = 800_000  # pre-tokens and chunks a worker remembers
CACHED_LENGTH = 64


class ByteBPE:
    """Encoder and decoder of one vocabulary, given as lines of a base64 token and its rank."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.split = regex.compile(PATTERN)
        self.words: dict[str, tuple[int, ...]] = {}
        self.chunks: dict[str, tuple[int, ...]] = {}

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Ids of one pre-token."""
        ranks = self.ranks.get
        if (whole := ranks(word)) is not None:
            return (whole,)
        n = len(word)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0: it was merged away
        before = list(range(-1, n))
        # The rank queue: one position or a heap of them by rank; bitmaps of occupied ranks in groups of 256.
        buckets: dict[int, int | list[int]] = {}
        groups: dict[int, int] = {}
        occupied = 0
        fresh = [(rank, i) for i in range(n - 1) if (rank := ranks(word[i : i + 2])) is not None]
        while True:
            for rank, i in fresh:
                if rank in buckets:
                    if (bucket := buckets[rank]).__class__ is int:
                        buckets[rank] = [bucket, i] if bucket < i else [i, bucket]
                    else:
                        heappush(bucket, i)
                    continue
                buckets[rank] = i
                group = rank >> 8
                if group in groups:
                    groups[group] |= 1 << (rank & 255)
                else:
                    groups[group] = 1 << (rank & 255)
                    occupied |= 1 << group
            if not occupied:
                break
            group = (occupied & -occupied).bit_length() - 1  # find first set
            bits = groups[group]
            rank = group << 8 | (bits & -bits).bit_length() - 1
            if (i := buckets[rank]).__class__ is list and len(i) > 1:
                i = heappop(i)
            else:
                i = i if i.__class__ is int else i[0]
                del buckets[rank]
                if bits := bits & (bits - 1):
                    groups[group] = bits
                else:
                    del groups[group]
                    occupied &= occupied - 1
            fresh = []
            middle = end[i]
            if not middle or middle >= n or ranks(word[i : end[middle]]) != rank:
                continue  # stale: one of the two parts has changed since
            after = end[i] = end[middle]
            end[middle] = 0
            before[after] = i
            if after < n and (rank := ranks(word[i : end[after]])) is not None:
                fresh.append((rank, i))
            if (left := before[i]) >= 0 and (rank := ranks(word[left:after])) is not None:
                fresh.append((rank, left))
        out, i = [], 0
        while i < n:
            out.append(ranks(word[i : end[i]]))
            i = end[i]
        return tuple(out)

    def _remember(self, seen: dict, key, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(key) <= CACHED_LENGTH:
            if len(seen) >= CACHED:
                seen.clear()
            seen[key] = ids
        return ids

    def _word(self, word: str) -> tuple[int, ...]:
        ids = self.words.get(word)
        return ids or self._remember(self.words, word, self.merge(word.encode("utf-8", "replace")))

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        ids = self.chunks.get(chunk)
        return ids or self._remember(self.chunks, chunk, tuple(chain.from_iterable(map(self._word, self.split.findall(chunk)))))

    def encode(self, text: str | None) -> array:
        """Ids of a text as unsigned 32-bit integers; a null text has none."""
        return array("I", chain.from_iterable(map(self._chunk, CHUNKS.findall(text or ""))))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> ByteBPE:
    """One codec per worker and vocabulary, with all that it remembers."""
    return ByteBPE(vocabulary)


def load_vocabulary(spark: SparkSession, name: str, folder: str | None = None):
    """A vocabulary file of the tokenizer folder, sent to the executors, which need no copy of the folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, vocabulary) -> DataFrame:
    """(doc_id, ids) of whole texts; null and empty texts have no ids."""

    def encode(batches):
        bpe = codec(vocabulary.value)
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.iloc[part : part + 500]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": [bpe.encode(t) for t in rows["text"]]})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return docs.select("doc_id", "text").mapInPandas(encode, schema)


def encoding_digests(docs: DataFrame, vocabulary) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text is encoded, and its ids are decoded again."""

    def digest(batches):
        bpe = codec(vocabulary.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text)
                little = ids if array("I", [1]).tobytes()[0] else array("I", ids.tobytes()).byteswap()
                rows.append((len(ids), hashlib.sha256(little.tobytes()).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].values)
            yield out

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInPandas(digest, schema)


def document_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest of the ids of every document, and of the text they decode to."""
    return encoding_digests(read_table(spark, source_dir, "documents"), load_vocabulary(spark, "byte_bpe_50k.tiktoken"))
