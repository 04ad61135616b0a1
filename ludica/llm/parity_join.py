"""Jaccard similarity join on word shingles with parity sketches, and the groups that its links form.

Every shingle of a document is hashed, and the hashes are XORed into sketches, so a shingle that two
documents share cancels out when their sketches are compared. What differs bounds the symmetric difference
of the two sets from below. A similarity of `percent` bounds that difference from above: it is at most
D = size * (100 - percent) / percent for the smaller size. Two facts follow, and no link is missed:

* Split the hash range into D + 1 + e parts and XOR each part's hashes into one word. Linked documents
  agree in at least e + 1 words. Each document leaves out its e weakest words (fewest shingles) and
  publishes the rest as join keys; the strongest word that two linked documents share is published by both.
  D grows with the size, so documents meet within bands of similar size, each with its own split.
* A 512-bit parity sketch drops most false candidates, since its Hamming distance must not exceed D. It cannot
  tell long texts apart. They have more words instead, of which each document also leaves out the most frequent
  ones, such as those of a passage that many texts share; what two linked documents have in common is again
  ranked alike by both. The rest are verified on the whole sets.

Documents with equal sets are one node throughout. The sets of a large group are never compared in all pairs:
every document is first compared with the smallest id it shares a key with. Then every key draws one of its
documents as a head, anew in each turn, and a document is compared with the head of another group whose sketch is
nearest. Only pairs that are still in different groups after that are looked at one by one.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludica.llm.common import BROADCAST_IDS, Stages, only_ids, read_table
from ludica.operators.components import connected_components

BAND = 1.5  # largest over smallest set size within a band
BATCH_BYTES = 1 << 18
PARITY_WORDS = 8  # of 64 bits, in a parity sketch
LONG = 100  # from this difference on a text counts as long
TURNS = 2  # in which documents meet heads of other groups, before what is still apart is compared pair by pair
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random number for each byte; A-Z as a-z, and 0 for the white space between words."""
    table = _mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    table[65:91] = table[97:123]
    table[[32, 9, 10, 11, 12, 13]] = 0
    return table


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64 and their inverses."""
    base = 0x5851F42D4C957F2D
    return tuple(np.cumprod(np.full(size, b % 2**64, np.uint64)) for b in (base, pow(base, -1, 2**64)))


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, a 64-bit hash of every word in order; A-Z count as a-z."""
    values = _letters()[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    inside = np.diff((values != 0).astype(np.int8), prepend=0)
    starts = np.flatnonzero(inside == 1)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    powers, inverse = (p[: len(values)] for p in _powers(1 << max(19, (len(values) - 1).bit_length())))
    hashes = _mix(np.add.reduceat(values * powers, starts) * inverse[starts])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, ends[:-1]))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `width` words; a shorter text is one run, an empty one has none."""
    width = min(width, len(words)) or 1
    runs = words[: max(0, len(words) - width + 1)] + np.uint64(width)
    for i in range(1, width):
        runs = _mix(runs * _ODD + words[i : len(words) - width + 1 + i])
    return np.unique(runs)


def shingle_sets(texts, width: int):
    """The shingle set of each text, hashed in batches of bounded length."""
    batch, size = [], 0
    for text in texts:
        batch.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(batch[-1])
        if size >= BATCH_BYTES:
            yield from (shingle_set(w, width) for w in word_hashes(batch))
            batch, size = [], 0
    if batch:
        yield from (shingle_set(w, width) for w in word_hashes(batch))


def _split(band: int, percent: int) -> tuple[int, int, int]:
    """Words in a size band: all, those left out for having few shingles, and those left out for being frequent."""
    needed = int(BAND ** (band + 1) * (100 - percent) / percent + 1e-9) + 1
    weak = needed // 6 + (needed > 1)
    frequent = needed // 4 if needed > LONG else 0
    return needed + weak + frequent, weak, frequent


def join_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Keys for each size band that may hold partners, and how many of those of even and of odd bands can be left out.

    Two sets that reach the similarity share a key in some band, whichever of its keys each of them leaves out
    by a common order. The lowest bit of a key tells whether its band leaves keys out, the next whether it is odd.
    """
    if not len(shingles):
        return np.zeros(0, np.int64), [0, 0]
    own = int(np.log(len(shingles)) / np.log(BAND) + 1e-9)
    keys, spare = [], [0, 0]
    # The next band holds partners too, if a set this small can be similar to one of its smallest.
    for band in (own, own + 1) if 100 * len(shingles) >= percent * BAND ** (own + 1) - 100 else (own,):
        parts, weak, frequent = _split(band, percent)
        edges = np.array([i * 2**64 // parts for i in range(parts)], dtype=np.uint64)
        at = np.append(np.searchsorted(shingles, edges), len(shingles))
        counts = np.diff(at)
        filled = counts > 0
        words = np.zeros(parts, np.uint64)
        words[filled] = np.bitwise_xor.reduceat(shingles, at[:-1][filled])
        words = _mix(words ^ _mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        words = words & ~np.uint64(3) | np.uint64(2 * (band % 2) + (frequent > 0))
        keys.append(words[np.lexsort((words, counts))[weak:]].view(np.int64))
        spare[band % 2] = frequent
    return np.concatenate(keys), spare


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Bits that are each the parity of the shingles that hash to it, as integers of 64 bits."""
    bits = 64 * PARITY_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, low, high, bits, keys, spare): set size, 128-bit digest of the set, sketch and join keys."""

    def sketch(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, rows = batch.iloc[at : at + 200], []
                for s in shingle_sets(part["text"], width):
                    low, high = np.frombuffer(blake2b(s.tobytes(), digest_size=16).digest(), np.int64)
                    rows.append((len(s), low, high, parity_bits(s), *join_keys(s, percent)))
                out = pd.DataFrame(rows, columns=["n_shingles", "low", "high", "bits", "keys", "spare"])
                out.insert(0, "doc_id", part["doc_id"].values)
                yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, low long, high long, bits array<long>, keys array<long>, spare array<int>"
    return docs.select("doc_id", "text").mapInPandas(sketch, schema)


def _differing():
    """The Hamming distance of the sketches of the nodes `a` and `b`."""
    word = lambda side, i: F.get(f"{side}.bits", F.lit(i))
    return sum(F.bit_count(word("a", i).bitwiseXOR(word("b", i))) for i in range(PARITY_WORDS))


def _close(percent: int):
    """Whether the nodes `a` and `b` (n_shingles and bits) can reach the similarity."""
    small, large = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    return (100 * small >= percent * large) & (percent * _differing() <= (100 - percent) * small)


def verified(docs: DataFrame, pairs: DataFrame, stages: Stages, name: str, width: int, percent: int) -> DataFrame:
    """The pairs (src, dst) whose whole shingle sets reach the similarity."""

    def sets(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                yield pd.DataFrame({"doc_id": part["doc_id"].values, "shingles": [s.view(np.int64) for s in shingle_sets(part["text"], width)]})

    pairs = stages.keep(f"{name}-pairs", pairs)
    ids = stages.keep(f"{name}-ids", pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct())
    kind = docs.schema["doc_id"].dataType.simpleString()
    held = only_ids(docs.select("doc_id", "text"), ids)
    held = stages.keep(f"{name}-sets", held.mapInPandas(sets, f"doc_id {kind}, shingles array<long>"))
    few = F.broadcast(pairs) if pairs.count() <= BROADCAST_IDS else pairs
    right = held.join(few, F.col("doc_id") == F.col("dst")).select("src", "dst", F.col("shingles").alias("b"))
    joined = right.join(held, F.col("doc_id") == F.col("src")).select("src", "dst", F.col("shingles").alias("a"), "b")
    common, total = F.size(F.array_intersect("a", "b")), F.size("a") + F.size("b")
    links = stages.keep(f"{name}-links", joined.where(100 * common >= percent * (total - common)).select("src", "dst"))
    stages.release(f"{name}-sets")
    return links


def still_apart(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows (key, id, ...) whose key is shared by several groups, with the `component` of each id."""
    keyed = keyed.join(groups.withColumnRenamed("node", "id"), "id")
    spans = keyed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return keyed.join(spans.where("least < most").select("key"), "key", "left_semi")


def nearest_heads(parted: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each document with one of another group: the nearest, by its sketch, of those that its keys have drawn."""
    drawn = F.min_by(F.struct("id", "component", "n_shingles", "bits"), F.xxhash64("key", "id", F.lit(turn)))
    met = parted.alias("b").join(parted.groupBy("key").agg(drawn.alias("a")), "key")
    met = met.where((F.col("a.component") != F.col("b.component")) & _close(percent))
    near = met.groupBy(F.col("b.id").alias("dst")).agg(F.min(F.struct(_differing().alias("far"), F.col("a.id").alias("src"))).alias("near"))
    return near.select("near.src", "dst")


def pairs_apart(parted: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents that share a key, are in different groups and whose sketches allow a link."""
    a, b = parted.alias("a"), parted.alias("b")
    apart = (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
    return a.join(b, apart & _close(percent)).select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).distinct()


def merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (node, component) after the links (src, dst) between their nodes have joined some of them."""
    at = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
    edges = links.join(at("src"), "src").join(at("dst"), "dst").select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst"))
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    moved = connected_components(ends, edges).select(F.col("node").alias("component"), F.col("component").alias("now"))
    return groups.join(moved, "component", "left").select("node", F.coalesce("now", "component").alias("component"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row: the smallest id reachable by links.

    Two documents link when their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent` in a hundred. A text without words has an empty set and no links. A row without an id keeps
    a null component. Rows that repeat an id with another text are judged by their own text, and the id
    links to documents like either; exact repeats stay, each as a row. Without documents the result is empty.
    """
    stages = Stages(docs.sparkSession)
    sketches = stages.keep("sketches", sketch_documents(docs, width, percent))
    known = sketches.where("doc_id is not null and n_shingles > 0")
    nodes = stages.keep("nodes", known.groupBy("low", "high").agg(F.min("doc_id").alias("node")))
    reps = stages.keep("reps", nodes.select(F.col("node").alias("doc_id")).distinct())
    own = only_ids(known, reps)
    keyed = own.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"))
    by_key = Window.partitionBy("key")
    keyed = keyed.withColumns({"head": F.min("id").over(by_key), "n": F.count("*").over(by_key)})
    shared = stages.keep("shared", keyed.where("n > 1"))
    commonest = Window.partitionBy("id", F.expr("key & 2")).orderBy(F.desc("n"), "key")
    rare = shared.where("key & 1 = 1").join(own.select(F.col("doc_id").alias("id"), "spare"), "id")
    rare = rare.withColumn("nth", F.row_number().over(commonest)).where("nth > spare[int((key & 2) / 2)]")
    rare = stages.keep("rare", rare.select("key", "id", "head").unionByName(shared.where("key & 1 = 0").select("key", "id", "head")))
    stages.release("shared")
    brief = stages.keep("brief", only_ids(own, rare.select(F.col("id").alias("doc_id")).distinct()).select("doc_id", "n_shingles", "bits"))

    # Every document against the smallest id that it shares a key with.
    heads = rare.groupBy("id").agg(F.min("head").alias("head")).where("head < id")
    heads = heads.join(brief.withColumnRenamed("doc_id", "head"), "head").alias("a").join(brief.alias("b"), F.col("a.id") == F.col("b.doc_id"))
    heads = heads.where(_close(percent)).select(F.col("a.head").alias("src"), F.col("a.id").alias("dst")).distinct()
    first = verified(docs, heads, stages, "first", width, percent)
    ids = brief.select(F.col("doc_id").alias("node")).distinct()
    stages.release("first-pairs")
    groups = stages.keep("groups", connected_components(ids, first))

    # Documents that share a key and are not yet in one group, against heads that their keys draw anew each turn.
    parted = rare.select("key", "id").distinct().join(brief.withColumnRenamed("doc_id", "id"), "id")
    parted = stages.keep("parted", still_apart(parted, groups))
    for turn in range(TURNS):
        near = verified(docs, nearest_heads(parted, turn, percent), stages, f"turn-{turn}", width, percent)
        if near.isEmpty():
            break
        groups = stages.keep(f"groups-{turn}", merge_groups(groups, near))
        parted = stages.keep(f"parted-{turn}", still_apart(parted.drop("component"), groups))
    rest = verified(docs, pairs_apart(parted, percent), stages, "rest", width, percent)
    final = groups if rest.isEmpty() else merge_groups(groups, rest)

    placed = nodes.join(final, "node", "left").select("low", "high", F.coalesce("component", "node").alias("component_id"))
    placed = stages.keep("placed", placed)
    stages.keep_only("sketches", "placed")
    rows = sketches.select("doc_id", "n_shingles", "low", "high").join(placed, ["low", "high"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"))


def shingle_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, source_dir, "documents"), width=3, percent=90)
