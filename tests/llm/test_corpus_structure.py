"""Nearest neighbours, the conversation trie and importance resampling against brute force on small rows.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludica.llm import importance_sampling, prefix_trie, vector_tree

VECTORS = "vec_id long, embedding array<float>, label int, score double, rank int"  # the last two clash with result columns
TURNS = "conv_id long, turn long, role string, text string, depth int"


def true_neighbours(rows, k):
    """{query: [(distance, id)]} for every id divisible by 100, by comparing it with all other rows."""
    usable = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = {}
    for i, q in usable:
        if i % 100 == 0:
            near = {}
            for j, v in usable:
                if j != i and len(v) == len(q):
                    far = float(np.sqrt(((q - v) ** 2).sum()))
                    near[j] = min(far, near.get(j, far))
            out[i] = sorted((far, j) for j, far in near.items())[:k]
    return out


def found_neighbours(df):
    out = defaultdict(list)
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out[r["query_id"]]) + 1
        out[r["query_id"]].append((r["score"], r["vec_id"]))
    return dict(out)


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(np.float32(x)) for x in rng.integers(-2, 3, 3)]) for i in range(600)]  # many copies and ties
    rows += [(700, None), (701, []), (702, [0.0, 0.0, 0.0]), (703, [1.0, None, 2.0]), (704, [1.0, math.nan, 2.0])]
    rows += [(800, [math.inf, 1.0, 1.0]), (900, [1.0, 2.0]), (901, [1.0, 1.0]), (1000, [3.0]), (5, rows[5][1])]
    df = spark.createDataFrame([(i, v, None, 0.5, 1) for i, v in rows], VECTORS)
    true = true_neighbours(rows, 10)
    found = found_neighbours(vector_tree.nearest_vectors(df, F.col("vec_id") % 100 == 0))
    assert found == {q: near for q, near in true.items() if near}


def test_neighbours_recall(spark, sf001, monkeypatch):
    monkeypatch.setattr(vector_tree, "LEAF", 20)  # a deep tree, and leaves cut into several parts
    monkeypatch.setattr(vector_tree, "PART", 64 * 8)
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    true = true_neighbours([(r["vec_id"], r["embedding"]) for r in df.collect()], 10)
    found = found_neighbours(vector_tree.nearest_vectors(df, F.col("vec_id") % 100 == 0))
    hits = sum(len({j for _, j in near} & {j for _, j in found[q]}) for q, near in true.items())
    assert found.keys() == true.keys() and hits >= 0.9 * sum(map(len, true.values()))


def test_tree_visits_every_leaf_once():
    x = np.random.default_rng(2).normal(size=(2000, 5))
    tree = vector_tree.grow_tree(x, 50)
    order = list(tree.best_first(x[0]))
    assert order[0] == tree.leaf_of(x[:1])[0] and sorted(order) == list(range(len(tree.leaves)))
    assert np.bincount(tree.leaf_of(x)).max() <= 200


def test_neighbours_of_no_vectors(spark):
    assert vector_tree.nearest_vectors(spark.createDataFrame([], VECTORS), F.col("vec_id") % 100 == 0).collect() == []
    lone = spark.createDataFrame([(100, [1.0, 2.0], 1, 0.5, 1)], VECTORS)
    assert vector_tree.nearest_vectors(lone, F.col("vec_id") % 100 == 0).collect() == []


def true_trie(rows):
    """Every node of the trie by listing the prefixes of all rebuilt conversations."""
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    built = {}
    for c, own in turns.items():
        h = crc32(str(c).encode()) % 6
        built[c] = tuple(turns.get(c - c % 100, [])[:h] + own[h:])
    nodes = defaultdict(list)
    for c, said in built.items():
        for d in range(len(said) + 1):
            nodes[said[:d]].append(c)
    children = defaultdict(list)
    for path in nodes:
        if path:
            children[path[:-1]].append(path)
    sums = {}
    for path in sorted(nodes, key=len, reverse=True):
        below = [sums[child] for child in children[path]]
        saved = (len(nodes[path]) - 1) * len(path[-1][1]) if path else 0
        sums[path] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (
            min(members), len(path), min(nodes[path[:-1]]) if path else -1, len(members), len(children[path]), *sums[path],
            hashlib.sha256(",".join(str(c) for c in sorted(members) if len(built[c]) == len(path)).encode()).hexdigest(),
        )
        for path, members in nodes.items()
    )


def found_trie(spark, rows):
    df = spark.createDataFrame([(*r, 7) for r in rows], TURNS)
    trie = prefix_trie.prefix_trie(prefix_trie.shared_openings(prefix_trie.numbered_turns(df))).fillna(-1, ["parent_conv_id"])
    return sorted(tuple(r) for r in trie.collect())


@pytest.mark.parametrize("shard", [7, 50_000])
def test_trie_equals_listed_prefixes(spark, shard, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(prefix_trie, "_shards", lambda batches, cut=prefix_trie._shards: cut(
        b.iloc[at : at + shard] for b in batches for at in range(0, len(b), shard)))
    rng = np.random.default_rng(5)
    rows = [(int(c), t, "user" if t % 2 else None, f"turn {rng.integers(2)}") for c in range(0, 330) for t in range(rng.integers(1, 7))]
    rows += [(500 + c, t, "user", None if t else "hello") for c in range(60) for t in range(3)]
    rows += [(1000, None, "user", "first"), (1000, 0, "user", "second"), (1000, 0, "user", "second"), (1001, 5, "user", "é" * 3)]
    rows += [(2000, t, "user", f"long {t % 3}") for t in range(300)] + [(2001, t, "user", f"long {t % 3}") for t in range(250)]
    assert found_trie(spark, rows) == true_trie(rows)


def test_trie_of_given_and_no_conversations(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert found_trie(spark, rows) == true_trie(rows)
    assert found_trie(spark, []) == [] and found_trie(spark, [(None, 1, "user", "text")]) == []


def true_sample(docs, target, percent, least):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    buckets = lambda text: [crc32(w.encode()) % 10_000 for w in words(text)]
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(buckets(text))
    for text in target:
        t.update(buckets(text))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = []
    for doc_id, text in docs:
        own = buckets(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(fit[: len(fit) * percent // 100], 1)}
    return sorted((*r, rank.get(r[0], -1)) for r in rows)


def found_sample(spark, docs, target, **options):
    df = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, row int")
    out = importance_sampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), **options)
    return sorted(tuple(r) for r in out.fillna(-1, ["rank"]).collect())


def test_sample_equals_full_sort(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    docs += [(10**6, None), (10**6 + 1, ""), (10**6 + 2, "ÉÀ Z9_z" * 30), (10**12, docs[0][1])]
    target = [r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("text").collect()]
    assert found_sample(spark, docs, target) == true_sample(docs, target, 10, 20)


def test_drawn_rows_with_ties(spark):
    rows = [(n, i, i % 3) for n, i in enumerate(list(range(40)) + [7, 7, 7])]
    df = spark.createDataFrame(rows, "row long, doc_id long, score long")
    for wanted in (0, 1, 5, 13, 17, 18, 20, 30, 43):
        best = sorted(rows, key=lambda r: (-r[2], r[1], r[0]))[:wanted]
        assert sorted(r["row"] for r in importance_sampling.drawn_rows(df, wanted).collect()) == sorted(r[0] for r in best)


def test_sample_of_few_and_no_documents(spark):
    assert found_sample(spark, [], ["some text"]) == []
    docs = [(i, "the same words " * 10) for i in range(5)]
    assert found_sample(spark, docs, [], percent=40) == true_sample(docs, [], 40, 20)
    without_id = found_sample(spark, [*docs, (9, "one"), (9, "one")], ["one"])
    assert [r[0] for r in without_id] == [0, 1, 2, 3, 4, 9, 9]
