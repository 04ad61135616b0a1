"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of 64 words. Every passage is encoded from the words it uses, hashed into
buckets, and from statistics of its characters and words (letter case, symbols, punctuation, repetition). A gated attention network, trained on document
labels alone, learns how much each passage counts; the document's score is a logistic function of the
weighted mean of its passage encodings. So one page of junk inside a long document can decide the verdict
although no passage was ever labelled.

The model is a few thousand numbers, fitted on a bounded sample of labelled documents; scoring reads every
whole text. Null and empty texts are one empty passage and get a score like any other text. Rows are scored one
by one, so repeated rows and ids get a score each, and a table without documents gives no rows. Without labels
every score is 0.5, which accepts all documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.llm.common import held_out, labelled_sample, prior_shift, read_table, scored

PASSAGE_WORDS = 64
SAMPLE_ROWS = 2000  # labelled documents of each class that the model is fitted on, at most
SAMPLE_PASSAGES = 50  # of a document that the model is fitted on, evenly spread over it, at most
WORD_BUCKETS = 64
BATCH_CHARS = 1 << 18
BATCH_TEXTS = 400  # whose passages are in memory together

_SPACE, _UPPER, _LOWER, _DIGIT, _STOP, _LOUD, _BAR, _SYMBOL = range(8)


def _character_kinds() -> np.ndarray:
    """The kind of each code point below 0x250; the last entry stands for all others."""
    kinds = np.full(0x251, _SYMBOL, np.uint8)
    for code in range(0x250):
        c = chr(code)
        if c.isspace():
            kinds[code] = _SPACE
        elif c.isalpha():
            kinds[code] = _UPPER if c.isupper() else _LOWER
        elif c.isdigit():
            kinds[code] = _DIGIT
        elif c in ".,;:'\"()-":
            kinds[code] = _STOP
        elif c in "!?":
            kinds[code] = _LOUD
        elif c == "|":
            kinds[code] = _BAR
    kinds[0x250] = _LOWER
    return kinds


KINDS = _character_kinds()
_BLANKS = "".join(chr(c) for c in range(0x250) if chr(c).isspace())
_PASSAGE = re.compile(f"(?:[^{_BLANKS}]+[{_BLANKS}]+){{{PASSAGE_WORDS}}}")
N_STATISTICS = 14
N_FEATURES = N_STATISTICS + WORD_BUCKETS


def _slices(text: str) -> Iterator[str]:
    """The text in slices of about BATCH_CHARS that end where a passage ends."""
    start = 0
    if len(text) > BATCH_CHARS:
        for passage in _PASSAGE.finditer(text):
            if passage.end() - start >= BATCH_CHARS:
                yield text[start : passage.end()]
                start = passage.end()
    if start < len(text) or not text:
        yield text[start:]


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of all passages of some texts, and the index of the text that each belongs to."""
    codes = np.frombuffer("".join([t + " " for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = KINDS[np.minimum(codes, 0x250)]
    inside = kind != _SPACE
    edges = np.diff(inside.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    n_words = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    owner = np.repeat(np.arange(len(texts)), n_passages)
    out = np.zeros((len(owner), N_FEATURES))
    if not len(starts):
        return out, owner
    first_word, first_passage = np.cumsum(n_words) - n_words, np.cumsum(n_passages) - n_passages
    text_of = np.repeat(np.arange(len(texts)), n_words)
    passage = first_passage[text_of] + (np.arange(len(starts)) - first_word[text_of]) // PASSAGE_WORDS
    heads = np.flatnonzero(np.diff(passage, prepend=-1))  # first word of each passage that has words
    filled = passage[heads]
    words = np.diff(heads, append=len(starts)).astype(float)
    # A hash of each word from its neighbouring characters, to find repeated words.
    wide = codes.astype(np.uint64)
    mixed = wide * np.uint64(0x9E3779B97F4A7C15) + np.roll(wide, -1) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed[~inside] = 0
    hashed = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), starts)
    again = np.zeros(len(starts))
    again[1:] = (hashed[1:] == hashed[:-1]) & (passage[1:] == passage[:-1])
    order = np.lexsort((hashed, passage))
    same = (hashed[order][1:] == hashed[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    repeated = np.bincount(passage[order][1:][same], minlength=len(owner))[filled]
    chars = np.add.reduceat((ends - starts).astype(float), heads)
    spans = starts[heads]
    share = lambda k: np.add.reduceat(kind == k, spans, dtype=float) / chars
    letters = np.maximum(share(_UPPER) + share(_LOWER), 1e-9)
    # How often the words of each bucket occur; one bit of the hash is the sign, so that chance words cancel out.
    mixed = hashed ^ (hashed >> np.uint64(31))
    sign = 1.0 - 2 * (mixed >> np.uint64(20) & np.uint64(1)).astype(float)
    cell = passage * WORD_BUCKETS + (mixed % np.uint64(WORD_BUCKETS)).astype(np.int64)
    used = np.bincount(cell, sign, len(owner) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    out[filled, N_STATISTICS:] = np.clip(used[filled] / np.sqrt(words)[:, None], -4, 4)
    out[filled, :N_STATISTICS] = np.stack(
        [
            np.minimum(words / PASSAGE_WORDS, 1), chars / words / 8, share(_UPPER) / letters, share(_LOWER),
            share(_DIGIT), 4 * share(_STOP), 4 * share(_LOUD), 4 * share(_BAR), 4 * share(_SYMBOL),
            np.add.reduceat(again, heads) / words, repeated / words,
            np.add.reduceat(kind[starts] == _UPPER, heads, dtype=float) / words,
            np.add.reduceat(ends - starts == 1, heads, dtype=float) / words, np.ones(len(heads)),
        ],
        axis=1,
    )
    return np.minimum(out, 4), owner


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """As `_features`, over batches of bounded length; a very long text is read in slices."""
    found, owners, batch, index, size = [], [], [], [], 0

    def flush():
        x, owner = _features(batch)
        found.append(x)
        owners.append(np.array(index)[owner])

    for i, text in enumerate(texts):
        for piece in _slices(text or ""):
            batch.append(piece)
            index.append(i)
            size += len(piece)
            if size >= BATCH_CHARS:
                flush()
                batch, index, size = [], [], 0
    if batch:
        flush()
    return (np.concatenate(found), np.concatenate(owners)) if found else (np.zeros((0, N_FEATURES)), np.zeros(0, int))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class PassageAttention:
    """encode: features to hidden; gate_tanh, gate_sigmoid and weigh: attention; out: the verdict."""

    encode: np.ndarray
    gate_tanh: np.ndarray
    gate_sigmoid: np.ndarray
    weigh: np.ndarray
    out: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.encode, self.gate_tanh, self.gate_sigmoid, self.weigh, self.out]

    def forward(self, x: np.ndarray, owner: np.ndarray, first: np.ndarray):
        hidden = np.tanh(x @ self.encode)
        a, b = np.tanh(hidden @ self.gate_tanh), _sigmoid(hidden @ self.gate_sigmoid)
        energy = np.clip((a * b) @ self.weigh, -30, 30)
        weight = np.exp(energy)
        weight /= np.add.reduceat(weight, first)[owner]
        pooled = np.add.reduceat(weight[:, None] * hidden, first)
        return hidden, a, b, weight, pooled, _sigmoid(pooled @ self.out[:-1] + self.out[-1])

    def score(self, texts: list[str | None]) -> np.ndarray:
        scores = [np.zeros(0)]
        for at in range(0, len(texts), BATCH_TEXTS):
            x, owner = passage_features(texts[at : at + BATCH_TEXTS])
            scores.append(self.forward(x, owner, np.flatnonzero(np.diff(owner, prepend=-1)))[-1])
        return np.concatenate(scores)


def fit(x: np.ndarray, owner: np.ndarray, y: np.ndarray, hidden: int = 16, gates: int = 8, steps: int = 400) -> PassageAttention:
    """Adam on the cross-entropy of the document labels `y`; `owner` names the document of each passage, in order."""
    rng = np.random.default_rng(5)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = PassageAttention(draw(x.shape[1], hidden), draw(hidden, gates), draw(hidden, gates), draw(gates), np.append(draw(hidden), 0))
    if not len(y):
        model.out[:] = 0
        return model
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters()]
    for step in range(1, steps + 1):
        h, a, b, weight, pooled, p = model.forward(x, owner, first)
        slope = (p - y) / len(y)
        back = (slope[:, None] * model.out[:-1])[owner]
        pull = (back * h).sum(1)
        energy = weight * (pull - np.add.reduceat(weight * pull, first)[owner])
        gate = energy[:, None] * model.weigh
        da, db = gate * b * (1 - a * a), gate * a * b * (1 - b)
        dh = (weight[:, None] * back + da @ model.gate_tanh.T + db @ model.gate_sigmoid.T) * (1 - h * h)
        grads = [x.T @ dh, h.T @ da, h.T @ db, (a * b).T @ energy, np.append(pooled.T @ slope, slope.sum())]
        for q, g, (m, v) in zip(model.parameters(), grads, moments):
            g = g + 1e-5 * q
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            q -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> PassageAttention:
    """Fit on at most `rows` labelled documents of each class; passages are encoded on the executors."""

    def encode(batches):
        for batch in (b.iloc[at : at + BATCH_TEXTS] for b in batches for at in range(0, len(b), BATCH_TEXTS)):
            x, owner = passage_features(list(batch["text"]))
            counts = np.bincount(owner, minlength=len(batch))
            cells = np.split(x, np.cumsum(counts)[:-1])
            spread = lambda n: np.unique(np.linspace(0, n - 1, SAMPLE_PASSAGES).astype(int))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "y": batch["y"], "x": [c[spread(len(c))].ravel() for c in cells]})

    schema = T.StructType([docs.schema["doc_id"], T.StructField("y", T.DoubleType()), T.StructField("x", T.ArrayType(T.FloatType()))])
    got = labelled_sample(docs, labels, "quality", rows).mapInPandas(encode, schema).collect()
    got.sort(key=lambda r: r["doc_id"])
    bags = [np.array(r["x"]).reshape(-1, N_FEATURES) for r in got]
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    x = np.concatenate(bags) if bags else np.zeros((0, N_FEATURES))
    y = np.array([r["y"] for r in got])
    model = fit(x, owner, y)
    model.out[-1] += prior_shift(labels, "quality", int(y.sum()), int((1 - y).sum()))
    return model


def scorer(model: PassageAttention) -> Callable[[Column], Column]:
    """The model as a column function from text to a score between 0 and 1 (higher: better quality)."""

    @F.pandas_udf("double")
    def quality(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(list(text)))

    return quality


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; held-out labels (a fifth) are never learnt."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"), 0, 5)))
    return scored(docs, scorer(model), 0, 5)
