"""Toxicity by a weighted finite-state grammar that scores clauses, not isolated words.

Three layers:

* A lexical transducer reads a word letter by letter and writes its class (insult, threat, target,
  negation, reported speech or other) with a weight. Its stems come from a short hand-written list and,
  for insults in any language, from the labels: stems that labelled toxic documents hold far more often.
* Small transducers over classes mark what surrounds an insult or threat in its clause: `negated`
  within three words after a negation, `reported` after a verb of speech, `aimed` near a target. They are
  composed into one automaton that reads each clause once and writes the reading of every hit.
* A logistic function of the clause scores, one sum for each reading, gives the score. Its weights are
  learnt, so a negated or reported insult counts as much as the labels say it does. Without labels of both
  kinds, for one with an empty table, the hand-written stems count with fixed weights.

Scoring reads every whole text. Null, empty and hit-free texts get the score of a text without hits. Rows are
scored one by one, so repeated rows and ids get a score each, and a table without documents gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.common import held_out, labelled_sample, pieces, prior_shift, read_table, scored

SAMPLE_ROWS = 4000  # labelled documents of each class that stems and weights are learnt from, at most
LEAST_EVIDENCE = 24.0  # log-likelihood ratio from which a stem is taken for toxic
CACHED_WORDS = 100_000  # words whose class a worker remembers

OTHER, TARGET, NEGATION, REPORT, INSULT, THREAT, BREAK = range(7)

# Whole words of each class, in English, German, French and Spanish.
WORDS = {
    TARGET: "you your yours he him his she her they them their these those people everyone "
    "du dich dir dein deine euch ihr ihnen sie er ihn leute alle "
    "tu toi te ton ta vous votre vos il elle ils elles leur gens "
    "tú ti usted ustedes vosotros él ella ellos ellas gente",
    NEGATION: "not no never neither nor without cannot isn aren wasn don doesn didn won "
    "nicht kein keine keinen nie niemals ohne weder ne pas jamais aucun sans ni nunca jamás sin tampoco",
    REPORT: "said says say saying called calls wrote writes claimed claims reported quoted according "
    "sagte sagt nannte schrieb behauptete laut dit disait appelé écrit affirme selon dijo dice llamó escribió afirma según",
    INSULT: "idiot moron stupid scum trash loser clown pathetic worthless disgusting dumb vermin filth "
    "idioten dumm abschaum versager trottel wertlos ekelhaft idiote crétin imbécile ordure minable débile "
    "idiota imbécil estúpido estúpida basura escoria inútil asqueroso",
    THREAT: "kill hurt destroy beat burn stab shoot hang strangle "
    "töten umbringen verprügeln erschießen tuer frapper brûler étrangler matar golpear quemar estrangular",
}
FIXED = TARGET, NEGATION, REPORT  # classes that a learnt stem doesn't change
CLAUSE_ENDS = ".,;:!?\n"
TOKEN = re.compile(r"\w+|[.,;:!?\n]")
HIT = re.compile(rb"[\x04\x05]")


@dataclass
class Transducer:
    """Reads classes and marks hits. `step(state, symbol)` gives the next state and whether a hit is marked."""

    step: Callable[[int, int], tuple[int, bool]]
    states: int


def after(trigger: int, reach: int | None) -> Transducer:
    """Marks hits up to `reach` words after a `trigger` word, or up to the end of the clause if None."""

    def step(state: int, symbol: int) -> tuple[int, bool]:
        if symbol == trigger:
            return reach or 1, False
        left = state if reach is None else max(0, state - 1)
        return left, state > 0 and symbol in (INSULT, THREAT)

    return Transducer(step, (reach or 1) + 1)


GRAMMAR = [after(NEGATION, 3), after(REPORT, None), after(TARGET, 4)]
READINGS = 2 * 2 ** len(GRAMMAR)  # insult or threat, with any set of marks


def compose(parts: list[Transducer]) -> tuple[np.ndarray, np.ndarray]:
    """The product automaton: tables of the next state and of the reading written, by state and symbol."""
    shape = [p.states for p in parts]
    size = int(np.prod(shape))
    moves, writes = np.zeros((size, BREAK + 1), int), np.full((size, BREAK + 1), -1)
    for state in range(size):
        own = np.unravel_index(state, shape)
        for symbol in range(BREAK):
            steps = [p.step(int(s), symbol) for p, s in zip(parts, own)]
            moves[state, symbol] = np.ravel_multi_index([s for s, _ in steps], shape)
            if symbol in (INSULT, THREAT):
                writes[state, symbol] = (symbol == THREAT) + 2 * sum(m << i for i, (_, m) in enumerate(steps))
    return moves, writes


MOVES, WRITES = (t.tolist() for t in compose(GRAMMAR))


def fixed_weights() -> np.ndarray:
    """Weights of the inputs when no labels teach them: an insult counts more when aimed, and not if negated or reported."""
    weights = np.zeros(READINGS + 4)
    for reading in range(READINGS):
        threat, negated, reported, aimed = (reading >> i & 1 for i in range(4))
        weights[reading] = 0 if negated or reported else 5 if aimed else 1 if threat else 3
    weights[-1] = -3
    return weights


class Lexicon(dict):
    """The lexical transducer with a memory: word -> class. Longest known stem wins; a stem ending in $ is a whole word."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        known = {f"{w}$": (kind, 1.0) for kind, words in WORDS.items() for w in words.split()}
        self.stems = known | {s: (INSULT, w) for s, w in stems.items()} | {s: k for s, k in known.items() if k[0] in FIXED}
        self.longest = max(map(len, self.stems))

    def look(self, word: str) -> tuple[int, float]:
        word += "$"
        for n in range(min(len(word), self.longest), 0, -1):
            if (found := self.stems.get(word[:n])) is not None:
                return found
        return OTHER, 0.0

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        kind = self[word] = BREAK if word in CLAUSE_ENDS else self.look(word)[0]
        return kind


def clause_scores(text: str | None, lexicon: Lexicon) -> np.ndarray:
    """For a text: the summed clause score of each reading, the highest clause score and the number of words."""
    out = np.zeros(READINGS + 2)
    for piece in pieces(text, marks=CLAUSE_ENDS):
        words = TOKEN.findall(piece.lower())
        kinds = bytes(map(lexicon.__getitem__, words))
        out[-1] += len(words)
        hit = HIT.search(kinds)
        while hit:
            start, end = kinds.rfind(b"\x06", 0, hit.start()) + 1, kinds.find(b"\x06", hit.start())
            end = end if end >= 0 else len(kinds)
            state, total = 0, 0.0
            for i in range(start, end):
                reading = WRITES[state][kinds[i]]
                if reading >= 0:
                    weight = lexicon.look(words[i])[1]
                    out[reading] += weight
                    total += weight
                state = MOVES[state][kinds[i]]
            out[-2] = max(out[-2], total)
            hit = HIT.search(kinds, end)
    return out


def _inputs(scores: np.ndarray) -> np.ndarray:
    """Inputs of the logistic function: each reading and all of them together, as logarithms and by text length."""
    hits = scores[:, :READINGS]
    total = hits.sum(1, keepdims=True)
    dense = np.minimum(total / np.maximum(scores[:, -1:], 1) * 50, 3)
    return np.hstack([np.log1p(hits), np.log1p(total), np.log1p(scores[:, -2:-1]), dense, np.ones((len(scores), 1))])


@dataclass
class ToxicityGrammar:
    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=fixed_weights)

    def __post_init__(self):
        self.lexicon = Lexicon(self.stems)

    def __reduce__(self):  # the word memory stays behind
        return ToxicityGrammar, (self.stems, self.weights)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        rows = [clause_scores(t, self.lexicon) for t in texts]
        return 1 / (1 + np.exp(-np.clip(_inputs(np.array(rows)) @ self.weights, -30, 30))) if rows else np.zeros(0)


def _family(text):
    """The smallest hash of three successive words: nearly always the same for edited copies of one text."""
    words = [w for piece in pieces(text) for w in re.findall(r"\w+", piece.lower())]
    return min((crc32(" ".join(three).encode("utf-8", "surrogatepass")) for three in zip(words, words[1:], words[2:])), default=0)


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Word beginnings and whole words that separate toxic from other documents, with their log odds.

    Copies of one text count once, and a stem must occur in a hundredth of the toxic documents, so that
    the chance words of a much copied text are not taken for insults.
    """

    def count(batches):
        for batch in batches:
            found = {0.0: Counter(), 1.0: Counter()}
            for text, y in zip(batch["text"], batch["y"]):
                words = {w for piece in pieces(text) for w in re.findall(r"\w{3,}", piece.lower())}
                found[y].update({(w + "$")[:n] for w in words for n in range(4, min(len(w) + 1, 8) + 1)})
            rows = pd.DataFrame({"toxic": found[1.0], "clean": found[0.0]}).fillna(0).astype("int64")
            yield rows.rename_axis("stem").reset_index()

    family = F.udf(_family, "long")
    sample = sample.withColumn("family", family("text")).dropDuplicates(["family", "y"])
    n = {r["y"]: r["n"] for r in sample.groupBy("y").agg(F.count("*").alias("n")).collect()}
    toxic, clean = n.get(1.0, 0), n.get(0.0, 0)
    if not toxic or not clean:
        return {}
    counts = sample.mapInPandas(count, "stem string, toxic long, clean long")
    counts = counts.groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where(f"t >= {max(4, toxic / 100)} and t * {clean} > 4 * c * {toxic}")
    both, share = F.col("t") + F.col("c"), toxic / (toxic + clean)
    part = lambda k, p: F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) / (both * p))).otherwise(0.0)
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    best = counts.select("stem", odds.alias("odds"), (2 * (part("t", share) + part("c", 1 - share))).alias("evidence"))
    best = best.where(F.col("evidence") >= LEAST_EVIDENCE)
    return {r["stem"]: r["odds"] / 4 for r in best.collect()}


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Newton's method on the ridge-penalised cross-entropy."""
    w = np.zeros(x.shape[1])
    for _ in range(30 if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityGrammar:
    """Learn stems and reading weights from at most `rows` labelled documents of each class."""
    sample = labelled_sample(docs, labels, "toxic", rows)
    if sample.select("y").distinct().count() < 2:
        return ToxicityGrammar()
    stems = learn_stems(sample)

    def read(batches):
        lexicon = Lexicon(stems)
        for batch in batches:
            yield pd.DataFrame({"y": batch["y"], "x": [clause_scores(t, lexicon) for t in batch["text"]]})

    got = sample.mapInPandas(read, "y double, x array<double>").collect()
    got.sort(key=lambda r: (r["y"], r["x"]))
    x = np.array([r["x"] for r in got]).reshape(len(got), READINGS + 2)
    y = np.array([r["y"] for r in got])
    weights = _logistic(_inputs(x), y)
    weights[-1] += prior_shift(labels, "toxic", int(y.sum()), int((1 - y).sum()))
    return ToxicityGrammar(stems, weights)


def scorer(grammar: ToxicityGrammar) -> Callable[[Column], Column]:
    """The grammar as a column function from text to a score between 0 and 1 (higher: more likely toxic)."""

    @F.pandas_udf("double")
    def toxicity(text: pd.Series) -> pd.Series:
        return pd.Series(grammar.score(text))

    return toxicity


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; held-out labels (a quarter) are never learnt."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    grammar = train(docs, labels.where(~held_out(F.col("doc_id"), 2, 4)))
    return scored(docs, scorer(grammar), 2, 4)
