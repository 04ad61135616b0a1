"""Quality rules learnt as a decision list and applied as ordinary Spark expressions.

Statistics of each whole text (words, symbols, repeated lines and passages, letter case) come from built-in
SQL functions alone. From the statistics of labelled documents, sequential covering learns an ordered list
of rules such as `symbols_per_word > 0.9 AND n_words > 12`: a rule grows by the threshold that separates
best, is pruned on documents it did not grow on, and the documents that it covers are set aside before the
next rule. The list becomes one CASE expression, which anyone can read and Spark compiles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.common import labelled_sample, read_table

SAMPLE_ROWS = 2000  # labelled documents of each class that the rules are learnt from, at most
WINDOW = 5  # words in a passage that may repeat
MAX_CONDITIONS = 3
LEAST_COVERED = 5  # bad documents that a rule must cover
LEAST_PRECISION = 0.95

FEATURES = {
    "n_words": "n_words",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "shouts_per_word": "n_shouts / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds to each row of `docs` (with a column `text`) the counts that the rules use, over the whole text.

    n_words, word_chars (code points in words), n_symbols, n_capitals, n_shouts, n_dup_lines (lines with a
    word that equal an earlier line) and n_repeat_words (words in windows of five that occur twice or more).
    A null text counts as empty. All are 0 for a text without words, but for its symbols.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.char_length(text) - F.char_length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.withColumns({"_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), "_lines": lines})
    windows = F.transform(F.expr(f"sequence(1, size(_words) - {WINDOW - 1})"), lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))
    counted = read.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        without("#*$%&|<>").cast("long").alias("n_symbols"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        without("!?").cast("long").alias("n_shouts"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") >= WINDOW, windows).alias("_windows"),
    )
    # Windows in the order of their hashes, so equal ones are neighbours; only for texts that have equal ones.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = counted.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    both = F.zip_with("_sorted", F.slice("_sorted", 2, F.size("_sorted")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.array_compact(both))))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    cover = lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"))
    covered = F.coalesce(F.aggregate(starts, nothing, cover, lambda a: a["n"]), F.lit(0))
    return sorted_.withColumn("n_repeat_words", covered.cast("long")).drop("_windows", "_sorted")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def holds(self, row: dict) -> bool:
        return (row[self.feature] > self.cut) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: list[dict]) -> tuple[int, int]:
    """Bad and good rows that a rule covers."""
    hit = [r["y"] for r in rows if all(c.holds(r) for c in rule)]
    return hit.count(0), len(hit) - hit.count(0)


def _best_condition(rows: list[dict], bad: int, good: int) -> Condition | None:
    """The threshold with the highest information gain; it lies half way between two neighbouring values."""
    now, best = log2(bad / (bad + good)), (0.0, None)
    for name in FEATURES:
        values = sorted((r[name], r["y"]) for r in rows)
        low = [0, 0]  # bad and good rows up to the cut
        for (value, y), (following, _) in zip(values, values[1:]):
            low[int(y)] += 1
            if value == following:
                continue
            for above, p, n in ((True, bad - low[0], good - low[1]), (False, *low)):
                gain = p * (log2(p / (p + n)) - now) if p else 0.0
                if gain > best[0]:
                    best = (gain, Condition(name, above, (value + following) / 2))
    return best[1]


def _grow(rows: list[dict]) -> Rule:
    """Adds the best condition until no good row is covered."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        bad, good = _covered((), rows)
        condition = _best_condition(rows, bad, good) if bad and good else None
        if condition is None:
            break
        rule += (condition,)
        rows = [r for r in rows if condition.holds(r)]
    return rule


def _worth(rule: Rule, rows: list[dict]) -> float:
    bad, good = _covered(rule, rows)
    return (bad - good) / (bad + good) if bad + good else -1.0


def learn_rules(rows: list[dict]) -> list[Rule]:
    """Rules that reject, in order. `rows` hold the FEATURES and y (0 bad, 1 good); order does not matter.

    Two thirds of the rows grow rules and the rest prunes them. Without rows of both kinds there are none.
    """
    rows = sorted(rows, key=lambda r: (r["y"], *(r[f] for f in FEATURES)))
    left, rules = rows, []
    while any(r["y"] == 0 for r in left):
        growing, pruning = [r for i, r in enumerate(left) if i % 3], left[::3]
        rule = _grow(growing)
        while len(rule) > 1 and _worth(rule[:-1], pruning) >= _worth(rule, pruning):
            rule = rule[:-1]
        bad, good = _covered(rule, left)
        if not rule or bad < LEAST_COVERED or bad < LEAST_PRECISION * (bad + good):
            break
        rules.append(rule)
        left = [r for r in left if not all(c.holds(r) for c in rule)]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The list as one conditional expression: the number of the first rule that rejects a row, else null."""
    chain = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        chain = F.when(reduce(lambda a, b: a & b, [c.column() for c in rules[number - 1]]), F.lit(number)).otherwise(chain)
    return chain


def base_failed() -> Column:
    """The limits that hold before any rule: ten words, and at most a fifth of them in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules for what the basic limits pass, from at most `rows` labelled documents of each class.

    Only the statistics of those documents are fetched.
    """
    sample = text_statistics(labelled_sample(docs, labels, "quality", rows))
    features = [F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()]
    fetched = sample.select("y", *features, base_failed().alias("failed")).collect()
    # Not a filter in the plan: Spark would push it below the projections and repeat their work for each word.
    return learn_rules([r.asDict() for r in fetched if not r["failed"]])


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics and decision of every row; `rule` is the number of the learnt rule that rejects it."""
    counted = text_statistics(docs.select("doc_id", "text")).drop("text")
    judged = counted.withColumns({"base_failed": base_failed(), "rule": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document, judged by basic limits and the rules learnt from the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    return judge_documents(docs, train(docs, read_table(spark, source_dir, "labels")))
