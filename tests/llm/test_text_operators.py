"""Training-data operators against brute force, round trips and held-out accuracy, on small rows built here.

All texts are made up for the tests.
"""

import itertools
import os
import random
import re
import time
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
import tiktoken
from tokenizers import Tokenizer
from pyspark.sql import functions as F

import corpus_pipeline
from ludica.llm import (
    byte_bpe,
    decision_list,
    html_tree,
    length_histogram,
    library_tokens,
    parity_join,
    passage_attention,
    sequence_packing,
    toxicity_grammar,
    url_vocabulary,
)
from ludica.llm.common import Stages, pieces
from ludica.llm.page_regions import example_pages
from ludica.session import BATCH_BYTES_CONF

WORDS = "the of and river stone light green walks under over quiet morning paper table seven north idea".split()
INSULTS = ["idiot", "moron", "scum", "loser"]
DOCS = "doc_id long, text string, score double, component_id long"  # the last two clash with result columns


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) * (rng.random() < 0.5) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose, junk, insults, copies and odd rows, with labels for all but the odd ones."""
    rng, rows, labels = random.Random(4), [], []
    for i in range(300):
        text = prose(rng, rng.randint(20, 120))
        good, toxic = i % 5 > 0, i % 7 == 0
        if toxic:
            text = text.replace(" ", f" {rng.choice(INSULTS)} ", 3)
        if not good:
            text = text.replace(" ", " ### ")
        rows.append((i, text, 0.5, 1))
        labels.append((i, int(good), int(toxic)))
    rows += [(300 + i, rows[1][1] + " end" * (i % 2), None, None) for i in range(20)]
    odd = [(400, None), (401, ""), (402, " \n\t "), (403, "word"), (None, prose(rng, 30)), (404, "x" * 50_000), (1, rows[1][1])]
    rows += [(i, t, None, None) for i, t in odd]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def _set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_match_brute_force(spark, width, percent):
    rng, texts = random.Random(width), []
    for _ in range(60):
        words = prose(rng, rng.randint(1, 80)).split()
        for _ in range(rng.randint(1, 4)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "Changed"
    texts += ["", None, " ", "A b", "a B"]
    got = {r.doc_id: r for r in parity_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width, percent).collect()}
    sets, group = [_set(t, width) for t in texts], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == group


def test_byte_bpe_equals_tiktoken_and_round_trips():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        bpe = byte_bpe.ByteBPE(file.read())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng, letters = random.Random(1), list("aabe  \n\t's'llé!!.|#12\x1c\x85ß漢😀  ")
    for text in ["", "a" * 30_000, "!?" * 9_000, *("".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(3000))]:
        assert list(bpe.encode(text)) == other.encode_ordinary(text)
        assert bpe.decode(bpe.encode(text)) == text.encode()
    assert not bpe.encode(None)


def test_word_tokens_equal_the_library(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        vocabulary = file.read()
    library, tokens = Tokenizer.from_buffer(vocabulary), library_tokens.WordTokens(vocabulary)
    library.encode_special_tokens = True
    rng, letters = random.Random(1), list("aabeZz  \n\t's'llÉ!!.|#12\x1c\x1f\x85\xa0ßµªº²¼漢İΣς\u0301😀  ")
    known = [token.replace("</w>", "") for token in library.get_vocab()]
    texts = ["", " ", "a" * 30_000, "<|endoftext|> Z", " ".join(known), *("".join(rng.choices(known, k=3)) for _ in range(3000))]
    monkeypatch.setattr(library_tokens, "PIECE_CHARS", 30)
    for text in [*texts, *("".join(rng.choices(letters, k=rng.randint(1, 90))) for _ in range(3000))]:
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:99]
    assert not tokens.encode(None)


def test_token_counts_equal_the_encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        tokens = library_tokens.RankTokens(file.read())
    for text, n in {"": 0, None: 0, "a b": 2, "a" + " " * 1_000_000 + "b": None}.items():
        assert tokens.count(text) == (len(byte_bpe.codec(tokens.vocabulary).encode(text)) if n is None else n)


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 7, 1500, 2049, 2049]
    rows = length_histogram.length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.n_longer == sum(n > r.length for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
        assert r.share_within == pytest.approx(sum(n <= r.length for n in lengths) / len(lengths))


def test_packing_is_gapless_and_whole(spark, corpus):
    vocabulary = byte_bpe.load_vocabulary(spark, "word_bpe_49k.json")
    rows = sequence_packing.pack_documents(corpus[0], vocabulary, capacity=64).toPandas()
    assert len(rows[rows.piece == 0]) == corpus[0].count()
    for _, bin_ in rows.sort_values("offset").groupby("sequence_id"):
        assert list(bin_.offset) == [0, *bin_.length.cumsum()[:-1]] and bin_.length.sum() <= 64
    assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / 64 + 1
    empty = rows[rows.doc_id == 400].iloc[0]
    assert empty.length == 1 and empty.ids_crc32 == crc32((1).to_bytes(4, "little"))
    assert sequence_packing.pack_documents(corpus[0].limit(0), vocabulary).isEmpty()


def test_text_statistics_match_brute_force(corpus):
    docs = corpus[0].where("doc_id is not null").union(corpus[0].limit(1).selectExpr("999L", "'a b c d e\nx a b c d e\n\n a\n a'", "score", "component_id"))
    for r in decision_list.text_statistics(docs).collect():
        words, covered = re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), set()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 5)) if windows.count(w) > 1 else set()
        lines = [x for x in (r.text or "").split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_learnt_rules_keep_good_and_reject_bad(corpus):
    rules = decision_list.train(*corpus)
    judged = decision_list.judge_documents(corpus[0], rules).join(corpus[1], "doc_id").where("not base_failed")
    assert rules and judged.where("kept != (quality = 1)").count() <= 3


@pytest.mark.parametrize("module, label", [(passage_attention, "quality"), (toxicity_grammar, "toxic")])
def test_scores_hold_on_unseen_documents(corpus, module, label):
    docs, labels = corpus
    model = module.train(docs, labels.where("doc_id % 3 > 0"))
    seen = docs.select("doc_id", module.scorer(model)("text").alias("p")).cache()
    assert seen.where("p is null or p < 0 or p > 1").isEmpty() and seen.count() == docs.count()
    unseen = seen.join(labels.where("doc_id % 3 = 0"), "doc_id")
    assert unseen.where((F.col("p") >= 0.3) != (F.col(label) == 1)).count() <= 0.05 * unseen.count()
    assert module.train(docs, labels.limit(0)).score([None, "", "a"]).shape == (3,)


def test_url_rules_and_vocabulary(spark):
    cases = {
        "http://a.ORG/x": ("org/", "allow"), "https://m.example.org/es/4?q": ("example.org/es/", "block"), "http://x.com/de/": ("com/de/", "block"),
        "http://casino-win.net/a": (None, "block"), "http://casinova.net/a": (None, "allow"), "http://free.net/": (None, "allow"),
        "http://free-bets.net/": (None, "block"), "a.org/x": (None, "allow"), None: (None, "allow"), "http://b.org": (None, "allow"),
        "http://a.example.net/go?to=casino": (None, "block"), "http://a.net/?q=my%20casino": (None, "block"), "http://a.net/b#casino": (None, "block"),
        "http://casinos.net/": (None, "block"), "http://onlinecasino24.net/": (None, "block"), "http://apuestas-gratis.es/": (None, "block"),
        "http://freebets.net/": (None, "block"), "http://essex.net/sextant": (None, "allow"), "http://thewinery.net/": (None, "allow"),
        "casino-win.net/a": (None, "block"), "http://a.net/b?ref=x&ad=free": (None, "allow"), "http://a.net/b?c#free-bets": (None, "block"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: r for r in url_vocabulary.judge_urls(pages).collect()}
    assert {url: (got[i].rule, got[i].verdict) for i, url in enumerate(cases)} == cases
    for i, url in enumerate(cases):  # host and path by plain string operations
        rest = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = rest.partition("/")
        assert (got[i].host, got[i].path) == (host.lower(), slash + path)
    assert url_vocabulary.judge_urls(pages.limit(0)).isEmpty()


def test_main_text_on_unseen_pages():
    model, wrong, blocks = html_tree.train(example_pages()), 0, 0
    for html in example_pages(40, seed=9):
        page = html_tree.parse(html)
        for text, label, odds in zip(page.texts, page.labels, model.messages(page)[0]):
            blocks += text is not None
            wrong += text is not None and (odds >= 0) != label
    assert wrong <= 0.04 * blocks
    page = "<nav><a href=x>Home</a></nav><article><h1>A &amp; b</h1><p>One\n two<br>three<p>Ok.</article><footer>c</footer>"
    assert model.main_text(page) == "A & b\n\nOne two three\n\nOk." and model.main_text(None) == ""


def test_odd_markup_takes_no_longer_than_plain_text():
    started = time.monotonic()
    assert len(html_tree.parse("<p>x</p>" + "a<b " * 250_000).texts) == 4
    assert len(html_tree.parse("<div>" * 200_000 + "x").texts) == 200_002
    assert len(html_tree.parse("<ul>" + "<li><b>x" * 100_000).texts) == 200_002
    assert time.monotonic() - started < 20
    texts = lambda html: [t for t in html_tree.parse(html).texts if t]
    assert texts("<p>a</p> b <!-- c > d") == ["a", "b"] and texts("<p>a</p> b <!-- c") == ["a", "b"]
    assert texts("<p>a</p><script>if (1 > 0) x") == ["a"] and texts("<p>a</p> 1 < 2") == ["a", "1 < 2"]


def test_marginals_match_enumeration():
    page = html_tree.parse("<nav class=menu><a href=x>Home</a></nav><article>One, two.<p>Three</p></article>")
    model = html_tree.train(example_pages(12), steps=10)
    own = [sum(model.weights.get(f, 0.0) for f in features) for features in page.features]
    mass = np.zeros((len(own), 2))
    for states in itertools.product((0, 1), repeat=len(own)):
        energy = sum(o * s for o, s in zip(own, states)) + sum(model.pairs[states[p]][s] for p, s in zip(page.parents[1:], states[1:]))
        for i, s in enumerate(states):
            mass[i, s] += np.exp(energy)
    assert model.messages(page)[0] == pytest.approx(list(np.log(mass[:, 1] / mass[:, 0])))


def test_grammar_without_labels_keeps_clean_texts(corpus):
    docs, labels = corpus
    grammar = toxicity_grammar.train(docs, labels.limit(0))
    rng = random.Random(6)
    assert max(grammar.score([None, "", *(prose(rng, 60) for _ in range(20))])) < 0.3
    insult, negated = grammar.score(["you are an idiot", "you are not an idiot"])
    assert insult >= 0.3 > negated


def test_grammar_words_keep_their_class_and_clauses_stay_whole(monkeypatch):
    lexicon = toxicity_grammar.Lexicon({"not$": 3.0, "your$": 3.0, "zorg": 2.0})
    assert [lexicon.look(w)[0] for w in ("not", "your", "zorgs")] == [toxicity_grammar.NEGATION, toxicity_grammar.TARGET, toxicity_grammar.INSULT]
    text = "quiet morning, " * 20 + "this is not an idiot. " + "river stone; " * 20
    whole = toxicity_grammar.clause_scores(text, lexicon)
    monkeypatch.setattr(toxicity_grammar, "pieces", lambda text, marks: pieces(text, 40, marks))
    assert (toxicity_grammar.clause_scores(text, lexicon) == whole).all()


def test_passages_of_long_texts_do_not_restart(monkeypatch):
    text = prose(random.Random(7), 3000)
    whole, _ = passage_attention.passage_features([text, None])
    monkeypatch.setattr(passage_attention, "BATCH_CHARS", 1000)
    sliced, owner = passage_attention.passage_features([text, None])
    assert np.allclose(whole, sliced) and list(np.bincount(owner)) == [47, 1]


def test_texts_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(8)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (2, b), (2, a + " end"), (3, c), (3, b), (3, c), (4, ""), (4, None), (5, " "), (None, a), (None, a)]
    rows += [(6, prose(rng, 40)), (6, prose(rng, 40))]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    words = [(r.doc_id, r.text) for r in kept if (r.text or "").strip()]
    assert sorted(words, key=str) == sorted([(1, a), (2, b), (3, c), (None, a), (None, a), *rows[-2:]], key=str)
    assert sorted(r.doc_id for r in kept if not (r.text or "").strip()) == [4, 5]


def test_pipeline_keeps_clean_documents_once(spark, corpus, scratch):
    docs, labels = corpus
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()}
    clean = {r.doc_id for r in labels.where("quality = 1 and toxic = 0").collect()}
    assert len(clean - packed) <= 5 and len(packed & set(range(300, 320))) == 0
    assert len(packed & {r.doc_id for r in labels.where("quality = 0 or toxic = 1").collect()}) <= 5


def test_long_texts_reach_workers_in_small_batches(spark):
    texts = spark.range(0, 400, 1, 1).selectExpr("repeat('word ', 10000) as text")
    seen = lambda batches: (pd.DataFrame({"rows": [len(b)], "chars": [b["text"].str.len().sum()]}) for b in batches)
    spark.conf.unset(BATCH_BYTES_CONF)
    batches = Stages(spark).keep("batches", texts.mapInPandas(seen, "rows long, chars long")).collect()
    assert sum(b["rows"] for b in batches) == 400 and max(b["chars"] for b in batches) < 5_000_000
    spark.conf.set(BATCH_BYTES_CONF, "16m")  # a size that the session sets itself stays
    Stages(spark)
    assert spark.conf.get(BATCH_BYTES_CONF) == "16m"
    spark.conf.unset(BATCH_BYTES_CONF)
