"""URL filter: allow and block rules by host and path, then a weighted vocabulary of suspicious terms.

Rules come first: a rule fits its host and all subdomains when the path starts with the rule's path, and
the longest fitting rule decides. Other addresses are searched for vocabulary terms with one Aho-Corasick
automaton. A term counts only between boundaries, characters that are neither letters nor digits, or where a
part of the host name consists of known words alone. One strict term anywhere rejects an address; soft terms reject it only when several different ones occur outside
its query, where short words such as `ref=x` are names and values of parameters. Every row is judged by itself:
repeated rows stay, and a table without pages gives no rows.
"""

from __future__ import annotations

import re
from functools import lru_cache
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.common import read_table

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

# Terms in English, German, French and Spanish. A plural in -s, -es or -n is found, too.
STRICT = (
    "casino porn porno xxx viagra cialis escort malware phishing spam warez jackpot hookup camgirl "
    "glücksspiel spielbank pornofilm casinospiel ruleta tragaperras tragamonedas pornografía pornographie"
)
SOFT = (
    "adult sex bet betting gambling poker slot lottery win winner bonus free cheap pill pharmacy loan credit "
    "ad track tracker tracking click popup farm seo download crack cracked torrent replica nude dating x prize "
    "wette wetten gratis kostenlos billig kredit gewinn lotterie nackt pari gratuit loterie crédit rencontre gagner nue "
    "apuesta lotería premio préstamo barato desnuda citas ganar"
)
# Words that host names join with terms, as in onlinecasino; they count for nothing themselves.
FILLERS = (
    "online best my the top live play real vip new club world king royal super mega web site shop store zone hub pro "
    "app game games spiel spiele beste jeu jeux en ligne meilleur juego juegos mejor en linea de la el le les der die das"
)
LEAST_SOFT = 2  # different soft terms that reject an address
QUERY = re.compile(r"^([^?#]*)\?[^#]*")
HOST = re.compile(r"^[^?#]*?://([^/?#]*)|^([^/?#\s]*)")
PLURAL = "", "s", "es", "n"


@lru_cache(maxsize=4)
def automaton(strict: str, soft: str):
    """Finds every term and filler: the word as written, and whether it is strict (None: a filler)."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for words, kind in ((FILLERS, None), (soft, False), (strict, True)):
        for word in words.lower().split():
            for ending in PLURAL if kind is not None else ("",):
                if not ending or not found.exists(word + ending):
                    found.add_word(word + ending, (word + ending, word, kind))
    found.make_automaton()
    return found


def joined_terms(label: str, matches: list[tuple[int, int, str, bool | None]]) -> set[tuple[str, bool]]:
    """Terms of a host label that consists of known words and digits without gaps, such as best-casino24 or freebets."""
    n = len(label)
    steps = [(start, end) for start, end, _, _ in matches] + [(i, i + 1) for i, c in enumerate(label) if c.isdigit()]
    ahead, behind = {0}, {n}
    for start, end in sorted(steps, key=lambda s: s[1]):
        if start in ahead:
            ahead.add(end)
    for start, end in sorted(steps, reverse=True):
        if end in behind:
            behind.add(start)
    return {(term, kind) for start, end, term, kind in matches if kind is not None and start in ahead and end in behind}


def vocabulary_hits(address: str, strict: str = STRICT, soft: str = SOFT) -> tuple[int, int]:
    """How many different strict terms occur between boundaries in an address, and soft terms outside its query.

    In a host name a term may also be joined with other known words.
    """

    def matches(part: str):
        for end, (word, term, kind) in automaton(strict, soft).iter(part):
            yield end + 1 - len(word), end + 1, term, kind

    def terms(part: str) -> set[tuple[str, bool]]:
        part = unquote(part).lower()  # an escaped space is a boundary, too
        return {
            (term, kind)
            for start, end, term, kind in matches(part)
            if kind is not None and not (start and part[start - 1].isalnum()) and not part[end : end + 1].isalnum()
        }

    hits, bare = terms(address), QUERY.sub(r"\1?", address)
    outside = hits if bare == address else terms(bare)
    host = HOST.match(address)
    joined = set().union(*(joined_terms(label, list(matches(label))) for label in re.split(r"[^\w]+", (host[1] or host[2] or "").lower())))
    return sum(is_strict for _, is_strict in hits | joined), sum(not is_strict for _, is_strict in outside | joined)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^[^?#]*", 0), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    best = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        best = F.when(fits, F.lit(rule)).otherwise(best)
    return best


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, strict: str = STRICT, soft: str = SOFT) -> DataFrame:
    """(page_id, host, path, rule, verdict, n_strict, n_soft) for every row; a null address is allowed."""

    @F.pandas_udf("n_strict int, n_soft int")
    def hits(address: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([vocabulary_hits(a, strict, soft) for a in address], columns=["n_strict", "n_soft"])

    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", "url").select("page_id", "url", host.alias("host"), path.alias("path"))
    address = F.coalesce("url", F.lit(""))
    found = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("hits", hits(address))
    ruled = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    rejected = (F.col("hits.n_strict") > 0) | (F.col("hits.n_soft") >= LEAST_SOFT)
    verdict = F.coalesce(ruled, F.when(rejected, "block").otherwise("allow"))
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "hits.n_strict", "hits.n_soft")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's address, judged."""
    return judge_urls(read_table(spark, source_dir, "pages"))
