"""Token ids of whole texts by two kinds of public vocabulary files, encoded by the libraries' merging code.

`RankTokens` reads a byte-level rank file. `WordTokens` reads a `tokenizers` file of the kind that ignores
case and white space and marks the ends of words. Merging its words through the `tokenizers` library takes
most of the time, so words of Latin letters are merged by `tiktoken` instead, with the same merges: a capital
letter, which lower-cased text never holds, stands for the end of a word.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from ludica.llm.byte_bpe import PATTERN, SPACE, codec
from ludica.llm.common import PIECE_CHARS

WORDS = re.compile(rf"[^{SPACE}]+")
GAP = re.compile(rf"[{SPACE}]")
LONG_GAP = re.compile(rf"[{SPACE}]{{10000}}")  # the split pattern cannot look ahead over much longer ones
PLAIN = "\u0130"  # letters below it have no second form and one lower case, wherever they stand
CACHED_CHARS = 2_000_000  # total length of the chunks that a worker remembers
WORD_END = "</w>"
END = "Z"
WORD_BYTES = 4  # every id is a little-endian unsigned 32-bit integer


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


def plain_pattern(pattern: str) -> re.Pattern:
    """A split pattern whose classes of letters, digits and white space are spelled out below `PLAIN`."""
    letters = "".join(c for c in map(chr, range(ord(PLAIN))) if c.isalpha())
    digits = "".join(c for c in map(chr, range(ord(PLAIN))) if c.isnumeric())
    return re.compile(pattern.replace(r"\p{L}", letters).replace(r"\p{N}", digits).replace(r"\s", r"\t-\r \x85\xa0"))


def whole_words(text: str) -> Iterator[str]:
    """Slices of a long text that end at white space, so that no word is cut."""
    start = 0
    while len(text) - start > PIECE_CHARS and (gap := GAP.search(text, start + PIECE_CHARS)):
        yield text[start : gap.end()]
        start = gap.end()
    yield text[start:]


class WordTokens:
    """Encoder of a vocabulary that ignores case and white space.

    The ids of a text are those of its chunks between white space in a row. Chunks that repeat are remembered;
    the new ones of a text are encoded together, with a space between them, whose id then tells them apart.
    """

    def __init__(self, vocabulary: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(vocabulary)
        self.library.encode_special_tokens = True  # their strings in a text are ordinary text
        rules = json.loads(vocabulary)
        self.split = plain_pattern(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
        letters, ranks = byte_letters(), {}
        for token, rank in rules["model"]["vocab"].items():
            closed = len(token) > len(WORD_END) and token.endswith(WORD_END)
            body = token.removesuffix(WORD_END) if closed else token
            ranks[bytes(map(letters.__getitem__, body)) + END.encode() * closed] = rank
        self.merge = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})
        self.space = ranks[b" " + END.encode()]
        self.seen: dict[str, bytes] = {}
        self.room = CACHED_CHARS

    def _learn(self, chunks: list[str]) -> None:
        plain = [chunk for chunk in chunks if max(chunk) < PLAIN]
        if plain:
            words = self.split.findall(" ".join(plain).lower())
            ids = np.array(self.merge.encode_ordinary(END.join(words) + END), dtype="<u4")
            ends = [*(np.flatnonzero(ids == self.space) * WORD_BYTES).tolist(), len(ids) * WORD_BYTES]
            data, start = ids.tobytes(), 0
            for chunk, end in zip(plain, ends, strict=True):
                self.seen[chunk] = data[start:end]
                start = end + WORD_BYTES
        for chunk in chunks if len(plain) < len(chunks) else ():
            if chunk not in self.seen:
                self.seen[chunk] = np.array(self.library.encode(chunk, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as bytes; a null text has none."""
        out = []
        for part in whole_words(text or ""):
            if self.room < 0:
                self.seen.clear()
                self.room = CACHED_CHARS
            chunks = WORDS.findall(part)
            ids = list(map(self.seen.get, chunks))
            if None in ids:
                new = list(dict.fromkeys(chunk for chunk, known in zip(chunks, ids) if known is None))
                self._learn(new)
                self.room -= sum(map(len, new))
                ids = [self.seen[chunk] if known is None else known for chunk, known in zip(chunks, ids)]
            out.extend(ids)
        return b"".join(out)


class RankTokens:
    """Counter of tokens under a byte-level rank file."""

    def __init__(self, vocabulary: bytes):
        import tiktoken

        self.vocabulary = vocabulary
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.merge = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def count(self, text: str | None) -> int:
        if LONG_GAP.search(text or ""):
            return len(codec(self.vocabulary).encode(text))
        return len(self.merge.encode_ordinary(text or ""))


@lru_cache(maxsize=2)
def word_tokens(vocabulary: bytes) -> WordTokens:
    """One encoder per worker and vocabulary."""
    return WordTokens(vocabulary)


@lru_cache(maxsize=2)
def rank_tokens(vocabulary: bytes) -> RankTokens:
    """One counter per worker and vocabulary."""
    return RankTokens(vocabulary)
