"""Token ids by public vocabularies, each word tokenised once.

The vocabularies used here never join tokens across white space, so the ids of
a text are those of its words one after the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from struct import pack

import numpy as np

#: Words remembered by a process before it starts afresh.
REMEMBERED = 300_000


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for, and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """The array, at least doubled if it is shorter than ``size``."""
    return values if size <= len(values) else np.pad(values, (0, max(int(size), 2 * len(values)) - len(values)))


class WordTokens:
    """Word numbers, and the token ids of each numbered word.

    ``encode`` gives each word's ids as bytes, little-endian and 32-bit, which
    take a third of the memory of Python's numbers.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.known = 0
        self.ids, self.starts = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def number(self, words: list[str]) -> np.ndarray:
        """The words' numbers, which hold until the next call."""
        if len(self.numbers) > REMEMBERED:
            self._clear()
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            ids = self.encode(self.numbers.new)
            self.numbers.new = []
            begin, stops = self.starts[self.known], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) >> 2)
            self.ids = _with_room(self.ids, begin + stops[-1])
            self.starts = _with_room(self.starts, len(self.numbers) + 1)
            self.ids[begin : begin + stops[-1]] = np.frombuffer(b"".join(ids), "<u4")
            self.starts[self.known + 1 : len(self.numbers) + 1] = begin + stops
            self.known = len(self.numbers)
        return found

    def tokens(self, numbers: np.ndarray) -> np.ndarray:
        """The token ids of numbered words, in order."""
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.starts[numbers] - before, sizes) + np.arange(sizes.sum())]


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian 32-bit numbers."""
    return pack(f"<{len(ids)}I", *ids)


def _byte_signs() -> dict[str, int]:
    """The sign that byte-level vocabularies write for each byte: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


def word_end_encoder(vocabulary: str) -> Callable[[list[str]], list[bytes]]:
    """An encoder for the JSON text of a ``tokenizers`` vocabulary that splits by a pattern, then into bytes, and marks word ends.

    All words go through the merges in one call.  A zero byte after each part
    stands for the word end; it joins the byte before it ahead of all merges.
    """
    import regex
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks of all cores
    tokenizer = Tokenizer.from_str(vocabulary)
    settings = json.loads(vocabulary)
    special = [t["content"] for t in settings["added_tokens"]]
    parts = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
    signs, suffix = _byte_signs(), settings["model"]["end_of_word_suffix"]

    def spelt(token: str) -> bytes:
        plain = token.removesuffix(suffix)
        return bytes(map(signs.__getitem__, plain)) + b"\0" * (plain != token)

    tokens = sorted((n, spelt(t)) for t, n in settings["model"]["vocab"].items() if t not in special)
    tokens.sort(key=lambda t: not (len(t[1]) == 2 and t[1].endswith(b"\0")))
    ids = np.array([n for n, _ in tokens], "<u4")
    ranks = {t: rank for rank, (_, t) in enumerate(tokens)}
    merges = Encoding("word ends", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    blank = ranks[b" \0"]

    def encode(words: list[str]) -> list[bytes]:
        text = " ".join(words)
        plain = text.lower() if text.isascii() else tokenizer.normalizer.normalize_str(text)
        if plain.count(" ") != len(words) - 1 or "\0" in text or ("<" in text and any(s in text for s in special)):  # odd blanks, special tokens
            return [packed(e.ids) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        found = merges.encode_to_numpy("\0".join([*parts.findall(plain), " ", ""]), disallowed_special=())
        stops = np.flatnonzero(found == blank)
        all_ids, stops = ids[found].tobytes(), (4 * stops).tolist()
        return [all_ids[start:stop] for start, stop in zip([0, *(s + 4 for s in stops)], stops)]

    return encode


@lru_cache(maxsize=1)
def word_end_tokens(vocabulary: str) -> WordTokens:
    """The word table of this process, which its tasks share."""
    return WordTokens(word_end_encoder(vocabulary))
