"""Token ids of whole texts through a `tokenizers` file, one encoding per distinct word."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np


#: A full stop or comma that closes a word of letters or digits is a token of its own.
_CLOSING = re.compile(r"([.,])(?=[ \n])(?<=[^\W_][.,])")


#: What Unicode calls white space, and runs of letters and digits, or of anything else, with the white space before them.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED = re.compile(f"[{_WHITE}]*[^\\W_]+|[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: How byte-level vocabularies write a space.
SPACE_MARK = "\u0120"


class _Slots(dict):
    """Word to slot number; a new word gets the next slot and waits in `fresh` for its ids."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self)
        self.fresh.append(word)
        return slot


class WordEncoder:
    """Encode texts with a tokenizer whose tokens never span white space.

    Words repeat far more often than texts, so each distinct word is encoded once and looked up
    afterwards. Texts are split at spaces and line feeds only; the tokenizer itself handles any
    other white space inside a piece. Words of letters alone are encoded many at a time and told
    apart by the tokenizer's end-of-word mark, which halves the time per word. The table starts anew after `max_chars` characters of
    distinct words, which bounds a worker's memory and never changes a result.
    """

    def __init__(self, path: str, max_chars: int = 4_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_chars = max_chars
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        if mark:
            self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(mark)]] = True
        self._reset()

    def _reset(self) -> None:
        self.slots, self.chars, self.used = _Slots(), 0, 0
        self.ids = np.zeros(1 << 16, np.uint32)
        self.first, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def _split(self, text: str) -> list[str]:
        return _CLOSING.sub(r" \1", text).replace("\n", " ").split(" ")

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in a row, and the ids per word."""
        encode = self.tokenizer.encode_batch_fast
        plain = [w.lower().isalpha() for w in words] if self.closes.any() else [False] * len(words)
        letters = [w for w, p in zip(words, plain, strict=True) if p]
        joined = [" ".join(letters[i : i + 100]) for i in range(0, len(letters), 100)]
        flat = _flat([e.ids for e in encode(joined, add_special_tokens=False)])
        ends = np.flatnonzero(self.closes[flat]) + 1
        other = [e.ids for e in encode([w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False)]
        order = np.argsort(~np.array(plain, bool), kind="stable")  # letters first, as the ids lie
        count = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, other), np.int64, len(other))])
        start, back = np.cumsum(count) - count, np.argsort(order)
        return _take(np.concatenate([flat, _flat(other)]), start[back], count[back]), count[back]

    def _learn(self) -> None:
        fresh = self.slots.fresh
        for at in range(0, len(fresh), 20_000):
            words = fresh[at : at + 20_000]
            flat, counts = self._encode_words(words)
            base = len(self.slots) - len(fresh) + at
            self.ids = _grown(self.ids, self.used + len(flat))
            self.first, self.count = (_grown(x, base + len(words)) for x in (self.first, self.count))
            self.ids[self.used : self.used + len(flat)] = flat
            self.first[base : base + len(words)] = self.used + np.cumsum(counts) - counts
            self.count[base : base + len(words)] = counts
            self.used += len(flat)
            self.chars += sum(map(len, words))
        fresh.clear()

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text closed by `end_id`, and the ids per text."""
        if self.chars > self.max_chars:
            self._reset()
        look, parts, sizes = self.slots.__getitem__, [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = self._split(text)
            parts.append(np.fromiter(map(look, words), np.int32, len(words)))
            sizes[i] = len(words)
        self._learn()
        if not parts:
            return np.zeros(0, np.uint32), sizes
        slots = np.concatenate(parts)
        count = self.count[slots]
        upto = np.cumsum(count)
        ends = np.cumsum(sizes) - 1
        lengths = np.diff(upto[ends], prepend=0) + 1
        ids = _take(self.ids, self.first[slots], count)
        return np.insert(ids, upto[ends], np.uint32(end_id)), lengths


class ByteEncoder(WordEncoder):
    """Encode texts with a byte-level tokenizer, which keeps white space and puts it before words.

    Such a tokenizer never joins a word with white space or signs after it. So texts are split where
    white space begins and where letters end, and each distinct part is encoded once.
    Words after a single space are encoded many at a time and told apart by the mark of that space.
    """

    def __init__(self, path: str, max_chars: int = 4_000_000) -> None:
        super().__init__(path, max_chars)
        opens = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(SPACE_MARK)]] = True
        self.opens = opens

    def _split(self, text: str) -> list[str]:
        return _SPACED.findall(text) or [""]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        plain = np.array([w[:1] == " " and w[1:].isalpha() for w in words], bool)
        letters = [w for w, p in zip(words, plain, strict=True) if p]
        joined = ["".join(letters[i : i + 100]) for i in range(0, len(letters), 100)]
        flat = _flat([e.ids for e in encode(joined, add_special_tokens=False)])
        begun = np.flatnonzero(self.opens[flat])
        other = [e.ids for e in encode([w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False)]
        order = np.argsort(~plain, kind="stable")  # letters first, as the ids lie
        count = np.concatenate([np.diff(begun, append=len(flat)), np.fromiter(map(len, other), np.int64, len(other))])
        start, back = np.cumsum(count) - count, np.argsort(order)
        return _take(np.concatenate([flat, _flat(other)]), start[back], count[back]), count[back]


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter((i for ids in lists for i in ids), np.uint32, sum(map(len, lists)))


def _take(values: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs of `count` values from each `start`, one after the other."""
    upto = np.cumsum(count)
    return values[np.repeat(start - upto + count, count) + np.arange(upto[-1] if len(upto) else 0)]


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The byte-level encoder of this Python worker, kept between its tasks."""
    return ByteEncoder(path)
