"""Batches of texts as arrays of code points, with hashes of their substrings, words and shingles."""

import sys
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import mix64, offsets, chunk_slices

# Limits the temporary arrays of a chunk to a few megabytes. A longer text gets its own chunk.
CHARS_PER_CHUNK = 2**18
N_CODE_POINTS = sys.maxunicode + 1
_HASH_BASE = 0x9E3779B97F4A7C15
# Polynomial hashes collide on some long regular strings, so longer words get a cryptographic digest.
_LONG_WORD_LENGTH = 128


class Texts(NamedTuple):
    """Concatenated code points of newline-terminated texts, with each text's start offset and the final end offset."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str]) -> "Texts":
        codes = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), dtype=np.uint32
        )
        return cls(
            codes, offsets(np.fromiter(map(len, strings), np.int64, len(strings)) + 1)
        )

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds) - 1


def iter_text_chunks(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Yield the row slice and texts of each chunk of a string column. The column must not contain nulls."""
    for row_slice in chunk_slices(
        pc.binary_length(column).to_numpy() + 1, CHARS_PER_CHUNK
    ):
        yield row_slice, Texts.of(column[row_slice].to_numpy(zero_copy_only=False))


class SubstringHashes:
    """Polynomial hashes of arbitrary array ranges, each computed in constant time from prefix sums."""

    def __init__(self, symbols: np.ndarray):
        powers, self._inverse_powers = _hash_base_powers(
            max(CHARS_PER_CHUNK, 1 << (len(symbols) - 1).bit_length())
        )
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.multiply(symbols, powers[: len(symbols)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums.take(ends) - self._sums.take(starts))
            * self._inverse_powers.take(starts)
        )

    def unmixed(self, width: int, starts: np.ndarray | None = None) -> np.ndarray:
        """Cheaply hash all windows of ``width``, or those at ``starts``. Only the upper bits are well distributed."""
        if starts is None:
            hashes = self._sums[width:] - self._sums[:-width]
            hashes *= self._inverse_powers[: len(hashes)]
        else:
            hashes = (
                self._sums[width:].take(starts) - self._sums.take(starts)
            ) * self._inverse_powers.take(starts)
        hashes *= np.uint64(_HASH_BASE)
        return hashes.view(np.int64)


class TokenizedTexts:
    """A batch of texts tokenized into words, in text order.

    Args:
        alphabet: Lookup table from code point to normalized symbol, where 0 marks a word separator.

    Attributes:
        starts, ends: Code point offsets of each word.
        hashes: Hash of each word.
        bounds: Index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: Texts, alphabet: np.ndarray):
        symbols = alphabet.take(texts.codes, mode="wrap")
        word_boundaries = np.flatnonzero(np.diff(symbols != 0, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.substrings = SubstringHashes(symbols)
        self.hashes = self.substrings.of(self.starts, self.ends)
        for word_index in np.flatnonzero(self.ends - self.starts > _LONG_WORD_LENGTH):
            digest = blake2b(
                symbols[self.starts[word_index] : self.ends[word_index]], digest_size=8
            ).digest()
            self.hashes[word_index] = int.from_bytes(digest, signed=True)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
        words_remaining = np.repeat(self.bounds[1:], self.per_text) - np.arange(
            len(self.hashes)
        )
        sums = self.hashes.copy()
        for offset, factor in enumerate(mix64(np.arange(1, width)) | 1, start=1):
            term = self.hashes[offset:] * factor
            term[words_remaining[:-offset] <= offset] = 0
            sums[:-offset] += term
        return mix64(sums)


@cache
def ascii_alphabet() -> np.ndarray:
    """Return an alphabet that splits words on ASCII whitespace and lowercases only A to Z."""
    symbols = np.arange(1, N_CODE_POINTS + 1, dtype=np.uint32)
    symbols[ord("A") : ord("Z") + 1] = symbols[ord("a") : ord("z") + 1]
    symbols[list(b" \t\n\v\f\r")] = 0
    return symbols


@cache
def folded_alphabet() -> np.ndarray:
    """Return an alphabet in which words are case-folded runs of Unicode letters and digits."""
    characters = all_characters()
    symbols = np.where(np.strings.isalnum(characters), characters.view(np.uint32), 0)
    for code in np.flatnonzero(
        np.strings.isupper(characters) | np.strings.islower(characters)
    ).tolist():
        if symbols[code] and len(folded := chr(code).casefold()) == 1:
            symbols[code] = ord(folded)
    return symbols


def all_characters() -> np.ndarray:
    return np.arange(N_CODE_POINTS, dtype=np.uint32).view("U1")


@lru_cache(maxsize=2)
def _hash_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.full(count, base, dtype=np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
