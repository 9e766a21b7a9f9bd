"""Byte-level BPE over batches of texts: pre-tokens, and merges applied to ragged numpy arrays."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import chain
from typing import Any

import numpy as np

_WHITE = "\t-\r \x85\xa0  -     　"
_NONE = np.iinfo(np.int32).max


def _category_ranges(major: str, last: int) -> str:
    """Regex ranges of all characters up to `last` whose general category starts with `major`."""
    ranges, start = [], None
    for code in range(last + 2):
        inside = code <= last and unicodedata.category(chr(code))[0] == major
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(ranges)


@lru_cache(maxsize=2)
def pre_token_pattern(last: int = sys.maxunicode) -> re.Pattern[str]:
    """Contractions, words, numbers, other signs and white space; all but the first take one leading space.

    The pattern holds for texts without characters beyond `last`. It is much faster without the many ranges there.
    """
    letters, digits = _category_ranges("L", last), _category_ranges("N", last)
    return re.compile(
        f" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{digits}]+| ?[^{_WHITE}{letters}{digits}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
    )


def _byte_letters() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Merge table of a byte-level BPE vocabulary file, applied to many pre-tokens at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in _byte_letters().items():
            self.byte_ids[byte] = vocab[letter]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or "(?!)")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int32)

    def pieces(self, text: str) -> list[str]:
        """Pre-tokens of a text; special strings stay whole."""
        rare = len(text.encode("utf-16-le")) > 2 * len(text)
        find = pre_token_pattern(sys.maxunicode if rare else 0xFFFF).findall
        if not self._special.search(text):
            return find(text)
        found, at = [], 0
        for match in self._special.finditer(text):
            found += [*find(text[at : match.start()]), match[0]]
            at = match.end()
        return found + find(text[at:])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NONE)

    def encode(self, words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty pre-tokens, end to end, and how many each has.

        In each step every sequence merges all places of its lowest-rank pair; sequences without one are finished.
        """
        words = list(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        counts, done = np.zeros(len(words), np.int64), []
        last = np.append(owner[1:] != owner[:-1], True)[: len(ids)]
        rank = np.full(len(ids), _NONE, np.int32)
        inner = np.flatnonzero(~last)
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        while len(ids):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            sizes = np.diff(np.append(starts, len(ids)))
            lowest = np.minimum.reduceat(rank, starts)
            open_ = lowest != _NONE
            if not open_.all():
                closed = np.repeat(~open_, sizes)
                counts[owner[starts[~open_]]] = sizes[~open_]
                done.append((owner[closed], ids[closed]))
                ids, owner, last, rank = (x[~closed] for x in (ids, owner, last, rank))
                lowest, sizes = lowest[open_], sizes[open_]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run such as "aaa" places overlap: every second one merges, from the left.
            new_run = np.append(True, np.diff(at) != 1)
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            last[at] = last[at + 1]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            ids, owner, last, rank = (x[keep] for x in (ids, owner, last, rank))
            rank[at] = _NONE
            touched = np.concatenate([at, at[at > 0] - 1])
            touched = touched[~last[touched]]
            rank[touched] = self._rank(ids[touched], ids[touched + 1])
        if not done:
            return np.zeros(0, np.int32), counts
        order = np.argsort(np.concatenate([d[0] for d in done]), kind="stable")
        return np.concatenate([d[1] for d in done])[order], counts


#: Pre-tokens that one Python worker remembers before it starts anew.
REMEMBERED = 1_000_000


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The merge table of a vocabulary file, read once per Python worker."""
    return ByteBpe(path)


class PieceMemory:
    """A value for each pre-token, computed once for all pre-tokens that are new in a batch.

    `make(ids, ends)` gives the values of several pre-tokens, whose ids stand end to end.
    """

    def __init__(self, bpe: ByteBpe, make: Callable[[np.ndarray, np.ndarray], list[Any]]):
        self.bpe, self.make = bpe, make
        self.known: dict[str, Any] = {}

    def __call__(self, texts: Sequence[str]) -> list[list[Any]]:
        found = [self.bpe.pieces(text) for text in texts]
        if len(self.known) > REMEMBERED or not self.known:
            special = np.array(list(self.bpe.specials.values()), np.int32)
            self.known = dict(zip(self.bpe.specials, self.make(special, np.arange(1, len(special) + 1)), strict=True))
        fresh = list(set(chain.from_iterable(found)).difference(self.known))
        if fresh:
            ids, counts = self.bpe.encode([word.encode() for word in fresh])
            self.known.update(zip(fresh, self.make(ids, np.cumsum(counts)), strict=True))
        get = self.known.__getitem__
        return [list(map(get, pieces)) for pieces in found]


def token_numbers(ids: np.ndarray, ends: np.ndarray) -> list[int]:
    """How many tokens each pre-token has."""
    return np.diff(ends, prepend=0).tolist()


def token_bytes(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Each pre-token's ids as little-endian 32-bit integers."""
    data, stops = ids.astype("<u4").tobytes(), (4 * ends).tolist()
    return [data[a:b] for a, b in zip([0, *stops], stops, strict=False)]
