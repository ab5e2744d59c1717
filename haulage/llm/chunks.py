"""Token ids of whole texts through a cache of space-separated chunks.

A tokenizer that splits texts before merging never joins characters across a
non-space followed by a space. Texts can therefore be cut there, each distinct
chunk is encoded once per task, and a text's ids are gathered from the chunks'.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space before more white space or the end belongs to a longer run of white
# space, which must not be cut; texts that have one are encoded in one piece.
WHITE_RUN = re.compile(r" (?:\s|\Z)")


class Numbered(dict):
    """Numbers keys in the order of their first use."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start : start + length]`` of every pair, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class IdCache:
    """Ids of strings that come again; ``encode`` takes new ones and returns (all ids, number of ids of each)."""

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]],
                 most_keys: int = 600_000, most_chars: int = 30_000_000):
        self.encode, self.most_keys, self.most_chars = encode, most_keys, most_chars
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbered()
        self.chars = 0
        self.ids = np.zeros(0, np.int32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def trim(self) -> None:
        """Start anew when full; numbers given before no longer hold then."""
        if len(self.numbers) > self.most_keys or self.chars > self.most_chars:
            self.clear()

    def rows(self, rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows in order, number of ids of each) for rows of string numbers."""
        sizes = np.array([len(row) for row in rows], np.int64)
        return self.flat(np.fromiter(chain.from_iterable(rows), np.int64, int(sizes.sum())), sizes)

    def flat(self, numbers: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for the numbers of all rows in one array and the size of each row."""
        new = list(self.numbers)[len(self.lengths):]
        if new:
            ids, lengths = self.encode(new)
            self.chars += sum(map(len, new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
        lengths = self.lengths[numbers]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return gathered(self.ids, self.starts[numbers], lengths), np.diff(total[np.cumsum(sizes)], prepend=0)


class ChunkEncoder:
    """Encodes texts chunk by chunk; ``encode`` takes new chunks as an ``IdCache`` wants it."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        # A word stands for itself after a space; a tuple holds a text's start or a whole text.
        self.cache = IdCache(lambda keys: encode([k[0] if type(k) is tuple else " " + k for k in keys]))

    def groups(self, texts: list[str | None], chars: int = 4_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, ids per text) for runs of consecutive texts of about ``chars`` characters."""
        at = 0
        while at < len(texts):
            self.cache.trim()
            size, run = 0, []
            while at < len(texts) and size < chars:
                run.append(texts[at] or "")
                size += len(run[-1]) + 1
                at += 1
            yield self.run(run)

    def run(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        heads = [text if WHITE_RUN.search(text) else text.split(" ", 1)[0] for text in texts]
        # Arrow splits the rest and finds its distinct words, so that each is looked up once.
        # Before the first space of every rest stands an empty word, the place of the text's start.
        words = pc.split_pattern(pa.array([t[len(h):] for t, h in zip(texts, heads)], pa.large_string()), " ")
        distinct = words.flatten().dictionary_encode()
        number = self.cache.numbers.__getitem__
        numbers = np.array([0, *map(number, distinct.dictionary.to_numpy(zero_copy_only=False)[1:])])[distinct.indices.to_numpy()]
        starts = words.offsets.to_numpy()
        numbers[starts[:-1]] = [number((head,)) for head in heads]
        return self.cache.flat(numbers, np.diff(starts))
