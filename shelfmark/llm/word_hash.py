"""Hashes of the words of whole texts, computed with numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfmark.llm.line_dedup import BASE, CHUNK_BYTES, INVERSE, WHITE, powers, stir


@dataclass
class Words:
    """The words of some neighbouring texts of a batch, in order."""

    texts: range          # places of these texts in the batch
    keys: np.ndarray      # hash of each lower-cased (A-Z) word
    text: np.ndarray      # place of its text in the batch
    joined: np.ndarray    # whether it follows the word before it in the same piece of text
    bounds: np.ndarray    # where each word begins and ends in ``letters``
    letters: np.ndarray

    def spell(self, chosen: np.ndarray) -> pa.Array:
        """The words at these places. Words and the gaps after them take turns
        in one array over the same bytes."""
        offsets = pa.py_buffer(np.append(self.bounds.reshape(-1), len(self.letters)).astype(np.int32))
        both = pa.Array.from_buffers(pa.binary(), self.bounds.size, [None, offsets, pa.py_buffer(self.letters)])
        return both.take(pa.array(2 * chosen))


def each_word(texts: pa.Array, gaps: np.ndarray = WHITE, stops: np.ndarray | None = None) -> Iterator[Words]:
    """Split binary ``texts`` at the bytes marked in ``gaps``; those marked in
    ``stops``, a part of them, also end a piece. A null text has no words."""
    texts = texts.fill_null(b"")
    up, down = powers(BASE, CHUNK_BYTES), powers(INVERSE, CHUNK_BYTES)
    offsets = np.frombuffer(texts.buffers()[1] or bytes(4), dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data, i = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8), 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, "right")) - 1)
        x, begins = data[offsets[i]:offsets[j]], offsets[i:j] - offsets[i]
        x = x + np.uint8(32) * ((x >= 65) & (x <= 90))
        if len(x) >= len(up):
            up, down = powers(BASE, len(x)), powers(INVERSE, len(x))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((x + np.uint64(1)) * up[:len(x)])])
        ink, cut = np.concatenate([[False], ~gaps[x], [False]]), np.zeros(len(x) + 1, dtype=bool)
        cut[begins] = True      # a text begins
        a = np.flatnonzero(ink[1:] & (~ink[:-1] | cut))
        z = np.flatnonzero(ink[:-1] & (~ink[1:] | cut))
        text = np.searchsorted(begins, a, "right") - 1
        piece = text if stops is None else text + np.cumsum(stops[x])[a]
        joined = np.zeros(len(a), dtype=bool)
        joined[1:] = piece[1:] == piece[:-1]
        yield Words(range(i, j), stir((sums[z] - sums[a]) * down[a]), i + text, joined, np.stack([a, z], axis=1), x)
        i = j


def chain(*keys: np.ndarray) -> np.ndarray:
    """One hash of several, which depends on their order."""
    h = stir(keys[0] + np.uint64(BASE))
    for k in keys[1:]:
        h = stir(h * np.uint64(BASE) + k)
    return h
