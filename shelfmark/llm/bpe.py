"""Exact byte-pair encoding in linear time, and decoding by an offset table.

An Aho-Corasick automaton gives the longest token that starts at each place of
a word. The encoder takes the longest match, steps to shorter tokens where the
pair with the token before is not one that the merges would leave, and steps
back where no token fits. A token sequence whose neighbouring pairs are all
compatible is the one that merging by rank gives.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE = "byte_bpe_50k.json"
# How byte-level vocabularies of this kind cut a text into words.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
TWO_SPACES = re.compile(r"\s\s")
CACHED_WORDS = 300_000   # encoded words that a Python worker remembers


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the other bytes from U+0100 upwards."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Words(dict):
    """Encoded words (little-endian unsigned 32-bit ids); makes what it lacks."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


class Tokenizer:
    """A byte-level BPE vocabulary, read from the text of a tokenizer file.

    Travels as that text; a worker builds its tables once. Bytes are held as
    Latin-1 strings. Token strings that the file marks as added are matched in
    texts before anything else.
    """

    def __init__(self, source: str):
        self.source = source
        self.words = None

    def __getstate__(self) -> dict:
        return {"source": self.source, "words": None}

    def build(self) -> Tokenizer:
        if self.words is not None:
            return self
        spec, letters = json.loads(self.source), byte_letters()
        spell = lambda t: "".join(chr(letters[c]) for c in t)
        ids = {spell(t): i for t, i in spec["model"]["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(spell(a), spell(b)): i for i, (a, b) in enumerate(pairs)}
        # For each token the rank of the merge that makes it, and its two halves.
        self.made = {t: (-1, t, t) for t in ids} | {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = {t: np.array([i], dtype="<u4").tobytes() for t, i in added.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.pieces = regex.compile(PATTERN)
        self.automaton = ahocorasick.Automaton()
        for t in ids:
            self.automaton.add_word(t, (1 - len(t), t))
        self.automaton.make_automaton()
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), None) for t in ids}
        self.compatible: dict[tuple[str, str], bool] = {}
        # Decoding: all tokens' bytes in one array, and where each id's begin.
        size = max([*ids.values(), *added.values()]) + 1
        spelled = [b""] * size
        for t, i in ids.items():
            spelled[i] = t.encode("latin-1")
        for t, i in added.items():
            spelled[i] = t.encode()
        self.letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in spelled])])
        self.packed = {t: np.array([i], dtype="<u4").tobytes() for t, i in ids.items()}
        self.words = Words(lambda w: self.encode_word(w.encode().decode("latin-1")))
        pieces = lambda part: b"".join(map(self.words.__getitem__, self.pieces.findall(part)))
        self.parts, self.spaced = Words(pieces), Words(lambda part: pieces(" " + part))
        return self

    def merged(self, text: str) -> list[str]:
        """Merge by rank, the definition; used to see which tokens stand alone."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, before: str, token: str) -> bool:
        """Whether merging leaves the two tokens side by side."""
        key = (before, token)
        known = self.compatible.get(key)
        if known is None:
            if len(self.compatible) >= CACHED_WORDS:
                self.compatible.clear()
            known = self.compatible[key] = self.stay_apart(before, token) if before else self.merged(token) == [token]
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        """Go back in time over the merges that made the two tokens, latest
        first. They stay apart if at no time the parts that touch would have
        merged with each other before growing into the tokens. Of two merges
        with one rank, the one further left comes first."""
        until = len(self.ranks)
        while True:
            if self.ranks.get((left, right), until) < until:
                return False
            (at_left, _, left_end), (at_right, right_start, _) = self.made[left], self.made[right]
            if at_left == at_right == -1:
                return True
            if at_left > at_right:
                until, left = at_left, left_end
            else:
                until, right = at_right + 1, right_start

    def encode_word(self, word: str) -> bytes:
        longest = {}
        for end, (back, token) in self.automaton.iter(word):
            longest[end + back] = token   # later matches from the same start are longer
        out, at, blocked = [], 0, set()
        token = longest.get(0)
        while at < len(word):
            before = out[-1] if out else ""
            while token and (at + len(token) in blocked or not self.fits(before, token)):
                token = self.shorter[token]
            if token:
                out.append(token)
                at += len(token)
                token = longest.get(at)
            else:   # nothing fits here: take the last token back and try shorter ones
                blocked.add(at)
                token = out.pop()
                at -= len(token)
        return b"".join(map(self.packed.__getitem__, out))

    def encode(self, text: str) -> bytes:
        if self.cut is None or not self.cut.search(text):
            return self.encode_plain(text)
        return b"".join(
            self.added[part] if part in self.added else self.encode_plain(part) for part in self.cut.split(text))

    def encode_plain(self, text: str) -> bytes:
        """Where no white space follows white space, a space always starts a new
        word, so that the parts between spaces can be looked up whole."""
        if TWO_SPACES.search(text):
            return b"".join(map(self.words.__getitem__, self.pieces.findall(text)))
        first, *parts = text.split(" ")
        return self.parts[first] + b"".join(map(self.spaced.__getitem__, parts))

    def decode(self, tokens: bytes) -> bytes:
        ids = np.frombuffer(tokens, dtype="<u4")
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        shift = self.offsets[ids] - np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(ids) else sizes
        return self.letters[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


def load(path: str | None = None) -> Tokenizer:
    """Read a tokenizer file; by default ``byte_bpe_50k.json`` in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], FILE), encoding="utf-8") as f:
        return Tokenizer(f.read())


def convert(df: DataFrame, column: str, new: str, kind: str, tokenizer: Tokenizer, use) -> DataFrame:
    """Replace ``column`` by ``new``, made by ``use(tokenizer, value)``."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    others = [c for c in df.columns if c != column]
    schema = df.select(*others).schema.add(new, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = shared.value.build()   # kept, with its words, for the worker's next tasks
        for b in batches:
            made = pa.array([use(t, v.as_py()) for v in b.column(len(others))], type=pa.string() if kind == "string" else pa.binary())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], made], names=[*others, new])

    return df.select(*others, column).mapInArrow(run, schema)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``text`` replaced by ``tokens``: the ids as little-endian unsigned 32-bit
    integers. Whole texts are encoded; a null text is empty."""
    return convert(docs, "text", "tokens", "binary", tokenizer, lambda t, v: t.encode(v or ""))


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``tokens`` replaced by ``text``; bytes that are no UTF-8 become U+FFFD."""
    return convert(encoded, "tokens", "text", "string", tokenizer, lambda t, v: t.decode(v or b"").decode("utf-8", "replace"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document."""
    coded = encode(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id", F.floor(F.length("tokens") / 4).alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    return decode(coded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def run_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and digest both."""
    return round_trip(spark.read.parquet(f"{root}/documents.parquet"), load())
