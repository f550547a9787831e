"""Byte-pair encoding and decoding with a public vocabulary, in batched merge rounds.

The words of a batch of documents are encoded together. Their symbols lie in one flat array; the
rank of every neighbouring pair is found by binary search over the sorted keys of all merges. Each
round merges, in every word at once, the pair of lowest rank, until no word has a pair left.

A merge can only create pairs of a higher rank, since a pair is learned after its parts; so merging
all places of a word's lowest pair in one round gives the same tokens as merging them one by one.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOCABULARY = "word_bpe_49k.json"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
# Encoded words that a worker keeps for later batches; all are dropped when there are more.
KEPT_WORDS = 400_000
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Codec:
    """Encoder and decoder for one vocabulary file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in [*vocabulary.items(), *self.special.items()]:
            self.tokens[i] = token
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], np.int64)
        self.last = np.array([vocabulary[s + WORD_END] for s in symbols], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = len(self.tokens)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, NO_RANK where the pair is never merged."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], NO_RANK)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The token ids of each non-empty word, as little-endian 32-bit integers."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(raw)), lengths)
        rank = np.full(len(symbols), NO_RANK)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self.rank(symbols[inside], symbols[inside + 1])
        done: list[bytes] = [b""] * len(words)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            if (finished := lowest == NO_RANK).any():
                over = np.repeat(finished, sizes)
                ids = symbols[over].astype("<i4").tobytes()
                at = 0
                for w, n in zip(word[starts[finished]].tolist(), sizes[finished].tolist(), strict=True):
                    done[w] = ids[at:at + 4 * n]
                    at += 4 * n
                symbols, word, rank = symbols[~over], word[~over], rank[~over]
                lowest, sizes = lowest[~finished], sizes[~finished]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run such as "aaa" the places of a pair overlap: every second one is merged.
            fresh = np.concatenate([[True], np.diff(chosen) > 1])
            order = np.arange(len(chosen))
            chosen = chosen[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            changed = np.cumsum(keep)[chosen] - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            near = np.zeros(len(word), bool)
            near[changed] = near[changed[changed > 0] - 1] = True
            changed = np.flatnonzero(near)
            rank[changed] = NO_RANK
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return done

    def normalize(self, text: str) -> str:
        """NFC, each character in lower case on its own; white space only parts pieces, so it may stay."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # else a last sigma changes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; the strings of special tokens become these tokens."""
        parts: list[list[str | bytes]] = []
        for text in texts:
            own, at = [], 0
            for m in self.special_pattern.finditer(text) if any(s in text for s in self.special) else ():
                own += PIECES.findall(self.normalize(text[at:m.start()]))
                own.append(np.int32(self.special[m[0]]).tobytes())
                at = m.end()
            own += PIECES.findall(self.normalize(text[at:]))
            parts.append(own)
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        known = self.known
        new = [w for w in set().union(*parts) - known.keys() if isinstance(w, str)]
        known.update(zip(new, self.encode_words(new), strict=True))
        return [np.frombuffer(b"".join(map(known.get, own, own)), "<i4") for own in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens in order, joined by blanks, special tokens included."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids.tolist()])


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, read once per process."""
    return Codec(path)


def _open(path: str | None) -> Codec:
    return codec(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


# Characters of text that are encoded together at most, besides one text of any length.
BATCH_CHARS = 2_000_000


def slices(texts: pa.Array, most: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Runs of texts as (start, end), each of at most `most` bytes or of one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = size = 0
    for i, n in enumerate(sizes):
        if i > start and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(sizes):
        yield start, len(sizes)


def _flat(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of ids as one column of lists."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).astype(np.int32))


def encode(docs: DataFrame, path: str | None = None, with_decoded: bool = False) -> DataFrame:
    """One row per row of `docs`: doc_id and token_ids (array of int). Null is encoded as empty.

    `with_decoded` adds the text that the ids decode to, as `decoded`. `path` is a vocabulary file
    that every executor can open; by default the word vocabulary in the folder that TOKENIZER_DIR
    names there. Texts are encoded and handed on in runs of bounded size.
    """
    fields = [docs.select("doc_id").schema[0], T.StructField("token_ids", T.ArrayType(T.IntegerType()))]
    names = ["doc_id", "token_ids"] + ["decoded"] * with_decoded

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = _open(path)
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                ids = use.encode([t or "" for t in part.column("text").to_pylist()])
                columns = [part.column("doc_id"), _flat(ids)]
                if with_decoded:
                    columns.append(pa.array([use.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType(fields + [T.StructField("decoded", T.StringType())] * with_decoded)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encoded, schema)


def decoded(token_ids: Column, path: str | None = None) -> Column:
    """The text that a column of token ids stands for; null for null."""
    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        use = _open(path)
        return pd.Series([None if x is None else use.decode(x) for x in ids], dtype=object)

    return text(token_ids)
