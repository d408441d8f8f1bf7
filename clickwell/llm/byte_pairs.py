"""Encode texts with a byte-pair vocabulary and decode them again.

A word starts as a linked list of byte symbols.  A priority queue holds the
possible merges of neighbours by rank; the best is applied, its new neighbours
enter the queue, and entries whose symbols have changed meanwhile are skipped.
Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class BytePairs:
    """A byte-level vocabulary, read from the text of its ``tokenizer.json`` file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, special = spec["model"], spec.get("added_tokens") or []
        cut = spec.get("pre_tokenizer") or {}
        plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space") and not spec.get("normalizer")
        if model.get("type", "BPE") != "BPE" or not plain or any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in special):
            raise ValueError("only plain byte-level BPE vocabularies can be read")
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        ids = model["vocab"]
        self.pieces = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.pieces |= {x["id"]: x["content"].encode() for x in special}
        self.bytes = [ids[c] for c in characters]
        pairs = (x.split(" ") if isinstance(x, str) else x for x in model["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {x["content"]: np.array([x["id"]], dtype="<u4").tobytes() for x in special}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if special else None
        self.words = regex.compile(WORDS)
        self.known = _Known(self)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        symbol = [self.bytes[b] for b in word]
        n = len(symbol)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges = self.merges
        queue = [(*merge, i) for i in range(n - 1) if (merge := merges.get((symbol[i], symbol[i + 1])))]
        heapq.heapify(queue)
        while queue:
            rank, merged, i = heapq.heappop(queue)
            j = after[i]
            if symbol[i] < 0 or j >= n or merges.get((symbol[i], symbol[j])) != (rank, merged):
                continue  # one of the two has been merged since
            symbol[i], symbol[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if merge := merges.get((merged, symbol[k])):
                    heapq.heappush(queue, (*merge, i))
            if (h := before[i]) >= 0 and (merge := merges.get((symbol[h], merged))):
                heapq.heappush(queue, (*merge, h))
        return [s for s in symbol if s >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known.__getitem__
        if self.special_pattern is None or not self.special_pattern.search(text):
            return b"".join(map(known, self.words.findall(text)))
        out, at = [], 0
        for found in self.special_pattern.finditer(text):
            out += [*map(known, self.words.findall(text[at : found.start()])), self.special[found[0]]]
            at = found.end()
        return b"".join([*out, *map(known, self.words.findall(text[at:]))])

    def decode(self, ids: bytes) -> str:
        """Text of token ids; bytes that are no UTF-8 become the replacement character."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


class _Known(dict):
    """Encoded words; a new one is encoded on first use."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs

    def __missing__(self, word: str) -> bytes:
        out = np.array(self.pairs.merge(word.encode()), dtype="<u4").tobytes()
        if len(word) < 64:
            self[word] = out
        return out


_codecs: dict[int, BytePairs] = {}


def _codec(definition) -> BytePairs:
    """The vocabulary of a broadcast definition; a worker builds it once."""
    key = hash(definition.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairs(definition.value)
    return _codecs[key]


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its tokens, and the text that they stand for.

    ``tokenizer_file`` is a byte-level BPE ``tokenizer.json`` on the machine
    that starts the job; the vocabulary (a few MB) is broadcast.  Strings of
    special tokens in a text become these tokens.  Returns ``doc_id``,
    ``n_tokens``, ``ids`` (little-endian 32-bit integers) and ``decoded``.

    Null texts are empty and have no tokens.  Ids of documents may be null or
    repeat.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                ids = [codec.encode(text) for text in part.column("text").to_pylist()]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                        "decoded": pa.array([codec.decode(x) for x in ids], pa.string()),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")
