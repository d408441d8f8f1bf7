"""Remove passages of words that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash.  Windows are
counted over the whole corpus, and windows that occur twice or more merge into
maximal intervals, which are cut from the texts.

A hot passage does not load one task: a task that reads documents sends each
distinct window once, however often it has seen it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickwell.llm import exchange as ex
from clickwell.llm.textarrays import SPACED, RollingHash, text_slices, window_starts

#: Windows that a task compares with each other before it sends them on.
CHUNK_WINDOWS = 2_000_000

_SENT = "bucket long, once binary, keys binary, places binary, more binary, known_keys binary, known_places binary"
_RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def remove_repeated_passages(docs: DataFrame, window: int = 35, keep_text: bool = True) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): what is left without repeated passages.

    Words are separated by ASCII white space and compared as they are.  A word
    goes if it lies in a window of ``window`` words whose words also start
    anywhere else, in the same document or another; all copies go.  Returns
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (words joined by one
    space; null unless ``keep_text``) and its SHA-256.

    Null and empty texts have no words.  A text shorter than the window keeps
    all.  Rows that occur twice are copies of each other.  Other columns are
    ignored.  Windows are compared by 64-bit hashes: among n windows, one is
    wrongly taken for a copy with a probability of n / 2**64.
    """
    buckets = ex.bucket_count(docs.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            key, tag = batch.column("key").to_numpy(), batch.column("tag").to_numpy()
            for texts in text_slices(batch.column("text")):
                words = texts.words(SPACED)
                start = window_starts(words.offsets, window)
                row = words.document()[start]
                place = start - words.offsets[row] + (tag[texts.rows][row] << ex.OFFSET_BITS)
                waiting.append((RollingHash(words.hashes()).windows(window)[start], key[texts.rows][row], place))
                if sum(len(x[0]) for x in waiting) >= CHUNK_WINDOWS:
                    yield _chunk(*map(np.concatenate, zip(*waiting, strict=True)), buckets)
                    waiting = []
        if waiting:
            yield _chunk(*map(np.concatenate, zip(*waiting, strict=True)), buckets)

    def count(table: pa.Table) -> pa.Table:
        once = np.frombuffer(b"".join(table.column("once").to_pylist()), dtype=np.uint64)
        more = np.frombuffer(b"".join(table.column("more").to_pylist()), dtype=np.uint64)
        repeated = _repeated(np.concatenate([once, more]))[: len(once)]
        key = np.concatenate([ex.unpack_column(table, "keys")[repeated], ex.unpack_column(table, "known_keys")])
        place = np.concatenate([ex.unpack_column(table, "places")[repeated], ex.unpack_column(table, "known_places")])
        return pa.Table.from_batches([ex.mark_rows(key, place, np.full(len(key), window), buckets)])

    def cut(table: pa.Table, marks: ex.Marks) -> pa.Table:
        out = [_cut(batch, marks, keep_text) for batch in table.to_batches()]
        return pa.Table.from_batches([x for parts in out for x in parts], schema=_ARROW)

    sent = ex.keyed_texts(docs).select("key", "tag", "text").mapInArrow(send, _SENT)
    marks = sent.groupBy("bucket").applyInArrow(count, ex.MARKS)
    return ex.with_marks(docs, marks, buckets, cut, _RESULT)


_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("kept_sha256", pa.string())])


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once."""
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    out = np.zeros(len(hashes), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _chunk(hashes: np.ndarray, key: np.ndarray, place: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Windows by bucket of their hash; those that occur twice here are sent once, as known copies."""
    repeated = _repeated(hashes)
    order, bounds = ex.grouped(ex.hash_bucket(hashes, buckets), buckets)
    columns: dict[str, list] = {name.split()[0]: [] for name in _SENT.split(", ")}
    for bucket in np.flatnonzero(np.diff(bounds)).tolist():
        part = order[bounds[bucket] : bounds[bucket + 1]]
        here = repeated[part]
        once, known = part[~here], part[here]
        values = (bucket, hashes[once].tobytes(), ex.pack(key[once]), ex.pack(place[once]), np.unique(hashes[known]).tobytes(), ex.pack(key[known]), ex.pack(place[known]))
        for column, value in zip(columns.values(), values, strict=True):
            column.append(value)
    return pa.record_batch({name: pa.array(values, pa.int64() if name == "bucket" else pa.binary()) for name, values in columns.items()})


def _cut(batch: pa.RecordBatch, marks: ex.Marks, keep_text: bool) -> Iterator[pa.RecordBatch]:
    key, tag = batch.column("key").to_numpy(), batch.column("tag").to_numpy()
    for texts in text_slices(batch.column("text")):
        words = texts.words(SPACED)
        gone = marks.covered(key[texts.rows], tag[texts.rows], words.offsets)
        total = np.concatenate([[0], np.cumsum(gone)])[words.offsets]
        kept = np.flatnonzero(~gone)
        row = np.searchsorted(words.offsets, kept, "right") - 1
        last = np.ones(len(kept), dtype=bool)
        last[:-1] = row[1:] != row[:-1]
        data = texts.data.copy()
        data[words.end[kept[~last]]] = 32  # the white space after a kept word becomes the one space
        steps = np.zeros(len(data) + 2, dtype=np.int8)
        steps[words.start[kept]] += 1
        np.subtract.at(steps, words.end[kept] + ~last, 1)
        inside = np.cumsum(steps[:-2], dtype=np.int8) > 0
        offsets = np.concatenate([[0], np.cumsum(inside)])[texts.offsets]
        left = data[inside]
        text = [left[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] if keep_text else [None] * len(texts.rows)
        yield pa.record_batch(
            [
                batch.column("doc_id").slice(texts.rows.start, len(texts.rows)),
                pa.array(np.diff(words.offsets), pa.int64()),
                pa.array(np.diff(total), pa.int64()),
                pa.array(text, pa.string()),
                pa.array(ex.digests(left, offsets), pa.string()),
            ],
            schema=_ARROW,
        )
