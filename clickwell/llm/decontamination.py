"""Find benchmark items in training documents by winnowing.

Of each window of ``WINDOW`` words, the run of ``RUN`` words with the least
hash is the fingerprint.  Equal windows have equal fingerprints, so a join of
the fingerprints of documents and items misses no shared window.  The hits are
then extended: all windows of the joined items are looked for in the whole
document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.llm import exchange as ex
from clickwell.llm.textarrays import ALPHANUMERIC, RollingHash, least_in_windows, mix, text_slices, window_starts

WINDOW = 10
#: Fingerprints of a benchmark that are sent to all executors; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which items of ``benchmark`` it contains.

    Texts are lower-cased (A-Z); words are runs of digits, letters and
    characters beyond ASCII.  An item (``item_id``, ``text``) is contained if
    10 of its consecutive words occur in the document, or all of them if it
    has fewer.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    such occurrence) and ``items`` (ids as strings, sorted).

    Null texts have no words; items without words are never contained.  Rows
    that repeat an ``item_id`` count as one item, a null one is named
    ``null``.  Other columns are ignored.
    """
    buckets = ex.bucket_count(docs.sparkSession)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.distinct().mapInArrow(_items, "item string, size int, windows binary, prints array<long>").checkpoint()
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # at most WINDOW numbers
    prints = items.select("item", "size", F.explode("prints").alias("print")).distinct()
    if prints.count() <= BROADCAST_ROWS:
        prints = F.broadcast(prints)

    found = ex.keyed_texts(docs).select("key", "tag", "text").mapInArrow(lambda batches: _prints(batches, sizes), "key long, tag long, print long").join(prints, "print")
    found = found.select("key", "tag", "item", "size").distinct().join(items.select("item", "size", "windows"), ["item", "size"])
    texts = ex.keyed_texts(docs).withColumn("bucket", ex.id_bucket_column(F.col("key"), buckets))
    found = found.withColumn("bucket", ex.id_bucket_column(F.col("key"), buckets))
    return texts.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(_extend, "doc_id long, n_words long, n_hit long, items array<string>")


def _fingerprints(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and fingerprint of each window of ``size`` words."""
    start = window_starts(offsets, size)
    if not len(start):
        return start, np.zeros(0, dtype=np.int64)
    run = (size + 1) // 2
    least = least_in_windows(RollingHash(words).windows(run), size - run + 1)[start]
    return start, mix(least + np.uint64(size)).view(np.int64)


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words = texts.words(ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            rows = []
            for row in np.flatnonzero(np.diff(words.offsets)).tolist():
                own = hashes[words.offsets[row] : words.offsets[row + 1]]
                size = min(WINDOW, len(own))
                prints = np.unique(_fingerprints(own, np.array([0, len(own)]), size)[1])
                rows.append({"item": batch.column("item")[texts.rows[row]].as_py(), "size": size, "windows": RollingHash(own).windows(size).tobytes(), "prints": prints.tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("item", pa.string()), ("size", pa.int32()), ("windows", pa.binary()), ("prints", pa.list_(pa.int64()))]))


def _prints(batches: Iterator[pa.RecordBatch], sizes: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key, tag = batch.column("key").to_numpy(), batch.column("tag").to_numpy()
        for texts in text_slices(batch.column("text")):
            words = texts.words(ALPHANUMERIC, lower=True)
            hashes, document = words.hashes(), words.document()
            for size in sizes:
                start, prints = _fingerprints(hashes, words.offsets, size)
                row = document[start]
                new = np.ones(len(row), dtype=bool)  # neighbours mostly share their fingerprint
                new[1:] = (np.diff(row) != 0) | (np.diff(prints) != 0)
                row = row[new] + texts.rows.start
                yield pa.record_batch({"key": key[row], "tag": tag[row], "print": prints[new]})


def _extend(texts: pa.Table, found: pa.Table) -> pa.Table:
    wanted = defaultdict(list)
    for row in zip(*(found.column(c).to_pylist() for c in ("key", "tag", "item", "size", "windows")), strict=True):
        wanted[row[:2]].append(row[2:])
    ids, n_words, n_hit, items = [], [], [], []
    for batch in texts.to_batches():
        documents = list(zip(batch.column("key").to_pylist(), batch.column("tag").to_pylist(), strict=True))
        hit = np.array([x in wanted for x in documents], dtype=bool)
        for some in (False, True):
            part = batch.filter(pa.array(hit == some))
            names = [x for x, h in zip(documents, hit, strict=True) if h == some]
            for slice_ in text_slices(part.column("text")):
                words = slice_.words(ALPHANUMERIC, lower=True)
                hashes = words.hashes() if some else None
                ids += part.column("doc_id").slice(slice_.rows.start, len(slice_.rows)).to_pylist()
                n_words += np.diff(words.offsets).tolist()
                for row in range(len(slice_.rows)):
                    n, has = _hits(hashes[words.offsets[row] : words.offsets[row + 1]], wanted[names[slice_.rows[row]]]) if some else (0, [])
                    n_hit.append(n)
                    items.append(has)
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()), "items": pa.array(items, pa.list_(pa.string()))})


def _hits(words: np.ndarray, items: list[tuple[str, int, bytes]]) -> tuple[int, list[str]]:
    """Words of a document inside windows of these items, and the items that have such windows."""
    rolling, own = RollingHash(words), {}
    steps, has = np.zeros(len(words) + 1, dtype=np.int64), set()
    for item, size, windows in items:
        if size not in own:
            own[size] = rolling.windows(size)
        at = np.flatnonzero(np.isin(own[size], np.frombuffer(windows, dtype=np.uint64)))
        if len(at):
            has.add(item)
            steps += np.bincount(at, minlength=len(steps)) - np.bincount(at + size, minlength=len(steps))
    return int((np.cumsum(steps) > 0).sum()), sorted(has)
