"""Interpolated modified Kneser-Ney models over the words of texts.

A word is a run without ASCII white space, with A-Z in lower case.  Its hash
gives one of about two million symbols, which all models share, so nothing is
unknown; rare words may share a symbol.  An n-gram of up to three words is one
integer.

No task holds a whole model.  N-grams are dealt to buckets by the word before
their last, so that a bucket has all counts that smooth its n-grams, except
those of single words: these are at most one number for each symbol, and every
task gets them.  Tasks send the n-grams of many documents as packed arrays and
get back one sum for each document and bucket, which takes much less disk than
a row for each n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from clickwell.llm import exchange as ex
from clickwell.llm.textarrays import SPACED, Texts, mix, text_slices

#: Bytes of text whose n-grams a task holds and sends together; one longer document is taken alone.
SENT_BYTES = 12 << 20

#: There are as many buckets as the square root of the words in these units: each adds a sum for every document.
BUCKET_UNIT = 300_000
#: Words of a bucket whose n-grams are smoothed at once.
SECTION = 1_000_000
#: Bits of a word's symbol; symbol 0 stands before a text begins.
WORD_BITS = 21

_SENT = "bucket int, model int, grams binary, numbers binary, part long, counted binary, ids binary, sizes binary"


def symbols(hashes: np.ndarray) -> np.ndarray:
    """Symbols of words from their 64-bit hashes, never 0."""
    return np.maximum(hashes >> np.uint64(64 - WORD_BITS), np.uint64(1)).astype(np.int64)


def _count_symbols(docs: DataFrame) -> np.ndarray:
    """How often ``docs`` have each symbol."""
    slices = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << WORD_BITS, dtype=np.int64)
        for batch in batches:
            for texts in text_slices(batch.column("text"), 4 << 20):
                total += np.bincount(symbols(texts.words(SPACED, lower=True).hashes()), minlength=len(total))
        yield pa.record_batch({"slice": pa.array(range(slices), pa.int64()), "counts": pa.array([ex.pack(x) for x in np.split(total, slices)], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"slice": table.column("slice")[:1], "counts": pa.array([ex.pack(sum(map(ex.unpack, table.column("counts").to_pylist())))], pa.binary())})

    form = "slice long, counts binary"
    total = np.zeros((slices, (1 << WORD_BITS) // slices), dtype=np.int64)
    with ex.shuffles_removed(docs.sparkSession):
        for row in docs.select("text").mapInArrow(count, form).groupBy("slice").applyInArrow(add, form).collect():
            total[row["slice"]] = ex.unpack(row["counts"])
    return total.ravel()


def _codes(counts: np.ndarray) -> np.ndarray:
    """A number for each symbol, smaller for frequent ones, so that n-grams pack well; 0 stays 0."""
    codes = np.zeros(len(counts), dtype=np.int32)
    codes[1 + np.argsort(-counts[1:], kind="stable")] = np.arange(1, len(counts))
    return codes


def grams(texts: Texts, order: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each word, from the codes of its words, and each word's document."""
    words = texts.words(SPACED, lower=True)
    symbol, row = codes[symbols(words.hashes())].astype(np.int64), words.document()
    place = np.arange(len(symbol)) - words.offsets[row]
    out = symbol.copy()
    for back in range(1, order):
        before = np.zeros(len(out), dtype=np.int64)
        before[back:] = symbol[:-back]
        out |= np.where(place >= back, before, 0) << (WORD_BITS * back)
    return out, row


def _last_words(gram: np.ndarray, size: int) -> np.ndarray:
    return gram & ((1 << (WORD_BITS * size)) - 1)


def _swapped(gram: np.ndarray) -> np.ndarray:
    """N-grams with the first two of three words exchanged."""
    return (_last_words(gram >> WORD_BITS, 1) << (2 * WORD_BITS)) | (gram >> (2 * WORD_BITS) << WORD_BITS) | _last_words(gram, 1)


def _pack_grams(gram: np.ndarray) -> bytes:
    """Swapped n-grams in order, word by word: each as the step from the one before it, or whole after another beginning."""
    words = [_last_words(gram >> (WORD_BITS * back), 1) for back in (2, 1, 0)]
    steps, new = [], np.zeros(len(gram), dtype=bool)
    for word in words:
        step = np.diff(word, prepend=0)
        steps.append(np.where(new, word, step))
        new = new | (step != 0)
    planes = np.stack(steps).astype("<u4").view(np.uint8).reshape(3, -1, 4)[:, :, :3]
    return ex.squeeze(np.ascontiguousarray(planes.transpose(0, 2, 1)).ravel())


def _unpack_grams(data: bytes) -> np.ndarray:
    planes = np.frombuffer(ex.expand(data), dtype=np.uint8).reshape(3, 3, -1).astype(np.int64)
    gram = np.zeros(planes.shape[2], dtype=np.int64)
    new = np.zeros(len(gram), dtype=bool)
    for low, middle, high in planes:
        step = low | (middle << 8) | (high << 16)
        word, first = np.cumsum(step), np.flatnonzero(new)
        word[first[0] if len(first) else len(word) :] -= np.repeat(word[first] - step[first], np.diff(first, append=len(word)))
        new = new | (np.diff(word, prepend=0) != 0)
        gram = (gram << WORD_BITS) | word
    return gram


def _portions(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        for texts in text_slices(batch.column("text"), limit):
            yield batch.slice(texts.rows.start, len(texts.rows))


def _sorted_grams(batch: pa.RecordBatch, order: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams in the ``text`` of a batch, swapped and in order, and the row of each."""
    found = [(gram, row + texts.rows.start) for texts in text_slices(batch.column("text")) for gram, row in [grams(texts, order, codes)]]
    gram, row = (np.concatenate([x[i] for x in found] or [np.zeros(0, dtype=np.int64)]) for i in (0, 1))
    gram = _swapped(gram)  # those of a bucket are then close to each other, which packs well
    by_gram = np.argsort(gram, kind="stable")
    return gram[by_gram], row[by_gram]


def _dealt(gram: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that has some of the swapped n-grams, and where these are."""
    order, bounds = ex.grouped(ex.hash_bucket(mix(gram >> (2 * WORD_BITS)), buckets), buckets)
    for bucket in np.flatnonzero(np.diff(bounds)):
        yield int(bucket), order[bounds[bucket] : bounds[bucket + 1]]


def _counts(corpus: DataFrame, model: int, order: int, codes: Broadcast, buckets: int) -> DataFrame:
    """Distinct n-grams of many texts at once and how often they occur, by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, SENT_BYTES):
            gram, n = np.unique(_sorted_grams(batch, order, codes.value)[0], return_counts=True)
            yield _rows([{"bucket": b, "model": model, "grams": _pack_grams(gram[at]), "numbers": ex.pack(n[at])} for b, at in _dealt(gram, buckets)])

    return corpus.select("text").where("text is not null").mapInArrow(count, _SENT)


def _occurrences(docs: DataFrame, order: int, codes: Broadcast, buckets: int, counted: Column | None = None) -> DataFrame:
    """Every n-gram of many documents at once with its document's row among them, by bucket; bucket 0 also gets their ids and sizes.

    Bit i of the number ``counted`` says whether model i counts the document.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(_portions(batches, SENT_BYTES)):
            gram, row = _sorted_grams(batch, order, codes.value)
            marks = ex.pack(batch.column("counted").to_numpy())
            ids = batch.column("doc_id").fill_null(ex.NO_ID).to_numpy()
            # names these documents in this order: if a lost task runs again on rows in another order, its rows match no others
            text = mix(mix(gram) + row.astype(np.uint64)).sum() + mix(mix(ids.view(np.uint64)) + np.arange(len(ids), dtype=np.uint64)).sum()
            part = int(mix(np.array([text + np.uint64((TaskContext.get().partitionId() << 32) + i)])).view(np.int64)[0])
            sizes = np.bincount(row, minlength=len(ids))
            yield _rows(
                [{"bucket": 0, "part": part, "ids": ex.pack(ids), "sizes": ex.pack(sizes)}]
                + [{"bucket": b, "part": part, "counted": marks, "grams": _pack_grams(gram[at]), "numbers": _pack_rows(row[at])} for b, at in _dealt(gram, buckets)]
            )

    marks = F.lit(0) if counted is None else counted
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", marks.cast("long").alias("counted")).mapInArrow(send, _SENT)


def _rows(rows: list[dict]) -> pa.RecordBatch:
    types = {"bucket": pa.int32(), "model": pa.int32(), "grams": pa.binary(), "numbers": pa.binary(), "part": pa.int64(), "counted": pa.binary(), "ids": pa.binary(), "sizes": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(types.items())))


def _by_bucket(sent: DataFrame, buckets: int) -> GroupedData:
    """Buckets as groups, each in a task of its own; a hash of so few would put several into one task."""
    return sent.repartitionById(buckets, "bucket").groupBy("bucket")


def _pack_rows(row: np.ndarray) -> bytes:
    return ex.squeeze(np.ascontiguousarray(row.astype(np.uint32).view(np.uint8).reshape(-1, 4).T).ravel())


def _unpack_rows(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(ex.expand(data), dtype=np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _summed(gram: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram once, in order, with the sum of its numbers, or how often it occurs."""
    if n is None:
        gram = np.sort(gram)
        first = np.flatnonzero(np.diff(gram, prepend=-1))
        return gram[first], np.diff(first, append=len(gram))
    order = np.argsort(gram, kind="stable")
    gram = gram[order]
    first = np.flatnonzero(np.diff(gram, prepend=-1))
    return gram[first], np.add.reduceat(n[order], first, dtype=np.int64) if len(first) else n


def _levels(gram: np.ndarray, n: np.ndarray | None, order: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """N-grams of each size with their counts; shorter ones count the different words before them."""
    levels = {order: _summed(gram, n)}
    for size in range(order - 1, 0, -1):
        levels[size] = _summed(_last_words(levels[size + 1][0], size))
    return levels


def _sections(sent: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Ranges of a bucket's swapped n-grams with few enough to be smoothed at once; those with the same word before the last are in one."""
    some = np.sort(np.concatenate([np.zeros(1, dtype=np.int64), *(gram[::64] for gram in sent)]))
    n = 1 + 64 * len(some) // SECTION
    edges = np.unique(some[len(some) * np.arange(n) // n] >> (2 * WORD_BITS) << (2 * WORD_BITS)).tolist()
    yield from zip(edges, [*edges[1:], np.iinfo(np.int64).max], strict=True)


def _within(gram: np.ndarray, low: int, high: int) -> slice:
    return slice(*np.searchsorted(gram, [low, high]))


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.int64), *parts])


def _counted(sent: list[tuple[np.ndarray, np.ndarray]], low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a section that tasks counted, and their numbers."""
    cut = [(gram[at], n[at]) for gram, n in sent for at in [_within(gram, low, high)]]
    return _swapped(_joined([gram for gram, _ in cut])), _joined([n for _, n in cut])


def _sent_counts(table: pa.Table, models: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """Counted n-grams that a bucket got for each model."""
    out = [[] for _ in range(models)]
    for model, gram, n in zip(table.column("model"), table.column("grams"), table.column("numbers"), strict=True):
        if model.is_valid:
            out[model.as_py()].append((_unpack_grams(gram.as_py()), ex.unpack(n.as_py()).astype(np.int32)))
    return out


def _discounts(few: list[int]) -> np.ndarray:
    """What to take from n-grams seen never, once, twice and more often, from how many were seen one to four times."""
    n1, n2, n3, n4 = (max(1, x) for x in few)
    share = n1 / (n1 + 2 * n2)
    # kept between 0 and what was seen
    return np.array([0.0, *(min(max(x, 0.1), i - 0.05) for i, x in ((1, 1 - 2 * share * n2 / n1), (2, 2 - 3 * share * n3 / n2), (3, 3 - 4 * share * n4 / n3)))])


def _statistics(counts: DataFrame, models: int, order: int, buckets: int) -> list[tuple[dict[int, np.ndarray], np.ndarray]]:
    """For each model the discounts of each size, and the probability of each symbol without regard to the words before it."""

    def count(table: pa.Table) -> pa.Table:
        out = []
        for model, sent in enumerate(_sent_counts(table, models)):
            single = np.zeros(1 << WORD_BITS, dtype=np.int64)
            few = np.zeros((order + 1, 6), dtype=np.int64)
            for low, high in _sections([gram for gram, _ in sent]):
                levels = _levels(*_counted(sent, low, high), order)
                single[levels[1][0]] += levels[1][1]
                for size in range(2, order + 1):
                    few[size] += np.bincount(np.minimum(levels[size][1], 5), minlength=6)
            found = np.flatnonzero(single)
            for size, key, n in ((1, found, single[found]), *((size, np.arange(1, 5), few[size, 1:5]) for size in range(2, order + 1))):
                out.append(pa.table({"model": np.full(len(key), model, dtype=np.int32), "size": np.full(len(key), size, dtype=np.int32), "key": key.astype(np.int32), "n": n}))
        return pa.concat_tables(out)

    parts = _by_bucket(counts, buckets).applyInArrow(count, "model int, size int, key int, n long")
    with ex.shuffles_removed(counts.sparkSession):
        total = parts.groupBy("model", "size", "key").agg(F.sum("n").alias("n")).toArrow()  # at most one row for each model and symbol, and a few more
    model, size, key, n = (total.column(c).to_numpy() for c in ("model", "size", "key", "n"))
    out = []
    for i in range(models):
        cuts = {}
        for s in range(2, order + 1):
            at = (model == i) & (size == s)
            cuts[s] = _discounts(np.bincount(key[at], n[at], 5)[1:].tolist())
        at = (model == i) & (size == 1)
        cut = _discounts([int((n[at] == x).sum()) for x in (1, 2, 3, 4)])[np.minimum(n[at], 3)]
        seen = n[at].sum()
        single = np.full(1 << WORD_BITS, (cut.sum() / seen if seen else 1.0) * 2.0**-WORD_BITS)
        single[key[at]] += (n[at] - cut) / max(seen, 1)
        out.append((cuts, single.astype(np.float32)))
    return out


class _Model:
    """The part of a model that smooths the n-grams of one bucket."""

    def __init__(self, gram: np.ndarray, n: np.ndarray | None, order: int, cuts: dict[int, np.ndarray], single: np.ndarray):
        self.single, self.levels = single, []
        levels = _levels(gram, n, order)
        for size in range(2, order + 1):
            gram, n = levels[size]
            cut = cuts[size][np.minimum(n, 3)]
            context = gram >> WORD_BITS
            first = np.flatnonzero(np.diff(context, prepend=-1))
            seen = np.add.reduceat(n, first) if len(first) else n
            rest = np.add.reduceat(cut, first) / seen if len(first) else cut
            self.levels.append((size, gram, n - cut, context[first], seen, rest))

    def bits(self, gram: np.ndarray) -> np.ndarray:
        """Loss of the last word of each n-gram after its others."""
        p = self.single[_last_words(gram, 1)].astype(np.float64)
        for size, known, left, contexts, seen, rest in self.levels:
            if not len(known):
                continue
            asked = _last_words(gram, size)
            at = np.minimum(np.searchsorted(contexts, asked >> WORD_BITS), len(contexts) - 1)
            same = contexts[at] == asked >> WORD_BITS  # an unseen context leaves all weight to the next shorter n-gram
            own = np.minimum(np.searchsorted(known, asked), len(known) - 1)
            p = np.where(same, np.where(known[own] == asked, left[own], 0.0) / seen[at] + rest[at] * p, p)
        return -np.log2(p)


def mean_losses(docs: DataFrame, corpora: dict[str, DataFrame | Column], order: int) -> DataFrame:
    """``doc_id`` and ``n_words`` of each row of ``docs``, and the mean bits for a word under a model of each corpus.

    ``corpora`` maps column names to frames with ``text``, or to conditions on
    ``docs``; all texts of a frame, or those for which the condition holds, are
    counted.  A condition saves sending the n-grams of its documents twice.
    Texts without words have null losses.  ``order`` is 2 or 3.
    """
    corpora = {name: F.lit(True) if corpus is docs else corpus for name, corpus in corpora.items()}
    names, own = list(corpora), [isinstance(corpus, Column) for corpus in corpora.values()]
    context = docs.sparkSession.sparkContext
    symbol_counts = _count_symbols(docs)
    codes, buckets = context.broadcast(_codes(symbol_counts)), 1 + math.isqrt(int(symbol_counts.sum()) // BUCKET_UNIT)
    counts = [_counts(docs.where(corpus) if own[i] else corpus, i, order, codes, buckets) for i, corpus in enumerate(corpora.values())]
    every = counts[0]
    for more in counts[1:]:
        every = every.unionByName(more)
    known = context.broadcast(_statistics(every, len(names), order, buckets))
    counted = sum((F.when(corpus, 1 << i).otherwise(0) for i, corpus in enumerate(corpora.values()) if own[i]), F.lit(0))
    sent = _occurrences(docs, order, codes, buckets, counted)
    for i, more in enumerate(counts):
        sent = sent if own[i] else sent.unionByName(more)

    def losses(table: pa.Table) -> pa.Table:
        others, asked = _sent_counts(table, len(names)), []
        out = table.select(["part", "ids", "sizes"]).filter(pc.field("ids").is_valid()).to_pylist()
        for r in table.filter(pc.field("grams").is_valid() & pc.field("model").is_null()).to_batches(max_chunksize=1):
            part, gram, row, marks = (r.column(c)[0].as_py() for c in ("part", "grams", "numbers", "counted"))
            row = _unpack_rows(row)
            asked.append((part, _unpack_grams(gram), row, ex.unpack(marks), np.zeros((len(names), row.max() + 1))))
        for low, high in _sections([gram for _, gram, *_ in asked]):
            found = [(_swapped(gram[at]), row[at], marks, total) for _, gram, row, marks, total in asked for at in [_within(gram, low, high)]]
            for i in range(len(names)):
                if own[i]:
                    gram = _joined([gram[(marks[row] >> i) & 1 == 1] for gram, row, marks, _ in found])
                    model = _Model(gram, None, order, *known.value[i])
                else:
                    model = _Model(*_counted(others[i], low, high), order, *known.value[i])
                for gram, row, _, total in found:
                    total[i] += np.bincount(row, model.bits(gram), total.shape[1])
                del model  # before the next is made
        for part, _, row, _, total in asked:
            found = np.unique(row)
            out.append({"part": part, "words": len(row), "rows": _pack_rows(found), "sums": total[:, found].astype(np.float32).tobytes()})
        return pa.Table.from_pylist(out, schema=summed)

    def join(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        heads = [r for r in rows if r["ids"] is not None]
        ids, sizes = (ex.unpack(heads[0][c]) if heads else np.zeros(0, dtype=np.int64) for c in ("ids", "sizes"))
        if len(heads) != 1 or sum(r["words"] or 0 for r in rows) != sizes.sum():
            raise ValueError("the documents came in another order when a lost task ran again; write them to a table first")
        total = np.zeros((len(names), len(ids)))
        for r in rows:
            if r["sums"] is not None:
                total[:, _unpack_rows(r["rows"])] += np.frombuffer(r["sums"], dtype=np.float32).reshape(len(names), -1)
        columns = {"doc_id": pa.array(ids, mask=ids == ex.NO_ID), "n_words": pa.array(sizes)}
        return pa.table(columns | {name: pa.array(total[i] / np.maximum(sizes, 1), mask=sizes == 0) for i, name in enumerate(names)})

    summed = pa.schema([("part", pa.int64()), ("words", pa.int64()), ("rows", pa.binary()), ("sums", pa.binary()), ("ids", pa.binary()), ("sizes", pa.binary())])
    sums = _by_bucket(sent, buckets).applyInArrow(losses, "part long, words long, rows binary, sums binary, ids binary, sizes binary")
    return sums.groupBy("part").applyInArrow(join, "doc_id long, n_words long" + "".join(f", {name} double" for name in names))
