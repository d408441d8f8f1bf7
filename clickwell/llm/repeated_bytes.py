"""Remove byte strings that a corpus has already had, with a distributed suffix sort.

The suffixes of a corpus, sorted, bring equal strings together.  Sorting all of
them would move a hundred times the text, so only *anchors* are sorted: in each
window of ``length`` bytes the short string with the least hash.  Equal windows
have the same anchor at the same offset, so none is missed.

1. A task that reads documents sorts the suffixes at its anchors and sends
   them front-coded: the length of the prefix shared with the suffix before,
   then the rest.
2. A task that receives such runs merges them with a loser tree, which knows
   the prefix that each suffix shares with the last one put out and compares
   bytes only beyond it.
3. Suffixes whose shared prefix covers the anchor may belong to equal windows.
   These are compared whole, with the bytes before the anchor, and all but the
   earliest are marked for removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickwell.llm import exchange as ex
from clickwell.llm.textarrays import byte_hash, least_in_windows, text_slices

#: Length of the short string that makes an anchor.
ANCHOR = 24
#: Bytes of text whose anchors a task sorts together.
CHUNK_BYTES = 4 << 20
#: Bytes of text whose anchors are searched at once; one longer document is taken alone.
SEARCHED_BYTES = 1 << 18
#: Stretches of text that are compared whole at once; those with one anchor stay together.
TOGETHER = 2000
#: Windows of such stretches that are compared at once; equal ones stay together.
COMPARED = 200_000

_SENT = "bucket long, shared binary, lengths binary, rests binary, lefts binary, befores binary, keys binary, places binary, known_keys binary, known_places binary, known_lengths binary"
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())])


def remove_repeated_strings(docs: DataFrame, length: int = 100, keep_bytes: bool = True) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its UTF-8 bytes without strings seen earlier.

    A byte goes if a string of ``length`` bytes covers it that also starts
    earlier: in a document with a smaller id, or before in the same one.  The
    first copy stays.  Strings never cross documents and are judged on the
    input.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept`` (the remaining bytes; null unless
    ``keep_bytes``) and its SHA-256.

    Null texts are empty.  A null id comes before all others.  Rows with the
    same id and text start at the same places, so neither is earlier than the
    other.  Other columns are ignored.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    homes = ex.bucket_count(docs.sparkSession)  # of documents
    buckets = 8 * homes  # of suffixes; a task unpacks a whole bucket, which takes ten times its size

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            key, tag = batch.column("key").to_numpy(), batch.column("tag").to_numpy()
            for texts in text_slices(batch.column("text"), SEARCHED_BYTES):
                waiting.append(_anchors(texts, key[texts.rows], tag[texts.rows], length, buckets))
                if sum(x[-1] for x in waiting) >= CHUNK_BYTES:
                    yield _run([np.concatenate(x) for x in list(zip(*waiting, strict=True))[:-1]], length, buckets)
                    waiting = []
        if waiting:
            yield _run([np.concatenate(x) for x in list(zip(*waiting, strict=True))[:-1]], length, buckets)

    def merge(table: pa.Table) -> pa.Table:
        marks = _later_copies(table, length)
        return pa.Table.from_batches([ex.mark_rows(*marks, homes)])

    def cut(table: pa.Table, marks: ex.Marks) -> pa.Table:
        return pa.Table.from_batches([x for batch in table.to_batches() for x in _cut(batch, marks, keep_bytes)], schema=_RESULT)

    sent = ex.keyed_texts(docs).select("key", "tag", "text").mapInArrow(send, _SENT)
    marks = sent.groupBy("bucket").applyInArrow(merge, ex.MARKS)
    return ex.with_marks(docs, marks, homes, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def _anchors(texts, key: np.ndarray, tag: np.ndarray, length: int, buckets: int) -> tuple:
    """Stretches of text around each anchor: all windows of which it is the anchor."""
    data, offsets = texts.data, texts.offsets
    row = np.flatnonzero(np.diff(offsets) >= length)
    empty = np.zeros(0, dtype=np.int64)
    if not len(row):
        return empty, empty, empty, np.zeros((0, 2 * length - ANCHOR), dtype=np.uint8), empty, empty, len(data)
    hashes = byte_hash(data).windows(ANCHOR)
    # 40 bits of the hash, then the position, so that the least value also says where it is
    order = (hashes & np.uint64(((1 << 40) - 1) << 24)) | (np.arange(len(hashes), dtype=np.uint64) & np.uint64((1 << 24) - 1))
    least = least_in_windows(order, length - ANCHOR + 1)
    begins = np.zeros(len(data) + 1, dtype=np.int32)
    begins[offsets[row]] += 1
    begins[offsets[row + 1] - length + 1] -= 1
    start = np.flatnonzero(np.cumsum(begins[:-1]) > 0)
    low = (least[start] & np.uint64((1 << 24) - 1)).astype(np.int64)
    anchor = start + ((low - start) & ((1 << 24) - 1))
    document = np.searchsorted(offsets, start, "right") - 1
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])
    first = start[new]
    last = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1]
    anchor, document = anchor[new], document[new]
    # a row for each anchor: its bytes from the anchor on, then those before it read backwards; 0 is no byte
    left, right, room = anchor - first, last + length - anchor, length - ANCHOR
    padded = np.zeros(len(data) + room + length, dtype=np.uint8)
    np.add(data, 1, out=padded[room : room + len(data)])  # no UTF-8 byte is 255
    near = np.lib.stride_tricks.sliding_window_view(padded, room + length)[anchor]
    around = np.concatenate([near[:, room:], near[:, :room][:, ::-1]], axis=1)
    around[:, :length][np.arange(length) >= right[:, None]] = 0
    around[:, length:][np.arange(room) >= left[:, None]] = 0
    bucket = ex.hash_bucket(hashes[anchor], buckets)
    return bucket, key[document], anchor - offsets[document] + (tag[document] << ex.OFFSET_BITS), around, left, right, len(data)


def _run(parts: list[np.ndarray], length: int, buckets: int) -> pa.RecordBatch:
    """Sort the suffixes of each bucket and front-code them; of equal stretches only the earliest is sent."""
    bucket, key, place, around, left, right = parts
    columns: dict[str, list] = {name.split()[0]: [] for name in _SENT.split(", ")}
    order, bounds = ex.grouped(bucket, buckets)
    for b in np.flatnonzero(np.diff(bounds)).tolist():
        part = order[bounds[b] : bounds[b + 1]]
        part = part[np.lexsort((place[part] & ex.OFFSET_MASK, key[part]))]
        part = part[np.argsort(np.ascontiguousarray(around[part]).view(f"S{around.shape[1]}").ravel(), kind="stable")]
        rows = around[part]
        same = np.zeros(len(part), dtype=bool)
        same[1:] = (rows[1:] == rows[:-1]).all(axis=1)
        # rows of one id that start at the same offset are copies of a row, not later text
        leader = part[np.maximum.accumulate(np.where(same, 0, np.arange(len(part))))]
        twin = same & (key[part] == key[leader]) & ((place[part] ^ place[leader]) & ex.OFFSET_MASK == 0)
        known, part, rows = part[same & ~twin], part[~same | twin], rows[~same | twin]
        suffix = rows[:, :length]
        shared = np.zeros(len(part), dtype=np.int64)
        differs = suffix[1:] != suffix[:-1]
        shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
        shared = np.minimum(shared, right[part])
        rest = (np.arange(length) >= shared[:, None]) & (suffix > 0)
        values = (
            b, ex.pack(shared), ex.pack(right[part]), ex.squeeze(suffix[rest]), ex.pack(left[part]), ex.squeeze(rows[:, length:][rows[:, length:] > 0]),
            ex.pack(key[part]), ex.pack(place[part]), ex.pack(key[known]), ex.pack(place[known] - left[known]), ex.pack(left[known] + right[known]),
        )
        for column, value in zip(columns.values(), values, strict=True):
            column.append(value)
    return pa.record_batch({name: pa.array(values, pa.int64() if name == "bucket" else pa.binary()) for name, values in columns.items()})


def _suffixes(shared: np.ndarray, lengths: np.ndarray, rest: bytes) -> Iterator[tuple[int, bytes]]:
    """Decode a front-coded run: the prefix shared with the suffix before, and the suffix."""
    at, last = 0, b""
    for same, n in zip(shared.tolist(), lengths.tolist(), strict=True):
        end = at + n - same
        last = last[:same] + rest[at:end]
        at = end
        yield same, last


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    end = min(len(a), len(b))
    while known < end:
        step = min(8, end - known)
        x = int.from_bytes(a[known : known + step], "big") ^ int.from_bytes(b[known : known + step], "big")
        if x:
            return known + step - (x.bit_length() + 7) // 8
        known += step
    return end


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted front-coded runs; yields each suffix's run, the prefix it shares with the one before, and the suffix.

    A loser tree.  Every waiting suffix carries the length of the prefix it
    shares with the last suffix put out.  Of two, the one that shares more is
    smaller; only if they share the same length are bytes compared, from there.
    """
    size = 1
    while size < len(runs):
        size *= 2
    done = -1  # shares less than any suffix, so an ended run always loses
    shared, suffix = [done] * size, [b""] * size
    for r, run in enumerate(runs):
        item = next(run, None)
        if item is not None:
            shared[r], suffix[r] = 0, item[1]

    def beats(a: int, b: int) -> bool:
        """Whether run a's suffix comes first; the loser then knows what it shares with the winner."""
        x, y = shared[a], shared[b]
        if x != y:
            return x > y
        if x == done:
            return True
        s, t = suffix[a], suffix[b]
        same = _common(s, t, x)
        if s[same : same + 1] <= t[same : same + 1]:
            shared[b] = same
            return True
        shared[a] = same
        return False

    losers, winners = [0] * size, [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    top = winners[1]
    while shared[top] != done:
        yield top, shared[top], suffix[top]
        item = next(runs[top], None)
        shared[top], suffix[top] = (done, b"") if item is None else item
        node = (top + size) // 2
        while node:
            other = losers[node]
            x, y = shared[top], shared[other]
            if x < y or (x == y and not beats(top, other)):
                losers[node], top = top, other
            node //= 2


def _later_copies(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a bucket that also start earlier, as marked stretches."""
    columns = {name: [ex.unpack(x) for x in table.column(name).to_pylist()] for name in ("shared", "lengths", "lefts", "keys", "places")}
    rests = [ex.expand(x) for x in table.column("rests").to_pylist()]
    runs = [_suffixes(*x) for x in zip(columns["shared"], columns["lengths"], rests, strict=True)]
    key, place, left = (np.concatenate(columns[c]) for c in ("keys", "places", "lefts"))
    before, ends = b"".join(ex.expand(x) for x in table.column("befores").to_pylist()), np.cumsum(left)
    at = np.cumsum([0, *map(len, columns["keys"])]).tolist()

    found = [tuple(ex.unpack_column(table, c) for c in ("known_keys", "known_places", "known_lengths"))]
    waiting: list[tuple[int, bytes]] = []
    group: list[tuple[int, bytes]] = []

    def compare() -> None:
        items = np.array([i for i, _ in waiting])
        whole = [before[end - n : end][::-1] + suffix for end, n, (_, suffix) in zip(ends[items].tolist(), left[items].tolist(), waiting, strict=True)]
        found.append(_compare(whole, key[items], place[items] - left[items], length))
        waiting.clear()

    for run, shared, suffix in merge_runs(runs):
        if shared < ANCHOR:  # another anchor begins
            if len(group) > 1:
                waiting += group
                if len(waiting) >= TOGETHER:
                    compare()
            group = []
        group.append((at[run], suffix))
        at[run] += 1
    if len(group) > 1:
        waiting += group
    if waiting:
        compare()
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _window_hashes(whole: list[bytes], length: int) -> np.ndarray:
    """Hash of each window of each stretch, one stretch after the other."""
    windows = np.array([len(x) - length + 1 for x in whole])
    before = np.repeat(np.arange(len(whole)) * (length - 1), windows)  # the last bytes of a stretch begin no window
    return byte_hash(np.frombuffer(b"".join(whole), dtype=np.uint8)).windows(length)[np.arange(len(before)) + before]


def _compare(whole: list[bytes], key: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marks the windows of these stretches that also start earlier; ``begins`` has the places where they begin.

    A common string brings very many stretches here.  Only a hash and a
    position are held for each of their windows; all else is worked out for
    one range of hashes after another.
    """
    bounds = np.cumsum([0, *(len(x) - length + 1 for x in whole)])
    hashes = np.concatenate([_window_hashes(whole[i : i + TOGETHER], length) for i in range(0, len(whole), TOGETHER)])
    order = np.argsort(hashes)
    hashes = hashes[order]
    cuts = np.unique(np.searchsorted(hashes, hashes[::COMPARED])).tolist()
    later = np.zeros(len(order), dtype=bool)
    for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
        # the anchor's offset in the window need not be compared: equal windows have the same
        window = order[a:b]
        row = np.searchsorted(bounds, window, "right") - 1
        ids, offset = key[row], (begins[row] + window - bounds[row]) & ex.OFFSET_MASK
        new = np.ones(b - a, dtype=bool)
        new[1:] = hashes[a + 1 : b] != hashes[a : b - 1]
        group, heads = np.cumsum(new) - 1, np.flatnonzero(new)
        least_id = np.minimum.reduceat(ids, heads)[group]
        least_offset = np.minimum.reduceat(np.where(ids == least_id, offset, np.iinfo(np.int64).max), heads)[group]
        later[window] = (ids != least_id) | (offset != least_offset)
    # windows that follow each other in one stretch merge into one mark
    first, last = later.copy(), later.copy()
    first[1:] &= ~later[:-1]
    last[:-1] &= ~later[1:]
    first[bounds[:-1]], last[bounds[1:] - 1] = later[bounds[:-1]], later[bounds[1:] - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    row = np.searchsorted(bounds, first, "right") - 1
    return key[row], begins[row] + first - bounds[row], last - first + length


def _cut(batch: pa.RecordBatch, marks: ex.Marks, keep_bytes: bool) -> Iterator[pa.RecordBatch]:
    key, tag = batch.column("key").to_numpy(), batch.column("tag").to_numpy()
    for texts in text_slices(batch.column("text")):
        gone = marks.covered(key[texts.rows], tag[texts.rows], texts.offsets)
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        bounds = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        first[bounds] = gone[bounds]
        removed, spans = (np.concatenate([[0], np.cumsum(x)])[texts.offsets] for x in (gone, first))
        offsets, left = texts.offsets - removed, texts.data[~gone]
        yield pa.record_batch(
            [
                batch.column("doc_id").slice(texts.rows.start, len(texts.rows)),
                pa.array(np.diff(texts.offsets), pa.int64()),
                pa.array(np.diff(removed), pa.int64()),
                pa.array(np.diff(spans), pa.int64()),
                pa.array([left[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] if keep_bytes else [None] * len(texts.rows), pa.binary()),
                pa.array(ex.digests(left, offsets), pa.string()),
            ],
            schema=_RESULT,
        )
