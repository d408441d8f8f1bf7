"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the usual forms.  A character-level network learns from these
spans and adds what patterns miss: a number that runs into its neighbour, or an
address that is written in disguise.  Each addition has to pass an exact test
of its kind, such as the check digit of a card number.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.llm.sequence_tagger import PAD, Tagger, symbols, train

PATTERN_KINDS = ("email", "ip", "card", "phone")
#: Kinds in the order in which equal starts are listed; the network adds the last four.
KINDS = (*PATTERN_KINDS, *(f"likely_{k}" for k in PATTERN_KINDS))

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Each number, with what follows if that makes an address; so long numbers are read once.
_IP = re.compile(r"[0-9][0-9]*+(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: An e-mail address whose signs may be spelled out.
_DISGUISED = re.compile(r"[A-Za-z0-9._%+-]+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]|\[\.\]) ?[A-Za-z0-9-]+)+")

#: Characters in a window to learn from and to score, and how many of these two neighbours share.
LEARNED, WINDOW, SHARED = 96, 256, 48
#: Most windows of each kind that are learned from.
SAMPLE = 600
#: Characters scored at once; one longer text is taken alone.
SLICE = 1 << 18
_TAGS = "-b" + "eicp"  # ordinary, first character, and the rest of each kind


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    """The exact test of a match of each kind but e-mail."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    digits = _NOT_DIGIT.sub("", text)
    return 10 <= len(digits) <= 15 if kind == "phone" else 14 <= len(digits) <= 19 and _luhn(digits)


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    """Spans of the usual forms as (kind, start, end) in code points."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:  # a long text has few of these signs, so look at both sides of each
        start = at
        while start > end and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if m[1] and _valid("ip", m[0])]
    for kind, pattern in (("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return spans


def _plausible(kind: str, text: str) -> bool:
    if kind == "email":
        return _DISGUISED.fullmatch(text) is not None
    if kind == "ip":
        text = re.sub(r" ?(?:\[\.\]|\(dot\)|\[dot\]|\.) ?", ".", text)
        return re.fullmatch(r"[0-9]+(?:\.[0-9]+){3}", text) is not None and _valid("ip", text)
    return text[-1].isdigit() and _valid(kind, text)


# --- learning ---------------------------------------------------------------------


def _labelled_windows(docs: DataFrame) -> DataFrame:
    """Windows of texts with their tags: one around each span, one around a sign or digit outside them, and one anywhere."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                if not text:
                    continue
                rng, spans = random.Random(len(text)), sorted(by_pattern(text), key=lambda s: s[1:])
                taken = [(a, b) for _, a, b in spans]
                places = [(kind, a, b) for kind, a, b in spans if b - a <= LEARNED]
                places.append(("plain", at := rng.randrange(len(text)), at + 1))
                loose = next((m.start() for m in re.finditer("[0-9@+]", text) if not any(a <= m.start() < b for a, b in taken)), None)
                if loose is not None:
                    places.append(("loose", loose, loose + 1))
                for kind, a, b in places:
                    start = max(0, a - rng.randint(0, LEARNED - (b - a)))
                    tags = ["-"] * len(window := text[start : start + LEARNED])
                    for name, x, y in spans:
                        for i in range(max(x, start), min(y, start + LEARNED)):
                            tags[i - start] = "b" if i == x else name[0]
                    rows.append((kind, window, "".join(tags)))
            yield pa.record_batch({name: pa.array([r[i] for r in rows], pa.string()) for i, name in enumerate(("kind", "window", "tags"))})

    return docs.select("text").mapInArrow(cut, "kind string, window string, tags string").distinct()


def _rewritten(kind: str, text: str, rng: random.Random) -> str:
    """A known form the way people disguise it."""
    if kind == "email":
        return text.replace("@", rng.choice(["(at)", " (at) ", "[at]", " @ "])).replace(".", rng.choice([".", "(dot)", " [dot] "]))
    if kind == "ip":
        return text.replace(".", rng.choice(["[.]", " . ", "(dot)"]))
    if kind == "card":
        digits = _NOT_DIGIT.sub("", text)
        return rng.choice([".", " ", "-", "  "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return rng.choice([text[1:], text.replace(" ", "."), text.replace("+", "00")])


def _varied(rows: list[tuple[str, str, str]], rng: random.Random) -> list[tuple[str, str]]:
    """Windows and tags; each span also comes rewritten, and with another span right behind it."""
    known, out = [], [(window, tags) for _, window, tags in rows]
    for kind, window, tags in rows:
        if kind in PATTERN_KINDS and (m := re.search(f"b{kind[0]}+", tags)):
            known.append((kind, window[m.start() : m.end()], window, tags, m.start(), m.end()))
    for kind, text, window, tags, a, b in known:
        other, behind, *_ = rng.choice(known)
        new = _rewritten(kind, text, rng)
        out.append((window[:a] + new + window[b:], tags[:a] + "b" + kind[0] * (len(new) - 1) + tags[b:]))
        out.append((window[:a] + text + " " + behind + window[b:], tags[:a] + "b" + kind[0] * (len(text) - 1) + "-b" + other[0] * (len(behind) - 1) + tags[b:]))
    return out


def learn(docs: DataFrame) -> Tagger | None:
    """A tagger for the personal data of ``docs``, or None if patterns find nothing to learn from.

    Spans are looked for in all texts; at most ``SAMPLE`` windows of each kind
    are learned from, where the job starts.
    """
    windows = _labelled_windows(docs).withColumn("place", F.xxhash64("window") / F.lit(2.0**64) + 0.5).checkpoint()
    counts = {r["kind"]: r["count"] for r in windows.groupBy("kind").count().collect()}
    # about twice as many as needed, by their place in a fixed random order
    share = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(2 * SAMPLE / n)) for kind, n in counts.items()], F.lit(0.0))
    near = sorted((r["kind"], r["place"], r["window"], r["tags"]) for r in windows.where(F.col("place") <= share).collect())
    rows = [(kind, window, tags) for kind in sorted(counts) for _, _, window, tags in [r for r in near if r[0] == kind][:SAMPLE]]
    if not any(kind in PATTERN_KINDS for kind, *_ in rows):
        return None
    windows = _varied(rows, random.Random(1))
    words = np.full((len(windows), LEARNED), PAD, dtype=np.int64)
    tags = np.zeros((len(windows), LEARNED), dtype=np.int8)
    for i, (window, marks) in enumerate(windows):
        n = min(LEARNED, len(window))
        words[i, :n] = symbols(window[:n])
        tags[i, :n] = [_TAGS.index(t) for t in marks[:n]]
    return train(words, tags, len(_TAGS))


# --- scoring ----------------------------------------------------------------------


def _window_spans(tags: np.ndarray, score: np.ndarray) -> list[tuple[int, int, int, float]]:
    """(tag, start, end, score) of each stretch of one window."""
    spans, t = [], 0
    marked = np.flatnonzero(tags)
    while t < len(marked):
        start = end = int(marked[t])
        kind = 0
        while t < len(marked) and marked[t] == end and not (end > start and tags[end] == 1) and (kind == 0 or tags[end] in (kind, 0)):
            kind = kind or (int(tags[end]) if tags[end] > 1 else 0)
            end, t = end + 1, t + 1
        if kind:
            spans.append((kind, start, end, float(score[start:end].sum())))
    return spans


def reconcile(spans: list[tuple[int, int, int, float, bool]]) -> list[tuple[int, int, int]]:
    """The spans (kind, start, end) of a text that overlap nowhere and score highest together.

    ``spans`` come from overlapping windows, as (kind, start, end, score, cut).
    Where a window cut a span off, it is joined with what the neighbour saw.
    """
    joined: list[tuple[int, int, int, float, bool]] = []
    for span in sorted(set(spans), key=lambda s: (s[1], s[2])):
        last = joined[-1] if joined else None
        if last and last[0] == span[0] and span[1] < last[2] and (last[4] or span[4]):
            joined[-1] = (span[0], last[1], max(last[2], span[2]), max(last[3], span[3]), last[4] and span[4])
        else:
            joined.append(span)
    joined.sort(key=lambda s: s[2])
    ends = [s[2] for s in joined]
    best: list[tuple[float, tuple]] = [(0.0, ())]  # best choice among the first spans, as a chain
    for i, (kind, start, end, score, _) in enumerate(joined):
        before = best[bisect_right(ends, start, 0, i)]
        best.append(max(best[-1], (before[0] + score, ((kind, start, end), before[1])), key=lambda b: b[0]))
    chain, out = best[-1][1], []
    while chain:
        out.append(chain[0])
        chain = chain[1]
    return out[::-1]


def by_network(texts: list[str], net: Tagger) -> list[list[tuple[str, int, int]]]:
    """Spans that the network finds in each text and that pass the exact test of their kind."""
    codes = np.concatenate([*map(symbols, texts), np.full(WINDOW, PAD, dtype=np.uint8)])
    size = np.array([len(t) for t in texts])
    offset = np.cumsum(size) - size
    step = WINDOW - SHARED
    count = np.where(size == 0, 0, np.maximum(1, -(-(size - SHARED) // step)))
    owner = np.repeat(np.arange(len(texts)), count)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * step
    length = np.minimum(WINDOW, size[owner] - start)
    order = np.argsort(-length, kind="stable")
    found: dict[int, list] = {}
    for i in range(0, len(order), 1024):
        rows = order[i : i + 1024]
        at = np.arange(length[rows[0]])[:, None]
        words = np.where(at < length[rows], codes[offset[owner[rows]] + start[rows] + at], PAD)
        for row, tags, score in zip(*[x if x.ndim == 1 else x.T for x in net.decode(words)], strict=True):
            row = rows[row]
            first, last = int(start[row]), int(length[row])
            for kind, a, b, value in _window_spans(tags, score):
                cut = (a == 0 and first > 0) or (b == last and first + last < size[owner[row]])
                found.setdefault(int(owner[row]), []).append((kind, first + a, first + b, value, cut))
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for text, spans in found.items():
        named = [(PATTERN_KINDS[kind - 2], a, b) for kind, a, b in reconcile(spans)]
        out[text] = [s for s in named if _plausible(s[0], texts[text][s[1] : s[2]])]
    return out


def scan(texts: list[str | None], net: Tagger | None) -> list[list[tuple[str, int, int]]]:
    """All spans of each text, by start and kind; the network adds only where patterns found nothing."""
    known = [by_pattern(t) if t else [] for t in texts]
    first = 0
    while net is not None and first < len(texts):
        last, total = first, 0
        while last < len(texts) and (last == first or total + len(texts[last] or "") <= SLICE):
            total += len(texts[last] or "")
            last += 1
        for i, spans in enumerate(by_network([t or "" for t in texts[first:last]], net), first):
            taken = list(known[i])
            known[i] += [(f"likely_{kind}", a, b) for kind, a, b in spans if not any(x < b and a < y for _, x, y in taken)]
        first = last
    return [sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))) for spans in known]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``spans``.

    Spans are structs of ``kind``, ``start`` and ``end`` (code points, end
    exclusive).  The network is trained on what patterns find in ``docs``; its
    own finds are of the kinds ``likely_email`` and so on.  Null and empty texts
    have no spans, repeated rows have the same, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in scan(batch.column("text").to_pylist(), shared.value)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in brackets; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs))

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        given = [None if t is None or t != t else t for t in texts]
        return pd.Series([t and _redact(t, spans) for t, spans in zip(given, scan(given, shared.value), strict=True)], dtype=object)

    return docs.withColumn("text", redacted("text"))


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.removeprefix('likely_')}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
