"""Find credentials in texts: known forms by pattern, others because they look random.

Long strings of letters and digits get a battery of randomness tests in the
alphabet of their inferred encoding: chi-squared uniformity of its characters
and of groups of them, runs of letters and digits, and serial correlation.  Ordinary names fail them,
but among millions some pass by chance.  So each result is compared with names
of the same encoding and length that are made of ordinary words, and the
Benjamini-Hochberg procedure bounds the share of such names among the reported
strings, for each encoding and length class apart.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that are tested for randomness.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

DIGITS, UPPER, SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets in the order in which they are tried; a secret has digits and letters.
ENCODINGS = {"hex": DIGITS + "abcdef", "HEX": DIGITS + "ABCDEF", "base32": UPPER + "234567", "base36": SMALL + DIGITS, "BASE36": UPPER + DIGITS, "base64": UPPER + SMALL + DIGITS + "+/", "base64url": UPPER + SMALL + DIGITS + "-_"}
_VALUES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ENCODINGS.items()}
#: Share of ordinary names among the strings that are reported as random.
FALSE_REPORTS = 0.01
#: p-values are counted in steps of a tenth of a power of ten, down to 1e-30.
STEPS = 300
#: Words of ordinary names, which long identifiers and addresses are made of.
WORDS = """access account action active address admin archive article batch benchmark billing branch browser build
calendar category channel chapter client cluster comment community company config connection content control
country customer data database default delivery department description design detail device digital direct document
download education electronic email engine entry error european event example export feature feedback field file filter
final finance format forum function gallery general global graph group guide handbook health history holiday image import
index information input install international inventory invoice issue journal kernel keyboard language latest layout
library license list local location machine magazine manager market master media meeting member memory message method
mobile model module monitor music national network news notes number object office online open operation option order
output overview package page parameter partner password payment performance personal photo physical picture platform
player policy portal position post price print private process product profile program project property protocol public
quality query question random record reference region release remote report request research resource response result
review room sample schedule school science screen script search section secure security selection server service session
setting shared simple social software solution source special standard station status storage store street string
student style subject summary support survey symbol system table target team technical template test text theme ticket
time title tool topic tracking traffic training transfer travel tutorial university update upload user utility value
vehicle version video view visitor volume warehouse water weather website welcome window winter wireless workspace
world writer xylophone yellow youth zone zoology""".split()


def _kind_shares(letters: str) -> dict[str, float]:
    return {kind: sum(test(c) for c in letters) / len(letters) for kind, test in (("digit", str.isdigit), ("upper", str.isupper), ("lower", str.islower))}


_SHARES = {name: _kind_shares(letters) for name, letters in ENCODINGS.items()}
#: Letters of which words have more than random strings do, by group; all other characters are the third group.
GROUPS = {c: group for group, letters in enumerate(("aeiou", "lnrst")) for c in letters + letters.upper()}
_EXPECTED = {name: [sum(GROUPS.get(c, 2) == g for c in letters) / len(letters) for g in range(3)] for name, letters in ENCODINGS.items()}


def randomness(text: str) -> tuple[str, float] | None:
    """Inferred encoding and length class of a string, and the probability that a random one tests worse.

    None if no encoding fits, or the string lacks digits or letters.
    """
    if not any(c.isdigit() for c in text) or not any(c.isalpha() for c in text):
        return None
    letters = set(text)
    name = next((n for n, values in _VALUES.items() if letters <= values.keys()), None)
    if name is None:
        return None
    size, n = len(ENCODINGS[name]), len(text)
    chi = size / n * sum(text.count(c) ** 2 for c in letters) - n
    # Wilson and Hilferty's cube root makes the statistic nearly normal
    free = size - 1
    uniform = math.erfc(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(4 / (9 * free))) / 2
    groups = [0] * 3
    for c in text:
        groups[GROUPS.get(c, 2)] += 1
    even = math.exp(-sum((seen - n * p) ** 2 / (n * p) for seen, p in zip(groups, _EXPECTED[name], strict=True) if p) / 2)  # two degrees of freedom
    kinds = ["digit" if c.isdigit() else "upper" if c.isupper() else "lower" if c.islower() else "sign" for c in text]
    shares = [*_SHARES[name].values(), 1 - sum(_SHARES[name].values())]
    square, cube = sum(p * p for p in shares), sum(p**3 for p in shares)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    spread = math.sqrt((n - 1) * square * (1 - square) + 2 * (n - 2) * (cube - square * square))
    runs = math.erfc(((n - 1) * (1 - square) - changes) / spread / math.sqrt(2)) / 2
    x = [_VALUES[name][c] for c in text]
    middle = sum(x) / n
    power = sum((v - middle) ** 2 for v in x)
    serial = sum((a - middle) * (b - middle) for a, b in zip(x, x[1:], strict=False)) / power if power else 1.0
    correlation = math.erfc(abs(serial + 1 / n) * math.sqrt(n) / math.sqrt(2))
    return f"{name}:{min(n.bit_length(), 10)}", min(1.0, 4 * min(uniform, even, runs, correlation))


def _step(p: float) -> int:
    return min(STEPS, int(-10 * math.log10(max(p, 1e-300))))


def ordinary_name(rng: random.Random) -> str:
    """A long name as people make them: words and numbers, joined by signs or by capital letters."""
    parts = [rng.choice(WORDS) for _ in range(rng.choice((2, 3, 3, 4, 4, 5, 6, 8, 12)))]
    for _ in range(rng.choice((1, 1, 2, 3))):
        parts.insert(rng.randint(1, len(parts)), str(rng.randrange(10 ** rng.choice((1, 1, 2, 4, 4, 8)))))
    style = rng.randrange(4)
    if style == 0:
        parts = [p.capitalize() for p in parts]
    name = rng.choice(("", "", "-", "_", "/") if style else ("", "", "-")).join(parts)
    return name.upper() if style == 1 else name


@lru_cache(maxsize=1)
def _ordinary_steps() -> dict[str, list[int]]:
    """Results of 40,000 ordinary names by encoding and length class, and under "" those of all."""
    rng, steps = random.Random(11), {"": []}
    for _ in range(40_000):
        name = ordinary_name(rng)
        if CANDIDATE.fullmatch(name) and (r := randomness(name)):
            steps.setdefault(r[0], []).append(_step(r[1]))
            steps[""].append(_step(r[1]))
    return {k: sorted(v) for k, v in steps.items() if len(v) >= 300}


def _known(text: str) -> list[tuple[str, int, int]]:
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def _tested(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, str, int]]:
    """Strings that touch no known span, as (start, end, class, step)."""
    found = []
    for m in CANDIDATE.finditer(text):
        if not any(a < m.end() and m.start() < b for _, a, b in known) and (r := randomness(m[0])):
            found.append((*m.span(), r[0], _step(r[1])))
    return found


def reporting_levels(docs: DataFrame) -> dict[str, int]:
    """For each encoding and length class, the last step of the p-value at which strings are reported.

    Counts over all texts; the result has at most one entry for each class.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t for text in batch.column("text").to_pylist() if text for t in _tested(text, _known(text))]
            yield pa.record_batch({"class": pa.array([t[2] for t in found], pa.string()), "step": pa.array([t[3] for t in found], pa.int32())})

    rows = docs.select("text").mapInArrow(count, "class string, step int").groupBy("class", "step").count().collect()
    counts: dict[str, list[int]] = {}
    for row in rows:
        counts.setdefault(row["class"], [0] * (STEPS + 1))[row["step"]] = row["count"]
    levels = {}
    for name, steps in counts.items():
        ordinary = _ordinary_steps().get(name) or _ordinary_steps()[""]
        total, above = sum(steps), 0
        for step in range(STEPS + 1):  # from the most random down
            above += steps[step]
            by_chance = (1 + bisect_right(ordinary, step)) / (1 + len(ordinary))
            if above and by_chance * total <= FALSE_REPORTS * above:
                levels[name] = step
    return levels


def scan(text: str | None, levels: dict[str, int]) -> list[tuple[str, int, int]]:
    """Spans of one text as (kind, start, end) in code points, by start and kind."""
    if not text:
        return []
    spans = _known(text)
    spans += [("random", start, end) for start, end, name, step in _tested(text, spans) if step <= levels.get(name, -1)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``spans``.

    Spans are structs of ``kind``, ``start`` and ``end`` (code points, end
    exclusive).  Kinds: ``assign`` (a name such as password with its value),
    ``access`` (cloud access keys), ``hex`` (24 or more hexadecimal digits) and
    ``random`` (strings that pass as random and touch no other span).  Null and
    empty texts have no spans.  Other columns are ignored.
    """
    levels = reporting_levels(docs)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scan(text, levels)] for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets; null texts stay null."""
    levels = reporting_levels(docs)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _redact(text, scan(text, levels)) if text else text)

    return docs.withColumn("text", redacted("text"))


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
