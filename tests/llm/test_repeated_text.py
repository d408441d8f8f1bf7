"""Repeated strings, passages and near-duplicates against brute force.  All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest

from clickwell.llm import byte_pairs, repeated_bytes
from clickwell.llm.near_duplicates import near_duplicates
from clickwell.llm.repeated_bytes import remove_repeated_strings
from clickwell.llm.repeated_words import remove_repeated_passages

SPACED = re.compile("[^\x20\x09-\x0d]+")


def corpus():
    """Copies, near copies, shared passages, loops, odd characters, blanks and nulls."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeé ñ") for _ in range(rng.randint(2, 9))).strip() or "x" for _ in range(400)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, base = words(60), words(300)
    rows = [" ".join(words(rng.randint(1, 200)) + passage * (i % 3) + words(20)) for i in range(30)]
    for i in range(12):
        copy = list(base)
        for _ in range(i):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append(" ".join(copy))
    rows += ["ab" * 400, "ab" * 150, "one two", "one two", "One\ttwo ", "", " \n", None, "x" * 99, "x" * 101, "\0" * 250]
    return [(i, text, None) for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id long, text string, bucket string").repartition(5)


def without_earlier_strings(rows):
    """Sizes, removed bytes, removed runs and what is left, from a set of all strings seen."""
    seen, want = set(), {}
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        want[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return want


def test_strings_seen_earlier_are_removed(docs):
    want = without_earlier_strings(corpus())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs).collect()}
    assert got == want
    assert sum(x[1] for x in want.values()) > 1000


def test_a_short_string_that_thousands_of_documents_share(spark):
    rng = random.Random(8)
    line = "".join(rng.choice("abcdefgh ") for _ in range(60))
    ends = ["".join(rng.choice("xyz") for _ in range(60)) for _ in range(3000)]
    rows = [(i, f"{rng.random():.15f}{rng.random():.15f}{line}{rng.choice(ends)}", None) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string").repartition(3)
    want = without_earlier_strings(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs).collect()} == want
    assert sum(x[1] > 0 for x in want.values()) > 5000


def test_merged_runs_are_sorted_and_know_shared_prefixes():
    rng = random.Random(1)
    runs = [sorted("".join(rng.choice("ab") for _ in range(rng.randint(1, 9))).encode() for _ in range(n)) for n in (40, 0, 7, 25, 1)]

    def coded(run):
        last = b""
        for x in run:
            yield repeated_bytes._common(last, x, 0), x
            last = x

    at, out = [0] * len(runs), []
    for run, shared, suffix in repeated_bytes.merge_runs([coded(r) for r in runs]):
        x = runs[run][at[run]]
        at[run] += 1
        assert suffix == x
        if out:
            assert shared == repeated_bytes._common(out[-1], x, 0)
        out.append(x)
    assert out == sorted(x for run in runs for x in run)


def test_repeated_passages_are_removed(docs):
    texts = {i: SPACED.findall(text or "") for i, text, _ in corpus()}
    count = Counter(tuple(w[k : k + 35]) for w in texts.values() for k in range(len(w) - 34))
    want = {}
    for i, w in texts.items():
        gone = [False] * len(w)
        for k in range(len(w) - 34):
            if count[tuple(w[k : k + 35])] > 1:
                gone[k : k + 35] = [True] * 35
        kept = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        want[i] = (len(w), sum(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(docs).collect()} == want


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text, _ in corpus():
        w = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, shingle=4).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(set(root.values())) < len(root) - 5


@pytest.mark.parametrize("job", [remove_repeated_strings, remove_repeated_passages, near_duplicates])
def test_empty_tables_and_null_ids(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = job(spark.createDataFrame([(None, "a b c " * 40), (None, None), (4, "a b c " * 40), (4, "a b c " * 40)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in rows if r.doc_id) == [(False, 4), (False, 4)] and len(rows) == 4


def test_visible_bytes_stand_for_themselves():
    characters = byte_pairs.byte_characters()
    assert len(set(characters)) == 256 and characters[ord("a")] == "a" and characters[32] == "Ġ"
