"""Manifests against a tree built in plain Python.  All documents are made up for the tests."""

import hashlib

import pytest

from clickwell.llm.merkle import build_manifest, verify

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    doc_id, text, lang, source, n_chars, _ = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _hash(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _tree(nodes):
    """Root of some hashes, and the siblings of each from the bottom up."""
    groups, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for at, members in enumerate(groups):
            first = at - at % 3
            run = nodes[first : first + 3]
            for i in members:
                proofs[i].append(("".join(run[: at - first]), "".join(run[at - first + 1 :])))
        nodes = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        groups = [sum(groups[i : i + 3], []) for i in range(0, len(groups), 3)]
    return nodes[0], proofs


def _expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted([r for r in rows if r[3] == source], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((own, *_tree([_leaf(r) for r in own])))
    root, upper = _tree([t[1] for t in trees])
    return sorted((str(r[0]), _leaf(r), sub, root, proof + up) for (own, sub, proofs), up in zip(trees, upper, strict=True) for r, proof in zip(own, proofs, strict=True))


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 4, "": 1, "a": 28, "b": 3, "ä": 2, "Z": 10}
    out = [(100 * k + i, f"text {i}\n{k}", "en", source, i, 1) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    return out + [(9000, None, None, "a", None, None), (9001, "", "de", "b", 0, 2), (None, "no id", "en", "b", 5, 0), (9001, "", "de", "b", 0, 2), (9001, "other", "de", "b", 0, 2)]


def test_manifest_equals_a_tree_in_plain_python(spark, rows):
    got = build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got) == _expected(rows)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_few_documents(spark, rows, count):
    got = build_manifest(spark.createDataFrame(rows[:count], SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got) == (_expected(rows[:count]) if count else [])


def test_changed_and_missing_documents_fail(spark, rows):
    unique = [r for r in rows if r[0] != 9001]
    manifest = build_manifest(spark.createDataFrame(unique, SCHEMA))
    received = [(r[0], "changed", *r[2:]) if r[0] == 203 else r for r in unique if r[0] != 204]
    got = {r.doc_id: r for r in verify(manifest, spark.createDataFrame(received, SCHEMA)).collect()}
    assert len(got) == len(unique) and {i for i, r in got.items() if not r.verified} == {203, 204}
    assert got[203].folded_root and got[204].folded_root is None and got[None].folded_root == got[None].root
