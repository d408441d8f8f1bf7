"""Tokens, benchmark hits, secrets, models and vector search.  Texts, keys and labels are made up for the tests."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickwell.llm import secrets, toxicity
from clickwell.llm.byte_pairs import encode_and_decode
from clickwell.llm.decontamination import find_contamination
from clickwell.llm.textarrays import text_slices
from clickwell.llm.vector_search import quantized, top_products


def test_tokens_equal_those_of_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    pieces = [" ", "  ", "\n", "'s", "'ll", "the", "<|endoftext|>", "é", "　", "\x1c", "١", "²", "😀", "a", "Z", "9"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for _ in range(300)] + ["x" * 3000, None, ""]
    for row in encode_and_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == want and row.n_tokens == len(want)
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_contamination_matches_a_search_for_every_window(spark):
    rng = random.Random(5)
    item = [f"w{rng.randrange(50)}" for _ in range(40)]
    items = [(1, " ".join(item)), (2, "Short item"), (3, None), (4, "..."), (None, "lone")]
    texts = [" ".join(item[5:15]), " ".join(item[5:14]), "x, SHORT-item! " + " ".join(item).upper(), "short", "", None, "a lone b", " ".join(item * 3)]

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())

    want = {}
    for i, text in enumerate(texts):
        w, found = words(text), set()
        hit = [False] * len(w)
        for name, other in items:
            o = words(other)
            n = min(10, len(o))
            windows = {tuple(o[k : k + n]) for k in range(len(o) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    found.add("null" if name is None else str(name))
                    hit[k : k + n] = [True] * n
        want[i] = (len(w), sum(hit), sorted(found))
    got = find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in got.collect()} == want


def test_secrets_are_found_and_redacted(spark):
    rng = random.Random(6)
    random_key = "".join(rng.choice(secrets.ENCODINGS["base64"][:62]) for _ in range(40))
    texts = ["API_Key: 'abcdef' x", "secret: token: abc123456", "AKIA" + "Z9" * 8, "AKIAZ9", "0123456789abcdef01234567", f"see {random_key} here", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1B", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert got[0] == [("assign", 0, 16)] and got[1] == [] and got[2] == [("access", 0, 20)] and got[3] == []
    assert got[4] == [("hex", 0, 24)] and got[5] == [("random", 4, 44)] and got[7] == got[8] == []
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[0] == "[assign]' x" and clean[5] == "see [random] here" and clean[7] is None


NAMES = """electroencephalograph2 release-notes-version-3-2-1 getUserAccountBalanceById2 2024-05-13-meeting-notes-final
IMG_20240513_142233_Burst com/example/service/v2/Impl covid19-vaccination-statistics windows-server-2019-datacenter
iso-8859-1-encoding-table linux-headers-5-15-0-generic Donaudampfschifffahrt1234 chapter10section4paragraph2
MAX_BUFFER_SIZE_IN_BYTES_64 intercontinental-ballistic-7""".split()


def test_ordinary_names_are_no_secrets(spark):
    rng = random.Random(9)
    keys = ["".join(rng.choice(secrets.ENCODINGS[e]) for _ in range(n)) for e, n in (("base64", 40), ("base64url", 32), ("base36", 32)) for _ in range(100)]
    names = NAMES * 10 + [secrets.ordinary_name(rng) for _ in range(1000)]
    texts = [f"see {x} here" for x in names + keys]
    found = {r.doc_id for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect() if r.spans}
    assert not found & set(range(len(NAMES) * 10))
    assert len([i for i in found if i < len(names)]) <= 5  # about one in a hundred of what is reported
    assert len([i for i in found if i >= len(names)]) >= 0.95 * len(keys)
    alone = secrets.redact_secrets(spark.createDataFrame(list(enumerate(NAMES)), "doc_id long, text string"))
    assert sorted(r.text for r in alone.collect()) == sorted(NAMES)


def test_network_gradients_match_differences():
    rng, net = np.random.default_rng(1), toxicity.Network()
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    vectors = np.vstack([rng.normal(size=(5, toxicity.WIDTH)), np.zeros((1, toxicity.WIDTH))])
    table = rng.integers(-1, 5, (3, toxicity.WINDOW))
    _, saved = net.forward(vectors, table)
    grad, _ = net.gradients(vectors, table, np.ones(3), saved)
    for name in ("right_in", "left_state", "right_state", "attention", "out", "left_bias"):
        weight, at = net.weights[name], tuple(0 for _ in net.weights[name].shape)
        before = weight[at]
        sums = []
        for step in (1e-2, -1e-2):
            weight[at] = before + step
            sums.append(net.forward(vectors, table)[0].sum())
        weight[at] = before
        assert (sums[0] - sums[1]) / 2e-2 == pytest.approx(grad[name][at], rel=2e-2, abs=2e-3)


def test_a_phrase_scores_the_same_at_every_offset():
    rng, net = np.random.default_rng(2), toxicity.Network()
    phrases = [" ".join(f"w{x}" for x in rng.integers(0, 500, toxicity.WINDOW)) for _ in range(300)]

    def worst(texts):
        return np.concatenate([net.worst(part) for part in text_slices(pa.array(texts))])

    alone = worst(phrases)
    phrase, highest = phrases[alone.argmax()], alone.max()
    assert (worst(["so " * k + phrase + " so" * 20 for k in range(30)]) >= highest - 1e-5).all()
    windows = toxicity.windows_of(next(text_slices(pa.array([*phrases, "short text", None, "so " * 3000]))))
    vectors = net.embed(windows.words, windows.trigrams, windows.starts)
    assert net.scores(windows) == pytest.approx(net.forward(vectors, windows.table(slice(None)))[0], abs=1e-4)


def test_held_out_toxicity(spark):
    rng = random.Random(7)
    plain = ["".join(rng.choice("aeioulnrst") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 80))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["badword", "uglyword"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_on(docs, docs)).withColumn("held_out", toxicity.held_out(F.col("doc_id"))).collect()
    held = [r for r in scored if r.held_out and r.toxic is not None]
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held) >= 0.9 * len(held) > 50
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 402


def test_top_products_are_exact(spark):
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(size=(900, 12)), np.ones((300, 12)) * 0.3])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [None] * 12), (5040, [float("nan")] * 12)]
    vectors = quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = np.floor(64 * x).astype(np.int64)
    want = set()
    for q in range(0, len(x), 20):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:20]
        want |= {(q, rank + 1, int(i), int(score[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in top_products(vectors, vectors.where("vec_id % 20 = 0")).collect()} == want
    assert top_products(vectors.limit(0), vectors).count() == 0
