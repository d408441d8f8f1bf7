"""Word models against a plain count of every n-gram, and what they say of texts.  All texts are made up for the tests."""

import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickwell.llm import ngrams
from clickwell.llm.quality import classify_quality, compare_with_target
from clickwell.llm.textarrays import SPACED, text_slices


def trigrams(text):
    words = ["", "", *(text or "").lower().split()]
    return list(zip(words, words[1:], words[2:], strict=False))


def plain_model(texts):
    """Probability of a trigram's last word, from dictionaries of counts."""
    levels = {3: Counter(g for text in texts for g in trigrams(text))}
    for size in (2, 1):
        levels[size] = Counter(g[1:] for g in levels[size + 1])
    cuts, after = {}, {}
    for size, level in levels.items():
        n = {i: max(1, sum(c == i for c in level.values())) for i in (1, 2, 3, 4)}
        share = n[1] / (n[1] + 2 * n[2])
        cuts[size] = {i: min(max(i - (i + 1) * share * n[i + 1] / n[i], 0.1), i - 0.05) for i in (1, 2, 3)}
        after[size] = defaultdict(list)
        for gram, count in level.items():
            after[size][gram[:-1]].append(count)

    def p(gram):
        if not gram:
            return 2.0**-ngrams.WORD_BITS
        size, lower = len(gram), p(gram[1:])
        seen = after[size].get(gram[:-1])
        if not seen:
            return lower
        count = levels[size][gram]
        rest = sum(cuts[size][min(c, 3)] for c in seen)
        return (count - (cuts[size][min(count, 3)] if count else 0) + rest * lower) / sum(seen)

    return p


def test_losses_equal_those_of_a_plain_model(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)]
    symbols = ngrams.symbols(next(text_slices(pa.array([" ".join(vocabulary)]))).words(SPACED).hashes())
    assert len(np.unique(symbols)) == 30  # no two of these words share a symbol
    texts = [" ".join(rng.choices(vocabulary[:25], weights=range(1, 26), k=rng.randint(1, 60))) for _ in range(60)]
    others = [" ".join(rng.choices(vocabulary, k=20)).upper() for _ in range(20)] + [texts[0], texts[0], None, "", " \n"]
    corpus = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(others)], "doc_id long, text string, bits double")
    for name, counted, model in (("other", corpus, plain_model(texts)), ("own", docs, plain_model(others))):
        for row in ngrams.mean_losses(docs, {name: counted}, 3).collect():
            found = trigrams(others[row.doc_id])
            assert row.n_words == len(found)
            if found:
                assert row[name] == pytest.approx(-sum(math.log2(model(g)) for g in found) / len(found), rel=1e-5)
            else:
                assert row[name] is None


def test_losses_do_not_depend_on_how_ngrams_are_dealt(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 80)))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, "w1 w2"), (3, "w1 w2 w3"), (900, None)], "doc_id long, text string")
    corpora = {"other": docs.where("doc_id < 100"), "own": docs}

    def losses():
        return sorted((r.doc_id or -1, r.n_words, round(r.other or 0, 4), round(r.own or 0, 4)) for r in ngrams.mean_losses(docs, corpora, 3).collect())

    expected = losses()
    monkeypatch.setattr(ngrams, "BUCKET_UNIT", 500)
    monkeypatch.setattr(ngrams, "SECTION", 700)
    found = losses()
    assert len(found) == 303
    assert all(a[:2] == b[:2] and a[2:] == pytest.approx(b[2:], abs=2e-4) for a, b in zip(found, expected, strict=True))


def test_ngrams_take_less_room_than_their_texts_when_sent(spark):
    rng = random.Random(4)
    texts = [" ".join(f"word{int(rng.paretovariate(0.8))}" for _ in range(400)) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    codes = spark.sparkContext.broadcast(ngrams._codes(ngrams._count_symbols(docs)))
    sent = ngrams._occurrences(docs, 3, codes, 4).selectExpr("sum(octet_length(grams) + octet_length(numbers))").first()[0]
    assert sent < 0.8 * sum(map(len, texts))


def test_tasks_hold_the_ngrams_of_little_text_at_once(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{rng.randint(1, 40)}" for _ in range(50))) for i in range(200)] + [(200, "w1 w2 " * 900), (201, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    marked = F.col("doc_id") % 3 == 0

    def losses(corpus):
        return {r.doc_id: r.bits or 0 for r in ngrams.mean_losses(docs, {"bits": corpus}, 3).collect()}

    expected = losses(docs.where(marked))
    monkeypatch.setattr(ngrams, "SENT_BYTES", 4000)
    assert losses(marked) == pytest.approx(expected, abs=2e-4)
    codes = spark.sparkContext.broadcast(ngrams._codes(ngrams._count_symbols(docs)))
    words = [len(ngrams._unpack_grams(r.grams)) for r in ngrams._occurrences(docs, 3, codes, 1).where("grams is not null").collect()]
    assert sum(words) == 200 * 50 + 1800 and sorted(words)[-2] <= 4000 / 3


def test_each_bucket_of_ngrams_has_a_task_of_its_own(spark):
    sent = spark.range(64).select((F.col("id") % 16).cast("int").alias("bucket"))
    tasks = ngrams._by_bucket(sent, 16).applyInArrow(lambda table: table.slice(0, 1), "bucket int").select(F.spark_partition_id()).collect()
    assert len(tasks) == len(set(tasks)) == 16


def test_counting_for_a_model_leaves_no_shuffle_files(spark):
    def files():
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {found.apply(i).getName() for i in range(found.size()) if found.apply(i).getName().startswith("shuffle_")}

    before = files()
    docs = spark.createDataFrame([(i, f"some words {i} of a text") for i in range(50)], "doc_id long, text string")
    losses = ngrams.mean_losses(docs, {"bits": docs}, 3)
    end = time.monotonic() + 20  # Spark removes them in the background
    while files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not files() - before
    assert losses.count() == 50


def test_quality_and_likeness_depend_on_the_order_of_words(spark):
    rng = random.Random(5)
    starts, ends = ["the cat sat", "a dog ran", "my horse stood", "one bird sang"], ["on the mat", "in the yard", "near a tree", "by the old house"]

    def text():
        return " and ".join(f"{rng.choice(starts)} {rng.choice(ends)}" for _ in range(12))

    def shuffled():
        words = text().split()
        return " ".join(rng.sample(words, len(words)))

    rows = [(i, text(), "en") for i in range(600)] + [(i, shuffled(), "en") for i in range(600, 630)]
    odd = [(700, None, "en"), (701, "", None), (702, rows[0][1], None), (0, rows[0][1], "en")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(500)] + [(600, 0), (601, None)], "doc_id long, quality int")
    judged = classify_quality(docs, labels).collect()
    kept = {r.doc_id: r.kept for r in judged}
    assert len(judged) == len(rows) + len(odd)
    assert sum(kept[i] for i in range(500, 600)) >= 90 and not any(kept[i] for i in range(600, 630))
    assert kept[702] and not kept[700] and not kept[701]
    assert all(r.kept for r in classify_quality(docs, labels.limit(0)).where("perplexity is not null").collect())
    target = docs.where("doc_id < 500")
    score = {r.doc_id: r.score for r in compare_with_target(docs, target).collect()}
    assert max(score[i] for i in range(600)) < min(score[i] for i in range(600, 630)) and score[700] is None
    assert compare_with_target(docs.limit(0), target).count() == classify_quality(docs.limit(0), labels).count() == 0
