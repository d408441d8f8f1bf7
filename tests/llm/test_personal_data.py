"""Personal data by patterns and by the network.  All names, addresses and numbers are made up for the tests."""

import random
import re

import numpy as np
import pytest

from clickwell.llm import personal_data as pd
from clickwell.llm.sequence_tagger import PAD, Tagger, symbols


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_search(text):
    """The four patterns as they are usually written, with no shortcuts."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern in (("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (10 <= len(digits) <= 15) if kind == "phone" else (14 <= len(digits) <= 19 and _luhn(digits)):
                out.append((kind, *m.span()))
    return sorted(out)


def test_patterns_match_a_plain_search():
    rng = random.Random(1)
    pieces = ["a", "b-c", "@", ".", "..", "x.y", " ", "-", "+", "(", ")", "é", "٣", "_", "%", "0", "25", "256", "00012", "4111111111111111", "1.2.3.4", "555", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 16)))
        assert sorted(pd.by_pattern(text)) == _plain_search(text), text
    assert pd.by_pattern("7" * 300_000 + "@" * 1000 + "1.." * 1000) == []


def _card(rng):
    digits = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(digits + c for c in "0123456789" if _luhn(digits + c))


def _texts(n, seed):
    """Texts of random words, each with one piece of personal data and a number that is none."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = ["".join(rng.choice("aeionrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(5, 120))]
        data = [f"{words[0]}.{rng.randrange(99)}@{words[1]}.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)), _card(rng), f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"]
        words.insert(rng.randrange(len(words)), data[i % 4])
        words.insert(rng.randrange(len(words)), str(rng.randrange(100_000)))
        out.append(" ".join(words))
    return out


def test_the_network_adds_what_patterns_miss(spark):
    rng = random.Random(5)
    cards = [_card(rng) for _ in range(2)]
    phone = "+1 (555) 555-0142"
    extra = [f"nora {phone} 12.34.56.78 tea", f"roast {cards[0]} {cards[1]} stone", "no data in 2024, or 17.50 of it", "", None, "ten " * 5000 + phone]
    texts = _texts(800, 2) + extra
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(801, extra[1], "x"), (None, extra[0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {}
    for r in pd.find_personal_data(docs).collect():
        found.setdefault(r.doc_id, []).append([tuple(s) for s in r.spans])
    assert len(found) == 807 and len(found[801]) == 2 and found[801][0] == found[801][1]
    assert found[800] == found[None] == [[("likely_phone", 5, 22), ("ip", 23, 34)]]
    assert found[801][0] == [("likely_card", 6, 22), ("likely_card", 23, 39)]
    assert found[802] == found[803] == found[804] == [[]] and found[805] == [[("phone", 20000, 20017)]]
    for i in range(800):
        assert sorted(s for s in found[i][0] if not s[0].startswith("likely")) == _plain_search(texts[i])
    added = [texts[i][a:b] for i in range(800) for kind, a, b in found[i][0] if kind.startswith("likely")]
    planted = re.compile(r"4[0-9]{15}|\+1 \([0-9]{3}\) 555-[0-9]{4}")  # a number right behind hides these from the patterns
    assert sum(planted.fullmatch(t) is None for t in added) <= 2, added
    clean = {r.doc_id: r.text for r in pd.redact_personal_data(docs.where("doc_id >= 800 and doc_id <> 801")).collect()}
    assert clean[802] == extra[2] and clean[804] is None and clean[803] == ""


def test_held_out_spans_are_found_by_the_network_alone(spark):
    docs = spark.createDataFrame(list(enumerate(_texts(800, 3))), "doc_id long, text string")
    net, held = pd.learn(docs), _texts(200, 4)
    known = [pd.by_pattern(t) for t in held]
    hits = sum(span in found for found, spans in zip(pd.by_network(held, net), known, strict=True) for span in spans)
    assert hits >= 0.9 * sum(map(len, known))
    one_by_one = [pd.by_network([t], net)[0] for t in held]
    assert one_by_one == pd.by_network(held, net)  # neighbours in a batch change nothing


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "plain words"), (2, None)], "doc_id long, text string")
    assert pd.learn(docs) is None and pd.learn(docs.limit(0)) is None
    assert [r.spans for r in pd.find_personal_data(docs).collect()] == [[], []] and pd.find_personal_data(docs.limit(0)).count() == 0


def test_spans_of_neighbouring_windows():
    assert pd.reconcile([(2, 0, 10, 5.0, True), (2, 4, 20, 6.0, True), (3, 18, 25, 1.0, False), (3, 20, 30, 4.0, False)]) == [(2, 0, 20), (3, 20, 30)]


def test_gradients_and_decoding():
    rng, net = np.random.default_rng(1), Tagger(4)
    words, tags = rng.integers(0, 100, (7, 3)), rng.integers(0, 4, (7, 3))
    words[5:, 2] = PAD
    _, grad = net.gradients(words, tags)
    for name, g in grad.items():
        at = (1, int(words[0, 0])) if name.endswith("_in") else (1, 0)
        before, losses = net.weights[name][at], []
        for step in (1e-2, -1e-2):
            net.weights[name][at] = before + step
            losses.append(net.gradients(words, tags)[0])
        net.weights[name][at] = before
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(g[at], rel=3e-2, abs=2e-3)
    short = words[:4, :2]
    scores = net.emissions(net.states(short)[0])
    moves = net.weights["transitions"]
    found, best, _ = net.decode(short)
    for n in range(2):
        paths = np.stack(np.meshgrid(*[range(4)] * 4, indexing="ij"), -1).reshape(-1, 4)
        value = sum(scores[t, paths[:, t], n] for t in range(4)) + sum(moves[paths[:, t], paths[:, t + 1]] for t in range(3))
        want = paths[value.argmax()].tolist()
        assert want == (best[:, found.tolist().index(n)].tolist() if n in found else [0] * 4)
    assert symbols("aé\n").tolist() == [97, 128, 10]
