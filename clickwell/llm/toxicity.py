"""Score texts for toxicity with a small bidirectional recurrent network.

A word enters the network as the sum of an embedding of the word and the mean
of embeddings of its three-letter strings, so that new and disguised words
resemble known ones.  A gated recurrent layer reads each window of words in
both directions, attention weighs its states, and the weighted state gives the
window's score.  A document is as toxic as its worst window.

Training takes a bounded sample and runs in numpy where the job starts.
Scoring runs in Spark tasks over all windows of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.llm.textarrays import ALPHANUMERIC, Texts, mix, text_slices

#: Words in a window; one starts at each word that has as many from there on.
WINDOW = 16
#: Embeddings of words and of three-letter strings, their length, and recurrent units for each direction.
WORDS, TRIGRAMS, WIDTH, UNITS = 1 << 14, 1 << 12, 16, 8
#: Most labelled documents of each class that are used for training.
SAMPLE = 1000
#: Longest text, in characters, that is used for training.
LONGEST = 50_000
#: Windows that are scored at once.
BATCH = 4096


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, of which no labels are learned."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


@dataclass
class Windows:
    """All windows of some texts, as places in one array of words; only those in use are written out."""

    words: np.ndarray  # embedding of each distinct word
    trigrams: np.ndarray  # embeddings of the trigrams of all distinct words
    starts: np.ndarray  # first trigram of each distinct word
    text: np.ndarray  # distinct word at each place, and one more at the end
    begin: np.ndarray  # place of the first word of each window
    row: np.ndarray  # document of each window
    ends: np.ndarray  # place behind the last word of each document

    def table(self, chosen: np.ndarray | slice) -> np.ndarray:
        """Distinct word at each position of some windows, -1 behind the end of a text."""
        position = self.begin[chosen, None] + np.arange(WINDOW, dtype=np.int32)
        inside = position < self.ends[self.row[chosen], None]
        return np.where(inside, self.text[np.minimum(position, len(self.text) - 1)], np.int32(-1))


def windows_of(texts: Texts) -> Windows:
    words = texts.words(ALPHANUMERIC, lower=True)
    hashes, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
    start, size = words.start[first], words.end[first] - words.start[first]
    count = size + 2  # trigrams of the word with a space on both sides
    owner = np.repeat(np.arange(len(size)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) - 2
    letters = np.zeros((3, len(owner)), dtype=np.uint64)
    for k in range(3):
        inside = (at + k >= 0) & (at + k < size[owner])
        letters[k, inside] = words.data[(start[owner] + at + k)[inside]]
    trigrams = (mix(letters[0] << np.uint64(16) | letters[1] << np.uint64(8) | letters[2]) % np.uint64(TRIGRAMS)).astype(np.int64)
    n = np.diff(words.offsets)
    windows = np.maximum(1, n - WINDOW + 1)
    row = np.repeat(np.arange(len(n), dtype=np.int32), windows)
    begin = words.offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows))
    return Windows((hashes % np.uint64(WORDS)).astype(np.int64), trigrams, np.cumsum(count) - count, np.append(word, 0).astype(np.int32), begin.astype(np.int32), row, words.offsets[1:].astype(np.int32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(x * np.float32(0.5))
    x *= np.float32(0.5)
    x += np.float32(0.5)
    return x


def _sum_rows(n: int, index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` for each index below ``n``."""
    width = values.shape[1]
    flat = (index[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat, values.ravel(), n * width).reshape(n, width).astype(np.float32)


class Network:
    """Weights by name, with a forward and a backward pass for a batch of windows."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        shapes = {"word": (WORDS, WIDTH), "trigram": (TRIGRAMS, WIDTH), "attention": (2 * UNITS,), "out": (2 * UNITS,), "bias": (1,)}
        for side in ("right", "left"):
            shapes |= {f"{side}_in": (WIDTH, 3 * UNITS), f"{side}_state": (UNITS, 3 * UNITS), f"{side}_bias": (3 * UNITS,)}
        self.weights = {name: (rng.normal(size=shape) * (0.1 if name in ("word", "trigram") else 0.3)).astype(np.float32) for name, shape in shapes.items()}
        self.scale, self.shift = 1.0, 0.0

    def embed(self, words: np.ndarray, trigrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Input vector of each distinct word; one row of zeros at the end stands for no word."""
        w = self.weights
        out = np.zeros((len(words) + 1, WIDTH), dtype=np.float32)
        if len(words):
            size = np.diff(np.append(starts, len(trigrams)))
            out[:-1] = w["word"][words] + np.add.reduceat(w["trigram"][trigrams], starts, axis=0) / size[:, None].astype(np.float32)
        return out

    def forward(self, vectors: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score (a logit) of each window, and what the backward pass needs."""
        w, n, u = self.weights, len(table), UNITS
        states = np.empty((WINDOW, n, 2 * u), dtype=np.float32)
        kept = []
        for side, order in (("right", range(WINDOW)), ("left", range(WINDOW - 1, -1, -1))):
            inputs = vectors @ w[f"{side}_in"] + w[f"{side}_bias"]
            h, steps = np.zeros((n, u), dtype=np.float32), []
            for t in order:
                x, s = inputs[table[:, t]], h @ w[f"{side}_state"]
                gates = _sigmoid(x[:, : 2 * u] + s[:, : 2 * u])
                z, r = gates[:, :u], gates[:, u:]
                new = np.tanh(x[:, 2 * u :] + r * s[:, 2 * u :])
                steps.append((t, h, z, r, new, s[:, 2 * u :]))
                h = new + z * (h - new)
                states[t, :, slice(0, u) if side == "right" else slice(u, None)] = h
            kept.append((side, steps))
        score = np.where(table.T >= 0, states @ w["attention"], np.float32(-30))
        weight = np.exp(score - score.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        return pooled @ w["out"] + w["bias"], (states, weight, pooled, kept)

    def gradients(self, vectors: np.ndarray, table: np.ndarray, error: np.ndarray, saved: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights and of the input vectors, from the error of each score."""
        w, u = self.weights, UNITS
        states, weight, pooled, kept = saved
        grad = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        into = error[:, None] * w["out"]
        slope = weight * ((states - pooled) * into).sum(axis=2)
        grad["attention"] = np.einsum("tn,tnu->u", slope, states)
        d_states = weight[:, :, None] * into + slope[:, :, None] * w["attention"]
        d_vectors = np.zeros_like(vectors)
        for side, steps in kept:
            part = slice(0, u) if side == "right" else slice(u, None)
            d_state, d_in, d_bias = (np.zeros_like(w[f"{side}_{x}"]) for x in ("state", "in", "bias"))
            dh, d_inputs = np.zeros((len(table), u), dtype=np.float32), np.empty((WINDOW, len(table), WIDTH), dtype=np.float32)
            for t, h, z, r, new, s in reversed(steps):
                dh = dh + d_states[t, :, part]
                d_new = dh * (1 - z) * (1 - new * new)
                d_z, d_r = dh * (h - new) * z * (1 - z), d_new * s * r * (1 - r)
                d_x, d_s = np.concatenate([d_z, d_r, d_new], axis=1), np.concatenate([d_z, d_r, d_new * r], axis=1)
                d_state += h.T @ d_s
                d_in += vectors[table[:, t]].T @ d_x
                d_bias += d_x.sum(axis=0)
                d_inputs[t] = d_x @ w[f"{side}_in"].T
                dh = dh * z + d_s @ w[f"{side}_state"].T
            d_vectors += _sum_rows(len(vectors), table.T.ravel() % len(vectors), d_inputs.reshape(-1, WIDTH))
            grad |= {f"{side}_state": d_state, f"{side}_in": d_in, f"{side}_bias": d_bias}
        return grad, d_vectors[:-1]

    def scores(self, windows: Windows) -> np.ndarray:
        """The scores of ``forward`` for any number of windows; of each state, only its attention and its share of the score are kept."""
        w, u, out = self.weights, UNITS, np.empty(len(windows.row), dtype=np.float32)
        vectors = self.embed(windows.words, windows.trigrams, windows.starts)
        sides = []
        for side, order, part in (("right", range(WINDOW), slice(0, u)), ("left", range(WINDOW - 1, -1, -1), slice(u, None))):
            inputs, state = (vectors @ w[f"{side}_in"] + w[f"{side}_bias"]).T.copy(), w[f"{side}_state"].T.copy()
            inputs[: 2 * u] *= 0.5  # a sigmoid is a hyperbolic tangent of half the input
            state[: 2 * u] *= 0.5
            sides.append((order, inputs, state, np.stack([w["attention"][part], w["out"][part]])))
        for i in range(0, len(out), BATCH):
            words = np.ascontiguousarray(windows.table(slice(i, i + BATCH)).T)
            n = words.shape[1]
            read = np.zeros((WINDOW, 2, n), dtype=np.float32)
            x, s = np.empty((3 * u, n), dtype=np.float32), np.empty((3 * u, n), dtype=np.float32)
            for order, inputs, state, reader in sides:
                h = np.zeros((u, n), dtype=np.float32)
                for t in order:
                    np.take(inputs, words[t], axis=1, out=x, mode="wrap")  # -1, no word, is the last column
                    np.matmul(state, h, out=s)
                    gates, new, candidate = x[: 2 * u], x[2 * u :], s[2 * u :]
                    gates += s[: 2 * u]
                    np.tanh(gates, out=gates)
                    gates += 1
                    gates *= 0.5
                    candidate *= gates[u:]
                    new += candidate
                    np.tanh(new, out=new)
                    h -= new
                    h *= gates[:u]
                    h += new
                    read[t] += reader @ h
            weight = np.where(words >= 0, read[:, 0], np.float32(-30))
            weight = np.exp(weight - weight.max(axis=0))
            out[i : i + BATCH] = (weight * read[:, 1]).sum(axis=0) / weight.sum(axis=0) + w["bias"]
        return out

    def worst(self, texts: Texts) -> np.ndarray:
        """Highest score among the windows of each document."""
        windows = windows_of(texts)
        return np.maximum.reduceat(self.scores(windows), np.flatnonzero(np.diff(windows.row, prepend=-1)))

    def probability(self, texts: Texts) -> np.ndarray:
        return _sigmoid((self.scale * self.worst(texts) + self.shift).astype(np.float64))


def train(texts: list[str], toxic: list[int], rounds: int = 6, seed: int = 5) -> Network:
    """Fit a network on whole labelled texts.

    The first rounds take all windows of a toxic text for toxic; later ones
    only the one that scores highest, as most of such a text is harmless.
    """
    net, rng = Network(seed), np.random.default_rng(seed)
    label = np.array(toxic, dtype=np.float32)
    if len(set(toxic)) < 2:
        net.scale, net.shift = 0.0, 4.0 if toxic and toxic[0] else -4.0
        return net
    parts = list(text_slices(pa.array(texts, pa.large_string()), limit=1 << 30))[0]
    windows = windows_of(parts)
    words, trigrams, starts, row = windows.words, windows.trigrams, windows.starts, windows.row
    size = np.diff(np.append(starts, len(trigrams)))
    first = np.flatnonzero(np.diff(row, prepend=-1))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.weights.items()}
    step = 0
    for turn in range(rounds):
        if turn < 2:
            chosen = rng.choice(len(row), min(len(row), 30_000), replace=False)
        else:
            score = net.scores(windows)
            order = np.lexsort((-score, row))
            chosen = np.concatenate([order[first], rng.choice(np.flatnonzero(label[row] == 0), 4 * len(first))])
        rng.shuffle(chosen)
        for i in range(0, len(chosen), 256):
            batch = chosen[i : i + 256]
            used, local = np.unique(windows.table(batch), return_inverse=True)
            local = local.reshape(-1, WINDOW) - (used[0] < 0)
            used = used[used >= 0]
            own = size[used]
            grams = np.repeat(starts[used] - np.cumsum(own) + own, own) + np.arange(own.sum())
            vectors = net.embed(words[used], trigrams[grams], np.cumsum(own) - own)
            logit, saved = net.forward(vectors, local)
            grad, d_vectors = net.gradients(vectors, local, (_sigmoid(logit) - label[row[batch]]) / len(batch), saved)
            grad["word"] = _sum_rows(WORDS, words[used], d_vectors)
            grad["trigram"] = _sum_rows(TRIGRAMS, trigrams[grams], np.repeat(d_vectors / own[:, None], own, axis=0))
            step += 1
            for name, g in grad.items():  # Adam
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net.weights[name] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    worst = net.worst(parts).astype(np.float64)
    middle, spread = worst.mean(), worst.std() + 1e-9
    x, beta = np.stack([(worst - middle) / spread, np.ones(len(worst))], axis=1), np.zeros(2)
    for _ in range(25):  # logistic regression of the label on the worst window
        p = _sigmoid(x @ beta)
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), x.T @ (p - label) + 1e-2 * beta)
    net.scale, net.shift = float(beta[0] / spread), float(beta[1] - beta[0] * middle / spread)
    return net


def train_on(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on at most ``SAMPLE`` documents of each class that ``labels`` (``doc_id``, ``toxic``) marks, outside the held-out fifth.

    Texts of more than ``LONGEST`` characters are scored, but not learned from.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    some = [usable.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for c in (0, 1)]
    sample = some[0].unionByName(some[1])
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(F.char_length("text") <= LONGEST).orderBy("doc_id", "text").limit(4 * SAMPLE).collect()
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, network: Network, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name`` (0 to 1, the probability of being toxic) from all overlapping windows of ``text``.

    Null and empty texts are scored as a window without words.  Other columns
    pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    fields = [f for f in docs.schema.fields if f.name != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                part = batch.slice(texts.rows.start, len(texts.rows))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.probability(texts), pa.float64())], names=[*part.schema.names, name])

    columns = [f"`{f.name}`" for f in fields]
    schema = ", ".join(f"{column} {f.dataType.simpleString()}" for column, f in zip(columns, fields, strict=True))
    return docs.select(*columns).mapInArrow(run, f"{schema}, `{name}` double")
