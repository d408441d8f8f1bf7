"""Tag characters with a bidirectional LSTM and a conditional random field, in numpy.

The network reads one window of characters per column, in both directions.  The
states give each character a score for each tag; transitions between tags add
to them, and the best sequence of tags is decoded for the window as a whole.
"""

from __future__ import annotations

import numpy as np

#: Inputs: ASCII characters, one symbol for all others, and one beyond the end of a text.
OTHER, PAD = 128, 129
#: LSTM units for each direction.
UNITS = 6


def symbols(text: str) -> np.ndarray:
    """One byte for each code point."""
    parts = [np.frombuffer(text[i : i + (1 << 20)].encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for i in range(0, len(text), 1 << 20)]
    return np.concatenate([np.minimum(p, OTHER).astype(np.uint8) for p in parts]) if parts else np.zeros(0, dtype=np.uint8)


class Tagger:
    """Weights by name; tag 0 stands for ordinary text."""

    def __init__(self, tags: int, seed: int = 3):
        rng, u = np.random.default_rng(seed), UNITS
        shapes = {"out": (tags, 2 * u), "bias": (tags, 1), "transitions": (tags, tags)}
        for side in ("right", "left"):
            shapes |= {f"{side}_in": (4 * u, PAD + 1), f"{side}_state": (4 * u, u)}
        self.weights = {name: (0.3 * rng.normal(size=shape)).astype(np.float32) for name, shape in shapes.items()}
        for side in ("right", "left"):
            self.weights[f"{side}_in"][u : 2 * u] += 1  # remember at first

    def _inputs(self, side: str) -> np.ndarray:
        """Input of each symbol.  Padding closes all gates, so it leaves no trace in the state."""
        table = self.weights[f"{side}_in"].copy()
        table[: 3 * UNITS, PAD] = -1e4
        return table

    def states(self, words: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States of both directions at each of the ``words`` (position, window), and the steps if kept."""
        u, (length, n) = UNITS, words.shape
        out, steps = np.empty((length, 2 * u, n), dtype=np.float32), []
        for side, order, part in (("right", range(length), slice(0, u)), ("left", range(length - 1, -1, -1), slice(u, None))):
            table, state = self._inputs(side), self.weights[f"{side}_state"]
            h, c, x, q = np.zeros((u, n), np.float32), np.zeros((u, n), np.float32), np.empty((4 * u, n), np.float32), np.empty((u, n), np.float32)
            for t in order:
                np.take(table, words[t], axis=1, out=x, mode="clip")
                x += state @ h
                np.tanh(x, out=x)
                if keep:
                    steps.append((side, t, h.copy(), c.copy(), x.copy()))
                x[: 3 * u] += 1  # input, forget and output gates
                c *= x[u : 2 * u]
                np.multiply(x[:u], x[3 * u :], out=q)
                c += q
                c *= np.float32(0.5)
                np.tanh(c, out=q)
                np.multiply(q, x[2 * u : 3 * u], out=h)
                out[t, part] = h
        return out, steps

    def emissions(self, states: np.ndarray) -> np.ndarray:
        """Score of each tag at each position, as (position, tag, window)."""
        return self.weights["out"] @ states + self.weights["bias"]

    def decode(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows with a best sequence other than ordinary text; their tags, and how far each tag is ahead of tag 0.

        Taking all other tags for one, with the best move into and out of each,
        gives more than any sequence can reach.  Most windows don't get ahead of
        ordinary text even so, and need no search.
        """
        scores = self.emissions(self.states(words)[0])
        scores -= scores[:, :1]
        moves = self.weights["transitions"] - self.weights["transitions"][0, 0]
        enter = (scores[:, 1:] + moves[0, 1:, None]).max(axis=1)
        stay = (scores[:, 1:] + moves[1:, 1:].max(axis=0)[:, None]).max(axis=1)
        reach = scores[0, 1:].max(axis=0)
        most = reach.copy()
        for t in range(1, len(words)):
            reach += stay[t]
            np.maximum(reach, enter[t], out=reach)
            np.maximum(most, reach, out=most)
        found = np.flatnonzero(most + max(0.0, float(moves[1:, 0].max())) > 0)
        scores = np.ascontiguousarray(scores[:, :, found])
        scores[:, 1:][np.broadcast_to(words[:, None, found] == PAD, scores[:, 1:].shape)] = -1e4
        best, back = scores[0], np.empty(scores.shape, dtype=np.int8)
        for t in range(1, len(words)):
            options = best[:, None] + moves[:, :, None]
            back[t] = options.argmax(axis=0)
            best = options.max(axis=0) + scores[t]
        tags = np.empty((len(words), len(found)), dtype=np.int8)
        tags[-1] = best.argmax(axis=0)
        for t in range(len(words) - 1, 0, -1):
            tags[t - 1] = np.take_along_axis(back[t], tags[t][None].astype(np.int64), axis=0)[0]
        return found, tags, np.take_along_axis(scores, tags[:, None].astype(np.int64), axis=1)[:, 0]

    def gradients(self, words: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of some windows (the negative log-likelihood of their tags), and its gradients."""
        w, u, (length, n) = self.weights, UNITS, words.shape
        states, steps = self.states(words, keep=True)
        scores, moves = self.emissions(states).astype(np.float64), w["transitions"].astype(np.float64)

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))

        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            ahead[t] += total(ahead[t - 1][:, None] + moves[:, :, None], 0)
            behind[-t - 1] = total(moves[:, :, None] + (scores[-t] + behind[-t])[None], 1)
        norm = total(ahead[-1], 0)
        d_scores = np.exp(ahead + behind - norm)
        pairs = np.exp(ahead[:-1, :, None] + moves[:, :, None] + (scores[1:] + behind[1:])[:, None] - norm).sum(axis=(0, 3))
        at = (np.arange(length)[:, None], tags, np.arange(n))
        loss = (norm - scores[at].sum(axis=0) - moves[tags[:-1], tags[1:]].sum(axis=0)).mean()
        d_scores[at] -= 1
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        d_scores = (d_scores / n).astype(np.float32)
        grad = {"transitions": pairs / n, "bias": d_scores.sum(axis=(0, 2))[:, None], "out": np.einsum("tkn,tun->ku", d_scores, states)}
        d_states = w["out"].T @ d_scores
        for side, part in (("right", slice(0, u)), ("left", slice(u, None))):
            d_state, d_x = np.zeros_like(w[f"{side}_state"]), np.empty((length, 4 * u, n), dtype=np.float32)
            dh, dc = np.zeros((u, n), dtype=np.float32), np.zeros((u, n), dtype=np.float32)
            for _, t, h, c, x in reversed([s for s in steps if s[0] == side]):
                i, f, o, g = x[:u], x[u : 2 * u], x[2 * u : 3 * u], x[3 * u :]
                new = np.tanh(0.5 * ((1 + f) * c + (1 + i) * g))
                dh = dh + d_states[t, part]
                dc = dc + dh * (1 + o) * (1 - new * new)
                d_x[t] = np.concatenate([0.5 * dc * g, 0.5 * dc * c, dh * new, 0.5 * dc * (1 + i)]) * (1 - x * x)
                d_state += d_x[t] @ h.T
                dc = 0.5 * dc * (1 + f)
                dh = w[f"{side}_state"].T @ d_x[t]
            flat, values = words.ravel(), d_x.transpose(1, 0, 2).reshape(4 * u, -1)
            grad |= {f"{side}_state": d_state, f"{side}_in": np.stack([np.bincount(flat, v, PAD + 1) for v in values])}
            grad[f"{side}_in"][:, PAD] = 0
        return float(loss), grad


def train(words: np.ndarray, tags: np.ndarray, kinds: int, turns: int = 10, batch: int = 128, seed: int = 3) -> Tagger:
    """Fit a tagger to windows of characters (window, position) and their tags, with Adam."""
    net, rng = Tagger(kinds, seed), np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.weights.items()}
    step, steps = 0, turns * -(-len(words) // batch)
    for _ in range(turns):
        order = rng.permutation(len(words))
        for i in range(0, len(order), batch):
            chosen = order[i : i + batch]
            _, grad = net.gradients(np.ascontiguousarray(words[chosen].T), np.ascontiguousarray(tags[chosen].T).astype(np.int64))
            step += 1
            rate = 0.03 * (1 - 0.95 * step / steps)
            for name, g in grad.items():
                m, v = moments[name]
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net.weights[name] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return net
