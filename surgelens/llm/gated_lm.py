"""A small gated recurrent language model in numpy.

The output softmax is factored: a word's class is predicted first, then the
word among its class, so a token costs two small products instead of one over
the vocabulary.  Training cuts back-propagation after ``WINDOW`` steps but
carries the state on; scoring carries it through whole documents.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 32
CLASS_WORDS = 64
WINDOW = 16
STREAMS = 128
RATE = 0.25
UNKNOWN, END = 0, 1


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedModel:
    """Weights in one flat array, so that trained copies can be averaged."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None, seed: int = 3):
        """``counts`` has the training count of each word id; the untrained
        model gives every word its share of them."""
        self.words = -(-len(counts) // CLASS_WORDS) * CLASS_WORDS
        self.classes = self.words // CLASS_WORDS
        shapes = [(self.words, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, self.classes), (self.classes,), (self.classes, CLASS_WORDS, HIDDEN), (self.classes, CLASS_WORDS)]
        ends = np.cumsum([0, *(int(np.prod(s)) for s in shapes)])
        fresh = weights is None
        self.weights = np.zeros(ends[-1], np.float32) if fresh else weights.astype(np.float32)
        parts = [self.weights[a:b].reshape(s) for a, b, s in zip(ends, ends[1:], shapes)]
        self.input, self.state, self.to_class, self.class_bias, self.to_word, self.word_bias = parts
        if fresh:
            random = np.random.default_rng(seed)
            self.input[:] = random.normal(0, 0.3, self.input.shape)
            self.state[:] = random.normal(0, 1 / np.sqrt(HIDDEN), self.state.shape)
            share = np.full(self.words, 1e-6)
            share[: len(counts)] = counts + 0.5
            share = share.reshape(self.classes, CLASS_WORDS)
            self.class_bias[:] = np.log(share.sum(axis=1) / share.sum())
            self.word_bias[:] = np.log(share / share.sum(axis=1, keepdims=True))

    def step(self, before: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after reading the words ``before``, and the gates."""
        a, b = self.input[before], h @ self.state
        gates = logistic(a[:, : 2 * HIDDEN] + b[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        m = np.tanh(a[:, 2 * HIDDEN :] + r * b[:, 2 * HIDDEN :])
        return m + z * (h - m), z, r, m, b[:, 2 * HIDDEN :]

    def _by_class(self, words: np.ndarray):
        kind = (words // CLASS_WORDS).astype(np.int16)
        order = np.argsort(kind, kind="stable")
        ends = np.searchsorted(kind[order], np.arange(self.classes + 1))
        return kind, ((c, order[a:b]) for c, (a, b) in enumerate(zip(ends, ends[1:])) if b > a)

    def log_probability(self, h: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability given the state before it."""
        kind, groups = self._by_class(words)
        scores = h @ self.to_class + self.class_bias
        total = scores[np.arange(len(words)), kind] - np.log(np.exp(scores).sum(axis=1))
        for c, rows in groups:
            scores = h[rows] @ self.to_word[c].T + self.word_bias[c]
            total[rows] += scores[np.arange(len(rows)), words[rows] % CLASS_WORDS] - np.log(np.exp(scores).sum(axis=1))
        return total

    def score(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-likelihood of each document ``ids[start:end]``, read from its
        first word to its end with one state."""
        order = np.argsort(starts - ends, kind="stable")  # longest first
        starts, lengths = starts[order], (ends - starts)[order]
        h = np.zeros((len(starts), HIDDEN), np.float32)
        total = np.zeros(len(starts))
        states, targets, places = [], [], []
        held = 0
        for t in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths, -t, "left"))
            at = starts[:active] + t
            h = self.step(ids[at - 1] if t else np.full(active, END), h[:active])[0]
            states.append(h)
            targets.append(ids[at])
            places.append(active)
            held += active
            if held > 1 << 15 or t + 1 == lengths[0]:
                found = self.log_probability(np.concatenate(states), np.concatenate(targets))
                for a, n in zip(np.cumsum(places) - places, places):
                    total[:n] += found[a : a + n]
                states, targets, places, held = [], [], [], 0
        result = np.empty(len(starts))
        result[order] = total
        return result

    def train(self, ids: np.ndarray, rate: float = RATE) -> None:
        """One pass over concatenated documents, dealt to parallel streams."""
        streams = max(1, min(STREAMS, len(ids) // (4 * WINDOW)))
        ids = np.append(ids, np.full(-len(ids) % streams, END))
        length = len(ids) // streams
        if length < 2:
            return
        table = ids[: streams * length].reshape(streams, length).T
        h = np.zeros((streams, HIDDEN), np.float32)
        if not hasattr(self, "seen"):
            self.seen = {id(w): np.full(w.shape, 1e-4, np.float32) for w in (self.input, self.state, self.to_class, self.class_bias, self.to_word, self.word_bias)}
        for t in range(0, length - 1, WINDOW):
            h = self._update(table[t : t + WINDOW + 1], h, rate)

    def _learn(self, weight: np.ndarray, change: np.ndarray, rate: float, at=slice(None)) -> None:
        seen = self.seen[id(weight)]
        seen[at] += change * change
        weight[at] -= rate * change / np.sqrt(seen[at])

    def _update(self, window: np.ndarray, h: np.ndarray, rate: float) -> np.ndarray:
        before, words = window[:-1], window[1:].ravel()
        kept, states = [], []
        for x in before:
            h = h * (x != END)[:, None]
            new, *gates = self.step(x, h)
            kept.append((h, *gates))
            states.append(new)
            h = new
        flat, n = np.concatenate(states), len(words)
        kind, groups = self._by_class(words)
        p = np.exp(flat @ self.to_class + self.class_bias)
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(n), kind] -= 1
        back = p @ self.to_class.T
        self._learn(self.to_class, flat.T @ p / n, rate)
        self._learn(self.class_bias, p.sum(axis=0) / n, rate)
        for c, rows in groups:
            own = flat[rows]
            p = np.exp(own @ self.to_word[c].T + self.word_bias[c])
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), words[rows] % CLASS_WORDS] -= 1
            back[rows] += p @ self.to_word[c]
            self._learn(self.to_word, p.T @ own / n, rate, c)
            self._learn(self.word_bias, p.sum(axis=0) / n, rate, c)
        back = back.reshape(len(before), -1, HIDDEN)
        later, to_state, to_input = np.zeros_like(h), np.zeros_like(self.state), []
        for t in range(len(before) - 1, -1, -1):
            old, z, r, m, b = kept[t]
            d = back[t] + later
            dm = d * (1 - z) * (1 - m * m)
            dz, dr = d * (old - m) * z * (1 - z), dm * b * r * (1 - r)
            gates = np.concatenate([dz, dr, dm * r], axis=1)
            to_state += old.T @ gates
            to_input.append(np.concatenate([dz, dr, dm], axis=1))
            later = (d * z + gates @ self.state.T) * (before[t] != END)[:, None]
        self._learn(self.state, to_state / n, rate)
        read = before[::-1].ravel()
        order = np.argsort(read, kind="stable")
        rows, first = np.unique(read[order], return_index=True)
        self._learn(self.input, np.add.reduceat(np.concatenate(to_input)[order], first, axis=0) / n, rate, rows)
        return h
