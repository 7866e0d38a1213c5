"""Toxicity of texts, scored by a small recurrent network trained on labelled documents.

A text is read as lower-cased words.  Each word enters the network as a word
vector plus the mean vector of its character triples, so that spellings never
seen before still resemble known ones.  A gated recurrent layer reads a window of
words in both directions, attention weighs its positions, and a logistic output
scores the window.  Windows overlap by a quarter and cover the whole text, whose score
is that of its most toxic window: an insult counts the same in a long text.

The network is trained with numpy on a bounded sample of labelled texts.  Scoring
runs in Arrow batches, a piece of bounded size at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts to train on, and the longest of them. Longer ones are scored, but not learned from.
SAMPLE_ROWS, SAMPLE_CHARS = 3000, 10_000
WINDOW, STRIDE = 32, 24
WORD_ROWS, TRIPLE_ROWS = 1 << 16, 1 << 13
DIMENSIONS, HIDDEN = 8, 8
#: How fast the vectors of words and triples fade that training does not renew.
DECAY = 0.3
#: Words of fewer training texts get no vector of their own, so that none is learned by heart.
FEWEST_TEXTS = 4
#: Log odds below this, and those of texts without words, count as this.
LOWEST = -8.0
#: Slope and offset of the scores without any labelled text.
UNTAUGHT = np.array([0.0, -1.0])
#: Gradient steps that each part of the training takes at least.
FEWEST_STEPS = 100
#: Characters and windows that are computed at once. A longer text is a piece of its own.
CHARS_AT_ONCE, WINDOWS_AT_ONCE = 1 << 18, 4096

#: Letters and digits of a word, upper case folded; 0 for bytes between words. All bytes beyond ASCII are letters.
FOLDED = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 0 for b in range(128)] + list(range(128, 256)), np.uint64)
FACTOR = 0x9E3779B97F4A7C15


class Words:
    """The words of some texts as table rows: one for each word, and one for each triple of characters."""

    def __init__(self, texts: list[str]):
        encoded = [t.encode() for t in texts]
        data = FOLDED[np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)]
        inside = data > 0
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        chars = np.flatnonzero(inside)
        triples = (data[chars - 1] * np.uint64(FACTOR) + data[chars]) * np.uint64(FACTOR) + data[chars + 1]
        self.triples = (triples * np.uint64(FACTOR) >> np.uint64(64 - 13)).astype(np.int32)
        self.first = np.searchsorted(chars, starts)
        self.lengths = np.diff(np.append(self.first, len(chars)))
        mixed = (triples ^ triples >> np.uint64(29)) * np.uint64(FACTOR)
        place = (np.arange(len(chars)) - np.repeat(self.first, self.lengths)).astype(np.uint64)
        mixed = (mixed ^ mixed >> np.uint64(32)) * (2 * place + 1)
        sums = np.add.reduceat(mixed, self.first) if len(starts) else np.zeros(0, np.uint64)
        self.rows = (sums * np.uint64(FACTOR) >> np.uint64(64 - 16)).astype(np.int32)
        ends = np.cumsum([len(e) + 1 for e in encoded])
        self.bounds = np.append(0, np.searchsorted(starts, ends, side="right"))

    def windows(self, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and text of all windows. A text without words has none."""
        counts = np.diff(self.bounds)
        n = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // stride)), 0)
        text = np.repeat(np.arange(len(counts)), n)
        begin = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * stride
        return self.bounds[text] + begin, np.minimum(WINDOW, counts[text] - begin), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _row_sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """A table of ``n`` rows, each the sum of the values that belong to it."""
    return np.stack([np.bincount(rows, column, n) for column in values.T], axis=1).astype(np.float32)


class Network:
    """A bidirectional gated recurrent network with attention pooling and one logistic output."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return draw.normal(0, scale, shape).astype(np.float32)

        self.parts = {
            "words": np.zeros((WORD_ROWS, DIMENSIONS), np.float32),
            "triples": normal(TRIPLE_ROWS, DIMENSIONS, scale=0.05),
            "inputs": normal(2, 2 * DIMENSIONS, 3 * HIDDEN, scale=0.4),
            "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "states": normal(2, HIDDEN, 3 * HIDDEN, scale=0.3),
            "attention": np.zeros(2 * HIDDEN, np.float32),
            "output": normal(2 * HIDDEN, scale=0.3),
            "shift": np.full(1, -2, np.float32),
        }
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.parts.items()}
        self.common = np.ones((WORD_ROWS, 1), np.float32)
        self.calibration = (1.0, 0.0)
        self.steps = 0

    def _vectors(self, words: Words) -> np.ndarray:
        """The vector of each word: its own, then the mean of its triples."""
        if not len(words.rows):
            return np.zeros((0, 2 * DIMENSIONS), np.float32)
        triples = np.add.reduceat(self.parts["triples"][words.triples], words.first, axis=0)
        return np.hstack([self.parts["words"][words.rows], triples / words.lengths[:, None].astype(np.float32)])

    def _read(self, gates: np.ndarray, at: np.ndarray, inside: np.ndarray, keep: bool = False):
        """States of both directions at each position, ``(position, direction, window, unit)``."""
        h = np.zeros((2, at.shape[1], HIDDEN), np.float32)
        states = np.empty((WINDOW, 2, at.shape[1], HIDDEN), np.float32)
        steps, full = [], inside.all()
        x = np.empty((2, at.shape[1], 3 * HIDDEN), np.float32)
        for t in range(WINDOW):
            back = WINDOW - 1 - t
            np.take(gates[0], at[t], axis=0, out=x[0], mode="clip")
            np.take(gates[1], at[back], axis=0, out=x[1], mode="clip")
            u = h @ self.parts["states"]
            both = _sigmoid(x[..., : 2 * HIDDEN] + u[..., : 2 * HIDDEN])
            stay, r = both[..., :HIDDEN], both[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN :] + r * u[..., 2 * HIDDEN :])
            mask = None if full else np.stack([inside[t], inside[back]])[:, :, None]
            if keep:
                steps.append((h, stay, r, new, u[..., 2 * HIDDEN :], 1 if full else mask))
            change = new - h
            change *= 1 - stay
            h = h + (change if full else change * mask)
            states[t, 0], states[back, 1] = h[0], h[1]
        return states, steps

    def _pool(self, states: np.ndarray, inside: np.ndarray):
        """Attention weights, pooled states and output of each window."""
        joined = np.concatenate([states[:, 0], states[:, 1]], axis=2)
        raw = np.where(inside, joined @ self.parts["attention"], -1e9)
        weights = np.exp(raw - raw.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", weights, joined)
        return joined, weights, pooled, pooled @ self.parts["output"] + self.parts["shift"]

    def _places(self, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word of each position and window, and whether the window reaches that far."""
        position = np.arange(WINDOW)[:, None]
        return first + np.minimum(position, length - 1), position < length

    def score(self, words: Words, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The output of each window, in log odds."""
        gates = self._vectors(words) @ self.parts["inputs"] + self.parts["bias"]
        found = np.empty(len(first), np.float32)
        full_first = np.argsort(-length, kind="stable")
        for i in range(0, len(first), WINDOWS_AT_ONCE):
            some = full_first[i : i + WINDOWS_AT_ONCE]
            at, inside = self._places(first[some], length[some])
            found[some] = self._pool(self._read(gates, at, inside)[0], inside)[3]
        return found

    def learn(self, words: Words, vectors: np.ndarray, first: np.ndarray, length: np.ndarray, toxic: np.ndarray, rate: float) -> None:
        """One step of gradient descent on some windows. ``vectors`` are those of the words before this round of steps."""
        at, inside = self._places(first, length)
        used, local = np.unique(at, return_inverse=True)
        local = local.reshape(at.shape)
        x = vectors[used]
        x[:, :DIMENSIONS] = self.parts["words"][words.rows[used]]
        states, steps = self._read(x @ self.parts["inputs"] + self.parts["bias"], local, inside, keep=True)
        joined, weights, pooled, output = self._pool(states, inside)
        error = ((_sigmoid(output) - toxic) / len(toxic)).astype(np.float32)
        d_pooled = error[:, None] * self.parts["output"]
        pull = np.einsum("twh,wh->tw", joined, d_pooled)
        d_raw = weights * (pull - (weights * pull).sum(axis=0))
        d_joined = weights[:, :, None] * d_pooled + d_raw[:, :, None] * self.parts["attention"]
        slopes = {
            "output": error @ pooled, "shift": error.sum(keepdims=True),
            "attention": np.einsum("tw,twh->h", d_raw, joined), "states": np.zeros_like(self.parts["states"]),
        }
        d_gates = np.empty((2, WINDOW, len(toxic), 3 * HIDDEN), np.float32)
        d_h = np.zeros_like(steps[0][0])
        for t in reversed(range(WINDOW)):
            back = WINDOW - 1 - t
            h, z, r, new, u, mask = steps[t]
            d_h = d_h + np.stack([d_joined[t, :, :HIDDEN], d_joined[back, :, HIDDEN:]])
            d_new = d_h * mask * (1 - z) * (1 - new * new)
            d_z = d_h * mask * (h - new) * z * (1 - z)
            d_r = d_new * u * r * (1 - r)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=2)
            slopes["states"] += h.transpose(0, 2, 1) @ d_u
            d_gates[0, t], d_gates[1, back] = np.concatenate([d_z, d_r, d_new], axis=2)
            d_h = d_h * (1 - mask * (1 - z)) + d_u @ self.parts["states"].transpose(0, 2, 1)
        d_gates = d_gates.reshape(2, -1, 3 * HIDDEN)
        slopes["inputs"], slopes["bias"] = x[local.ravel()].T @ d_gates, d_gates.sum(axis=1, keepdims=True)
        d_places = (d_gates @ self.parts["inputs"].transpose(0, 2, 1)).sum(axis=0)
        d_vectors = _row_sums(local.ravel(), d_places, len(used))
        slopes["words"] = _row_sums(words.rows[used], d_vectors[:, :DIMENSIONS], WORD_ROWS) * self.common
        sizes = words.lengths[used]
        own = np.repeat(words.first[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        shares = np.repeat(d_vectors[:, DIMENSIONS:] / sizes[:, None], sizes, axis=0)
        slopes["triples"] = _row_sums(words.triples[own], shares, TRIPLE_ROWS)
        self._step(slopes, rate)

    def _step(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        """Adam."""
        self.steps += 1
        for name, slope in slopes.items():
            mean, square = self.moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            scale = rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
            if name in ("words", "triples"):
                self.parts[name] *= 1 - rate * DECAY
            self.parts[name] -= scale * mean / (np.sqrt(square) + 1e-8)


def train(texts: list[str], toxic: list[int]) -> Network:
    """A network trained on four fifths of the texts, with its scores calibrated on the others."""
    aside = np.arange(len(texts)) % 5 == 4
    marks = np.asarray(toxic, np.float32)
    network = fit([t for t, a in zip(texts, aside) if not a], marks[~aside])
    network.calibration = _calibration(_highest(network, [t for t, a in zip(texts, aside) if a]), marks[aside])
    return network


def fit(texts: list[str], labels: np.ndarray, rounds: int = 2, refinements: int = 8) -> Network:
    """A network that tells toxic texts from others.

    The first rounds give every window the label of its text.  Many windows of a toxic
    text are harmless, so the later ones learn from the most toxic window of each text.
    Few texts are gone through more often, until :data:`FEWEST_STEPS` are made.
    Without texts, or with those of one kind alone, the scores only reflect that.
    """
    network, words = Network(), Words(texts)
    draw = np.random.default_rng(7)
    first, length, text = words.windows()
    used = len(np.unique(text))
    seen = np.unique(np.repeat(np.arange(len(texts)), np.diff(words.bounds)) * WORD_ROWS + words.rows) % WORD_ROWS
    network.common[:, 0] = np.bincount(seen, minlength=WORD_ROWS) >= FEWEST_TEXTS
    plan = [(rounds, len(text), 256, 0.01), (refinements, used, 64, 0.003)] if used else []
    for stage, (least, size, batch, rate) in enumerate(plan):
        for _ in range(max(least, -(-FEWEST_STEPS * batch // size))):
            order = np.arange(len(text))
            if stage:
                order = np.lexsort((network.score(words, first, length), text))
                order = order[np.append(text[order][1:] != text[order][:-1], True)]
            chosen, vectors = draw.permutation(order), network._vectors(words)
            for i in range(0, len(chosen), batch):
                some = chosen[i : i + batch]
                network.learn(words, vectors, first[some], length[some], labels[text[some]], rate)
    network.moments.clear()  # only training needs them
    return network


def _highest(network: Network, texts: list[str]) -> np.ndarray:
    """Log odds of the most toxic window of each text; a text without words gets low ones."""
    words = Words(texts)
    first, length, text = words.windows()
    best = np.full(len(texts), -np.inf, np.float32)
    np.maximum.at(best, text, network.score(words, first, length))
    best[np.isinf(best)] = LOWEST
    return np.maximum(best, LOWEST).astype(np.float64)


def _calibration(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into honest log odds: a logistic fit by Newton steps.

    Labels are drawn in from 0 and 1 a little, so that few texts don't give certainty.
    """
    n = toxic.sum()
    aim = np.where(toxic > 0, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
    inputs, fit = np.stack([scores, np.ones_like(scores)], axis=1), UNTAUGHT
    for _ in range(30):
        p = _sigmoid(inputs @ fit)
        curve = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, inputs.T @ (p - aim) + 0.01 * (fit - UNTAUGHT)), -1, 1)
    return max(0.0, float(fit[0])), float(fit[1])


def score_texts(network: Network, texts: list[str]) -> np.ndarray:
    """Probability from 0 to 1 that each text is toxic."""
    slope, offset = network.calibration
    return _sigmoid(slope * _highest(network, texts) + offset)


def train_on_labels(documents: DataFrame, labels: DataFrame) -> Network:
    """Train on :data:`SAMPLE_ROWS` of the labelled documents, chosen by a hash of their ids.

    ``documents`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic`` (0 or 1).
    Rows without an id, text or label are not learned from.  A document with several
    labels is toxic if one says so, and one with several texts is read once.
    """
    documents = documents.select("doc_id", "text")
    marks = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = documents.where(F.char_length("text") <= SAMPLE_CHARS).select("doc_id").distinct()
    chosen = marks.join(short, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).collect()
    ids = documents.sparkSession.createDataFrame(chosen, marks.schema)
    texts = documents.where(F.char_length("text") <= SAMPLE_CHARS).join(F.broadcast(ids), "doc_id")
    rows = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def toxicity(text: str, network: Broadcast) -> Column:
    """Probability that the text is toxic, from all its windows. A null text counts as empty."""

    def score(texts: pd.Series) -> pd.Series:
        found, some, size = [np.zeros(0)], [], 0
        for t in texts:
            some.append(t or "")
            size += len(some[-1])
            if size >= CHARS_AT_ONCE:
                found.append(score_texts(network.value, some))
                some, size = [], 0
        return pd.Series(np.concatenate([*found, score_texts(network.value, some)]))

    return F.pandas_udf(score, "double")(F.col(text))
