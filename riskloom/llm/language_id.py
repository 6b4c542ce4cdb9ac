"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word forwards and backwards and gives probabilities of each
language at every byte.  A document's score pools the positions of its whole
text.  As the state starts anew at each word, a word that comes again is looked
up instead of being read again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from riskloom.llm.labelled import labelled_sample
from riskloom.llm.shared import DOCS_AT_A_TIME, WordRows, kept_in_worker, sums_by_document, words_of

#: Bytes that the network reads in one go; longer words are cut, so that every byte is read.
WINDOW = 24
#: Windows that are read side by side.
WIDTH = 4096


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Weights: for each direction input (256, 3h), recurrence (h, 3h) and bias (3h); then output (2h, k) and bias (k)."""
    languages: list[str]
    weights: list[np.ndarray]

    def run(self, letters: np.ndarray, mask: np.ndarray, direction: int) -> tuple[np.ndarray, list[tuple]]:
        """States (steps, rows, h) of one direction over bytes (steps, rows), and what the gradient needs."""
        enter, again, bias = self.weights[3 * direction:3 * direction + 3]
        h = again.shape[0]
        state, states, trace = np.zeros((letters.shape[1], h), enter.dtype), np.empty((*letters.shape, h), enter.dtype), []
        enter = enter + bias
        for t in range(len(letters)) if direction == 0 else range(len(letters) - 1, -1, -1):
            x, u = enter[letters[t]], state @ again
            gates = sigmoid(x[:, :2 * h] + u[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            fresh = np.tanh(x[:, 2 * h:] + reset * u[:, 2 * h:])
            on = mask[t][:, None]
            trace.append((t, state, update, reset, fresh, u[:, 2 * h:], on))
            state = state + on * (1 - update) * (fresh - state)
            states[t] = state
        return states, trace

    def probabilities(self, letters: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """(steps, rows, languages): the label of every position."""
        both = np.concatenate([self.run(letters, mask, d)[0] for d in (0, 1)], axis=2)
        scores = both @ self.weights[6] + self.weights[7]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def read(self, words: list[bytes]) -> np.ndarray:
        """For each word the sums over its bytes of log probabilities, of probabilities, and the number of bytes."""
        k = len(self.languages)
        cut = [(i, w[at:at + WINDOW]) for i, w in enumerate(words) for at in range(0, len(w), WINDOW)]
        cut.sort(key=lambda x: len(x[1]))
        out = np.zeros((len(words), 2 * k + 1), np.float32)
        for at in range(0, len(cut), WIDTH):
            part = cut[at:at + WIDTH]
            letters, mask = windows([w for _, w in part])
            chance = self.probabilities(letters, mask)
            sums = [(np.log(chance + 1e-6) * mask[:, :, None]).sum(axis=0), (chance * mask[:, :, None]).sum(axis=0),
                    mask.sum(axis=0)[:, None]]
            np.add.at(out, [i for i, _ in part], np.concatenate(sums, axis=1))
        return out


def windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (steps, words) padded with zeros, and 1.0 where there is a byte."""
    lengths = np.array([len(w) for w in words])
    size = int(lengths.max(initial=1))
    letters = np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), np.uint8).reshape(-1, size).T
    return letters, (np.arange(size)[:, None] < lengths[None, :]).astype(np.float32)


def gradients(net: Network, letters: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time of the mean cross-entropy at all positions."""
    runs = [net.run(letters, mask, d) for d in (0, 1)]
    both = np.concatenate([r[0] for r in runs], axis=2)
    scores = both @ net.weights[6] + net.weights[7]
    chance = np.exp(scores - scores.max(axis=2, keepdims=True))
    chance /= chance.sum(axis=2, keepdims=True)
    chance[:, np.arange(len(truth)), truth] -= 1
    slope = chance * (mask / mask.sum())[:, :, None]
    h, out = both.shape[2] // 2, []
    below = slope @ net.weights[6].T
    for d, (_, trace) in enumerate(runs):
        again = net.weights[3 * d + 1]
        enter_, again_ = np.zeros_like(net.weights[3 * d]), np.zeros_like(again)
        carried = np.zeros((letters.shape[1], h), again.dtype)
        for t, state, update, reset, fresh, inner, on in reversed(trace):
            carried = carried + below[t, :, d * h:(d + 1) * h]
            moved = carried * on
            fresh_ = moved * (1 - update) * (1 - fresh * fresh)
            update_ = moved * (state - fresh) * update * (1 - update)
            reset_ = fresh_ * inner * reset * (1 - reset)
            entered = np.concatenate([update_, reset_, fresh_], axis=1)
            recurred = np.concatenate([update_, reset_, fresh_ * reset], axis=1)
            np.add.at(enter_, letters[t], entered)
            again_ += state.T @ recurred
            carried = carried - moved * (1 - update) + recurred @ again.T
        out += [enter_, again_, enter_.sum(axis=0)]
    return [*out, np.einsum("tbh,tbk->hk", both, slope), slope.sum(axis=(0, 1))]


def train(texts: list[str], languages: list[str], hidden: int = 16, steps: int = 400, batch: int = 512,
          seed: int = 0) -> Network:
    """Fit a network with Adam on words drawn evenly from all languages that have any."""
    found: dict[str, list[bytes]] = {}
    for t, name in zip(texts, languages):
        found.setdefault(name, []).extend(words_of(t))
    names = sorted(name for name, words in found.items() if words) or ["und"]
    rng = np.random.default_rng(seed)
    size = lambda *shape: (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
    net = Network(names, [x for _ in (0, 1) for x in (size(256, 3 * hidden), size(hidden, 3 * hidden),
                                                      np.zeros(3 * hidden, np.float32))]
                  + [size(2 * hidden, len(names)), np.zeros(len(names), np.float32)])
    if len(names) < 2:
        return net
    pools = [found[name] for name in names]
    first, second = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    for step in range(1, steps + 1):
        truth = rng.integers(0, len(names), batch)
        drawn = [pools[y][int(x * len(pools[y]))] for y, x in zip(truth.tolist(), rng.random(batch).tolist())]
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(net.weights, gradients(net, *windows([w[:WINDOW] for w in drawn]), truth), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def fit_languages(docs: DataFrame, per_language: int = 400, most_chars: int = 8000, key: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> Network:
    """A network learned from about ``per_language`` documents of each language, from up to ``most_chars`` characters of each."""
    rows = sorted(tuple(r) for r in labelled_sample(docs, docs, lang, per_language, most_chars, key, text, runs=True).collect())
    return train([r[1] for r in rows], [r[2] for r in rows])


def identify_languages(docs: DataFrame, net: Network, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct: ``lang``, the likeliest language of each whole text, and its mean probability ``score``.

    Null texts and texts without a letter get ``und`` and a score of zero.
    """
    model, k = uuid.uuid4().hex, len(net.languages)

    def identify(texts: pa.Array) -> pa.Array:
        rows = kept_in_worker(model, lambda: WordRows(net.read))
        found, scores = [], []
        for at in range(0, len(texts), DOCS_AT_A_TIME):
            part = texts[at:at + DOCS_AT_A_TIME].to_pylist()
            words = [words_of(t) for t in part]
            sums = sums_by_document(rows([w for ws in words for w in ws]), np.array([len(ws) for ws in words], np.int64))
            best = sums[:, :k].argmax(axis=1)
            for t, b, row in zip(part, best.tolist(), sums):
                lettered = any(c.isalpha() for c in t or "")
                found.append(net.languages[b] if lettered else "und")
                scores.append(min(1.0, float(row[k + b] / row[2 * k])) if lettered else 0.0)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn(name, arrow_udf(identify, "struct<lang: string, score: double>").asNondeterministic()(F.col(text)))
