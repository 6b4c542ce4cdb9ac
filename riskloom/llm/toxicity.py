"""Toxic spans by a linear-chain conditional random field over words.

Labels say only which documents are toxic.  Words become labelled tokens by
their stems: a stem marks toxic words if it is found in many more toxic than
clean documents than chance allows.  The field is trained on these tokens with
word, stem and ending features; forward and backward messages then give every
word's probability.  Likely words make spans.  All words together, with the
length of the text, give the document's probability by a logistic function that
is fitted to documents which the field has not seen.
"""

from __future__ import annotations

import uuid
from collections import Counter
from dataclasses import dataclass, field as default_field

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from riskloom.llm.labelled import labelled_sample
from riskloom.llm.shared import DOCS_AT_A_TIME, WordRows, kept_in_worker, words_of

FEATURES = 1 << 18
#: Letters at the start of a word that may mark it, whatever its ending.
STEMS = range(3, 9)
#: Features of each word: itself, its stems and its ending.
WIDTH = len(STEMS) + 2
#: Log-likelihood ratio from which on a stem marks toxic words.
MARKER_EVIDENCE = 24.0
WORD = regex.compile(rb"[^\x20\x09-\x0D]+")
OUTPUT = "struct<score: double, spans: array<struct<start: int, stop: int>>>"


def core(word: bytes) -> str:
    """A word in lower case without punctuation around it."""
    return regex.sub(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "", word.decode("utf-8", "replace").lower())


def features(word: bytes) -> list[int]:
    """Hashed features of a word: itself, its first 3 to 8 letters, its last 3; unused places are zero."""
    text = core(word)
    found = [f"w{text}", *(f"{n}{text[:n]}" for n in STEMS if len(text) >= n), f"e{text[-3:]}"]
    return [xxhash.xxh32_intdigest(x) % (FEATURES - 1) + 1 for x in found] + [0] * (WIDTH - len(found))


@dataclass
class Field:
    """Weights of a field with the states 0 (clean) and 1 (toxic); feature 0 stands for no feature."""
    weights: np.ndarray
    transition: np.ndarray
    #: Of a document's evidence (see ``evidence``) in the log odds that it is toxic.
    mapping: np.ndarray = default_field(default_factory=lambda: np.array([0.0, 1.0, 0.0]))

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's odds of being toxic from the words before it and itself, and from those after it.

        ``scores`` are the log odds of all words, document after document.  All
        documents move ahead by one word at a time, the longest first.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
        odds, t = np.exp(np.clip(scores, -40, 40)), np.exp(self.transition)
        ahead, back = np.empty(len(scores)), np.ones(len(scores))
        ratio = np.zeros(len(lengths))
        for step, n in enumerate(active.tolist()):
            at, r = starts[:n] + step, ratio[:n]
            ratio[:n] = np.minimum(odds[at] * (t[0, 1] + t[1, 1] * r) / (t[0, 0] + t[1, 0] * r), 1e100)
            ahead[at] = ratio[:n]
        last, ratio = starts + sizes - 1, np.ones(len(lengths))
        for step, n in enumerate(active[1:].tolist(), 1):
            at = last[:n] - step
            q = np.minimum(odds[at + 1] * ratio[:n], 1e100)
            ratio[:n] = (t[1, 0] + t[1, 1] * q) / (t[0, 0] + t[0, 1] * q)
            back[at] = ratio[:n]
        return ahead, back


def evidence(odds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """(documents, 3): one, log of the evidence of all words together, and log of the number of words.

    ``odds`` are those of all words, document after document.  A word's evidence
    is -log P(clean).  Their 4-norm lets every word count, but many words that
    are almost surely clean don't add up to a toxic one in a long text.
    """
    owner = np.repeat(np.arange(len(lengths)), lengths)
    total = np.bincount(owner, np.log1p(odds) ** 4, len(lengths))
    return np.stack([np.ones(len(lengths)), np.log(total + 1e-24) / 4, np.log(np.maximum(lengths, 1))], 1)


def fit_mapping(seen: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic function from ``evidence`` to the label, by Newton's method.

    The ridge on the length is larger: where lengths hardly vary, nothing can be said about other ones.
    """
    found, ridge = np.zeros(seen.shape[1]), np.diag([1e-6, 0.1, 10.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(seen @ found, -30, 30)))
        slope = seen.T @ (weights * (labels - chance)) - ridge @ found
        curve = (seen * (weights * chance * (1 - chance))[:, None]).T @ seen + ridge
        change = np.linalg.solve(curve, slope)
        found += change / max(1.0, np.abs(change).max())
    return found


def markers(documents: list[tuple[set[str], int]]) -> set[str]:
    """Stems of 3 to 8 letters, and short words, that mark toxic documents."""
    seen, total = {0: Counter(), 1: Counter()}, Counter(y for _, y in documents)
    for words, label in documents:
        seen[label].update({f"{w[:n]}*" if len(w) > n else w for w in words for n in STEMS if len(w) >= n})
    found = set()
    for stem, bad in seen[1].items():
        good, share = seen[0][stem], total[1] / len(documents)
        expected = (bad + good) * share
        if bad > expected and good <= 0.05 * bad * total[0] / max(total[1], 1):
            evidence = 2 * (bad * np.log(bad / expected) + (good * np.log(good / (bad + good - expected)) if good else 0))
            if evidence >= MARKER_EVIDENCE:
                found.add(stem)
    return found


def train(texts: list[str], labels: list[int], rounds: int = 6, seed: int = 0) -> Field:
    """Fit a field by stochastic gradient ascent on the labelled tokens of these documents."""
    words = [words_of(t) for t in texts]
    cores = {w: core(w) for ws in words for w in ws}
    # near copies of one document would make all of its words look like markers: one counts for each rare signature
    kept, seen = [], set()
    for ws, label in zip(words, labels):
        own = {cores[w] for w in ws}
        hashes = sorted({xxhash.xxh64_intdigest(b" ".join(ws[i:i + 3])) for i in range(max(1, len(ws) - 2))})[:4]
        if not seen.intersection(hashes):
            kept.append((own, label))
        seen.update(hashes)
    marks = markers(kept)
    toxic = {w: any((f"{c[:n]}*" if len(c) > n else c) in marks for n in STEMS if len(c) >= n) for w, c in cores.items()}
    index = {w: i for i, w in enumerate(cores)}
    table = np.array([features(w) for w in cores], np.int64).reshape(-1, WIDTH)
    weights, memory = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    transition = np.array([[0.0, -3.0], [0.0, -1.0]])
    field, rng = Field(weights, transition), np.random.default_rng(seed)
    usable = [i for i, ws in enumerate(words) if ws]
    for _ in range(rounds):
        rng.shuffle(usable)
        for at in range(0, len(usable), 100):
            chosen = usable[at:at + 100]
            lengths = np.array([len(words[i]) for i in chosen])
            rows = table[[index[w] for i in chosen for w in words[i]]]
            truth = np.array([labels[i] == 1 and toxic[w] for i in chosen for w in words[i]], np.float64)
            scores = weights[rows].sum(axis=1)
            ahead, back = field.marginals(scores, lengths)
            both = ahead * back
            slope = truth - both / (1 + both)
            change = np.bincount(rows.ravel(), np.repeat(slope, WIDTH), FEATURES)
            change[0] = 0
            memory += change * change
            weights += 0.5 * change / np.sqrt(memory)
            # expected and seen moves between states, within documents
            inner = np.ones(len(rows), bool)
            inner[np.cumsum(lengths) - lengths] = False
            now = np.flatnonzero(inner)
            left = np.stack([np.ones(len(now)), ahead[now - 1]], 1)
            right = np.stack([np.ones(len(now)), np.exp(np.clip(scores[now], -40, 40)) * back[now]], 1)
            pairs = left[:, :, None] * np.exp(transition)[None] * right[:, None, :]
            expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            y = truth.astype(int)
            real = np.bincount(y[now - 1] * 2 + y[now], minlength=4).reshape(2, 2)
            transition += np.clip((real - expected) / max(1.0, real[1].sum() + real[0, 1]), -1, 1) * 0.1
    return field


def train_with_mapping(texts: list[str], labels: list[int], shares: dict[int, float], parts: int = 2) -> Field:
    """A field from all documents, with a mapping fitted to each part of them by a field from the others.

    ``shares`` are the labels' shares of all labelled documents, so that the
    mapping gives probabilities for these and not for the sample.
    """
    field, seen, truth = train(texts, labels), [], []
    place = {}  # copies share a part, and each label is dealt evenly
    for y in set(labels):
        own_texts = {t for t, label in zip(texts, labels) if label == y}
        place |= {t: i % parts for i, t in enumerate(sorted(own_texts, key=lambda t: (xxhash.xxh64_intdigest(t), t)))}
    for part in range(parts):
        rest = [i for i, t in enumerate(texts) if place[t] != part]
        own = [i for i, t in enumerate(texts) if place[t] == part and words_of(t)]
        other = train([texts[i] for i in rest], [labels[i] for i in rest])
        words = [words_of(texts[i]) for i in own]
        scores = {w: other.weights[features(w)].sum() for ws in words for w in ws}
        lengths = np.array([len(ws) for ws in words], np.int64)
        ahead, back = other.marginals(np.array([scores[w] for ws in words for w in ws], np.float64), lengths)
        seen.append(evidence(ahead * back, lengths))
        truth += [labels[i] for i in own]
    counts = Counter(truth)
    if len(counts) == 2:
        weights = np.array([shares[y] * len(truth) / counts[y] for y in truth])
        field.mapping = fit_mapping(np.concatenate(seen), np.array(truth, np.float64), weights)
    return field


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1200, most_chars: int = 8000, key: str = "doc_id",
                 text: str = "text", label: str = "toxic") -> Field:
    """A field learned from a bounded sample: ``per_class`` documents of each label, of at most ``most_chars`` characters."""
    rows = sorted(tuple(r) for r in labelled_sample(docs, labels, label, per_class, most_chars, key, text).collect())
    counts = {int(r[0]): r[1] for r in labels.select(label).dropna().groupBy(label).count().collect()}
    return train_with_mapping([r[1] for r in rows], [int(r[2]) for r in rows],
                              {y: n / sum(counts.values()) for y, n in counts.items()})


def score_toxicity(docs: DataFrame, field: Field, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a struct: ``score`` and the character ``spans`` of toxic words.

    The score is the probability that the document is toxic, from the marginals
    of all its words.  Spans are the words that are likelier toxic than clean.
    Null, empty and white texts have score zero and no spans.
    """
    used = np.flatnonzero(field.weights)
    small = (used.astype(np.int32), field.weights[used].astype(np.float32), field.transition, field.mapping)
    model = uuid.uuid4().hex

    def make() -> tuple[Field, WordRows]:
        weights = np.zeros(FEATURES)
        weights[small[0]] = small[1]
        return Field(weights, *small[2:]), WordRows(
            lambda ws: weights[np.array([features(w) for w in ws], np.int64).reshape(-1, WIDTH)].sum(axis=1))

    def score(texts: pa.Array) -> pa.Array:
        own, emission = kept_in_worker(model, make)
        out = []
        for at in range(0, len(texts), DOCS_AT_A_TIME):
            part = texts[at:at + DOCS_AT_A_TIME].to_pylist()
            words = [words_of(t) for t in part]
            lengths = np.array([len(ws) for ws in words], np.int64)
            ahead, back = own.marginals(emission([w for ws in words for w in ws]).astype(np.float64), lengths)
            odds = ahead * back
            scores = np.where(lengths > 0, 1 / (1 + np.exp(-(evidence(odds, lengths) @ own.mapping))), 0.0)
            starts = np.cumsum(lengths) - lengths
            likely = np.flatnonzero(odds >= 1)
            owner = np.searchsorted(starts + lengths, likely, side="right")
            hits: dict[int, set[int]] = {}
            for i, d in zip(likely.tolist(), owner.tolist()):
                hits.setdefault(d, set()).add(i - int(starts[d]))
            for d, text in enumerate(part):
                spans = []
                if d in hits:
                    data = text.encode("utf-8", "replace")
                    for i, m in enumerate(WORD.finditer(data)):
                        if i in hits[d]:
                            start = len(data[:m.start()].decode("utf-8", "replace"))
                            spans.append({"start": start, "stop": start + len(m[0].decode("utf-8", "replace"))})
                out.append({"score": float(scores[d]), "spans": spans})
        return pa.array(out, pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct(
            [("start", pa.int32()), ("stop", pa.int32())])))]))

    return docs.withColumn(name, arrow_udf(score, OUTPUT).asNondeterministic()(F.col(text)))
