"""Language-model scores of whole texts from a lattice of subword pieces.

The pieces of an existing vocabulary can cut a word in many ways.  The forward
recursion adds up the probabilities of all of them in log space, so a word that
the corpus never showed still gets a sensible probability.  Counted words take
part as arcs from the start of a word to its end: their discounted frequency is
added to the lattice's share.  Frequencies are kept for each language of the
training documents as well, and a text's probability is the mixture over them.
Texts repeat their own words, so those already read weigh in: the word after i
others, j of them the same, has probability (j + a P) / (i + a), where P is its
probability in the corpus and a the weight of the corpus in tokens.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from riskloom.llm.shared import slices, staged, words_of

#: Words at least this frequent (one in so many tokens) are looked up in the tasks: there are never more of them.
FREQUENT_ONE_IN = 1 << 20
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
#: Bytes of words that are read together.
BYTES_AT_ONCE = 1 << 20
#: Flattens the likelihoods of the first pieces of a vocabulary.
RANK_SHIFT = 10.0
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Marks the end of a text; no word is empty.
END = ""


@dataclass
class Lattice:
    """Pieces with their log probabilities."""
    pieces: list[bytes]
    log_p: np.ndarray
    keys: np.ndarray = field(init=False)
    order: np.ndarray = field(init=False)
    longest: int = field(init=False)

    def __post_init__(self) -> None:
        keys = np.zeros(len(self.pieces), np.uint64)
        self.longest = max(map(len, self.pieces))
        for at in range(self.longest):
            own = np.array([len(p) > at for p in self.pieces])
            keys[own] = (keys[own] + np.array([p[at] + 1 for p in self.pieces if len(p) > at], np.uint64)) * MULTIPLIER
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.seen = np.zeros(1 << 20, bool)  # by the upper bits of a key; most strings are no piece and end here
        self.seen[keys >> np.uint64(44)] = True

    def arcs(self, letters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, stop, piece) of every piece found in ``letters``; ``left`` counts the bytes to the end of the word."""
        found, start, keys = [], np.flatnonzero(left), np.zeros(np.count_nonzero(left), np.uint64)
        for size in range(1, self.longest + 1):
            inside = left[start] >= size
            start, keys = start[inside], keys[inside]
            keys = (keys + letters[start + size - 1] + np.uint64(1)) * MULTIPLIER
            own = np.flatnonzero(self.seen[keys >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.keys, keys[own]), len(self.keys) - 1)
            own, at = own[self.keys[at] == keys[own]], at[self.keys[at] == keys[own]]
            found.append((start[own], start[own] + size, self.order[at]))
        return tuple(np.concatenate(parts) for parts in zip(*found))

    def batches(self, words: list[bytes]) -> Iterator[np.ndarray]:
        """Places in ``words``, short words first, of about ``BYTES_AT_ONCE`` bytes at a time."""
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        order = np.argsort(sizes, kind="stable")
        if words:
            yield from np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // BYTES_AT_ONCE)) + 1)

    def read(self, words: list[bytes], backward: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word, summed over all segmentations, and how often they use each piece on average.

        Words of any lengths are laid end to end and read one place of all words at a time, so the time grows with
        the bytes and not with the number of different lengths.  The use of pieces needs ``backward``.
        """
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        letters = np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8).astype(np.uint64)
        ends = np.cumsum(sizes + 1) - 1  # the place behind each word's last byte
        left = np.repeat(ends, sizes + 1) - np.arange(len(letters))
        done = np.repeat(sizes, sizes + 1) - left
        start, stop, piece = self.arcs(letters, left)
        gain = self.log_p[piece]
        ahead = sum_paths(ends - sizes, start, stop, gain, done)
        used = np.zeros(len(self.pieces))
        if backward:
            back = sum_paths(ends, stop, start, gain, left)
            used = np.bincount(piece, np.exp(ahead[start] + gain + back[stop] - ahead[start + left[start]]), len(used))
        return ahead[ends], used

    def log_words(self, words: list[bytes]) -> np.ndarray:
        """The marginal log probability of each word over all its segmentations."""
        out = np.zeros(len(words))
        for part in self.batches(words):
            out[part] = self.read([words[i] for i in part])[0]
        return out

    def expected(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is used in ``words``, over all segmentations by their probability."""
        return sum((self.read([words[i] for i in part], backward=True)[1] for part in self.batches(words)),
                   np.zeros(len(self.pieces)))


def vocabulary_lattice(model: bytes) -> Lattice:
    """The lattice of a sentencepiece model, in lower case; a piece that starts a word begins with a space.

    Scores of such a model fall by one from piece to piece, so by Zipf's law a piece is as likely as its score
    is close to zero.  Pieces that differ by case alone add up.  All single bytes are pieces as well.
    """
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = vocabulary.get_piece_size()
    weights = {bytes([b]): 1 / (size + RANK_SHIFT) for b in range(256)}
    for i in range(size):
        piece = vocabulary.id_to_piece(i).replace("▁", " ").encode().lower()
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)) and b" " not in piece[1:]:
            weights[piece] = weights.get(piece, 0) + 1 / (RANK_SHIFT - vocabulary.get_score(i))
    values = np.array(list(weights.values()))
    return Lattice(list(weights), np.log(values / values.sum()))


def sum_paths(origins: np.ndarray, source: np.ndarray, into: np.ndarray, gain: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Log of the summed probability of all paths from the origins to each place.

    Arcs lead from ``source`` to a place ``into`` of greater ``depth``; places of one depth are done together.
    """
    order = np.lexsort((into, depth[into]))
    source, into, gain = source[order], into[order], gain[order]
    first = np.flatnonzero(np.r_[True, into[1:] != into[:-1]])  # the first arc into each place
    place = into[first]
    levels = np.flatnonzero(np.r_[True, np.diff(depth[place]) > 0, True]).tolist()
    first = np.r_[first, len(into)]
    total = np.full(len(depth), -np.inf)
    total[origins] = 0
    for low, high in zip(levels[:-1], levels[1:]):
        a, b = first[low], first[high]
        total[place[low:high]] = np.logaddexp.reduceat(total[source[a:b]] + gain[a:b], first[low:high] - a)
    return total


def earlier_occurrences(keys: np.ndarray) -> np.ndarray:
    """How many equal keys stand before each."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]][:len(keys)])
    before = np.empty(len(keys), np.int64)
    before[order] = np.arange(len(keys)) - np.repeat(starts, np.diff(np.r_[starts, len(keys)]))
    return before


def count_words(docs: DataFrame, classes: list[str]) -> DataFrame:
    """(word, total, by_class) for all distinct words and text ends of ``docs`` (text, lang, training).

    Counts cover the training documents; words of other documents are listed
    with zero.  Tasks add up what they have read before it is shuffled.
    """
    places = {name: i for i, name in enumerate(classes)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {}

        def out() -> pa.RecordBatch:
            rows = [(w.decode("utf-8", "replace"), c, n if c > -2 else 0) for c, own in counts.items() for w, n in own.items()]
            counts.clear()
            words, where, numbers = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "class": pa.array(where, pa.int32()),
                                               "n": pa.array(numbers, pa.int64())})

        for batch in slices(batches):
            for text, lang, training in zip(*(batch[c].to_pylist() for c in ("text", "lang", "training"))):
                own = counts.setdefault(places.get(lang, -1) if training else -2, Counter())
                own.update(words_of(text))
                own[b""] += 1
            if sum(map(len, counts.values())) > COUNTED_WORDS:
                yield out()
        yield out()

    return (docs.select("text", "lang", "training").mapInArrow(count, "word string, class int, n long").groupBy("word")
            .agg(F.sum("n").alias("total"),
                 F.array(*[F.sum(F.when(F.col("class") == i, F.col("n")).otherwise(0)) for i in range(len(classes))])
                 .cast("array<long>").alias("by_class")))


def adapt_pieces(words: DataFrame, vocabulary: Lattice, passes: int = 3, prior: float = 1000.0) -> Lattice:
    """Fit the pieces' probabilities to the distinct training words by expectation maximisation.

    The vocabulary's own probabilities are the first guess and weigh as much as ``prior`` uses of pieces
    throughout.  Each pass returns one number for each piece and task.
    """
    known, lattice = prior * np.exp(vocabulary.log_p), vocabulary
    for _ in range(passes):
        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(lattice.pieces))
            for batch in batches:
                used += lattice.expected([w.encode() for w in batch["word"].to_pylist()])
            at = np.flatnonzero(used > 1e-9)
            yield pa.RecordBatch.from_pydict({"piece": at, "used": used[at]})

        found = (words.where("total > 0 AND word != ''").select("word").mapInArrow(expect, "piece long, used double")
                 .groupBy("piece").agg(F.sum("used").alias("used")).toPandas())
        weights = known.copy()
        weights[found["piece"]] += found["used"]
        lattice = Lattice(vocabulary.pieces, np.log(weights / weights.sum()))
    return lattice


def score_texts(docs: DataFrame, training: Column, vocabulary: bytes, key: str = "doc_id", text: str = "text",
                lang: str = "lang", corpus_weight: float = 1000.0) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Tokens are the words and one end for each text; null and white texts have
    the end alone.  ``training`` says which rows the model learns from.
    ``base_score`` is the add-one unigram log10 probability over words,
    ``score`` that of the lattice model.  Every language of the training rows has
    frequencies of its own, so the tables of words get a column for each.
    ``corpus_weight`` is the weight of the corpus, in tokens, against the words
    that a text has shown so far.

    Frequent words are looked up where texts are read.  All others are joined
    as rows, so no table of words has to fit into memory.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"), F.coalesce(training, F.lit(False)).alias("training"))
    classes = sorted(r["lang"] for r in rows.where("training AND lang IS NOT NULL").select("lang").distinct().collect())
    words = staged(count_words(rows, classes), "word_counts")
    lattice = adapt_pieces(words, vocabulary_lattice(vocabulary))

    # tokens, distinct tokens, and how many of those came once and twice: for all, then for each language
    per = lambda c: [F.sum(c), F.count_if(c > 0), F.count_if(c == 1), F.count_if(c == 2)]
    got = words.agg(*per(F.col("total")), *[x for i in range(len(classes)) for x in per(F.col("by_class")[i])]).first()
    stats = np.array([x or 0 for x in got], np.float64).reshape(-1, 4)
    n, v = stats[0, :2]
    ends = words.where("word = ''").select("by_class").first()
    prior = np.array([*(ends[0] if ends else []), 1], np.float64) + 1
    prior = np.log(prior / prior.sum())

    def log_scores(words: list[str], counts: np.ndarray) -> np.ndarray:
        """(words, 2 + classes): base log10, common log, and log for each language; ``counts``: total, then by class."""
        back = lattice.log_words([w.encode() for w in words])
        back[np.array([w == END for w in words], bool)] = math.log(1e-3)
        out = [np.log10((counts[:, 0] + 1) / (n + v + 1))]
        for c, (tokens, distinct, once, twice) in zip(counts.T, stats):
            discount = min(0.95, max(0.05, once / max(once + 2 * twice, 1)))
            if tokens:
                with np.errstate(divide="ignore"):  # words without a count have the lattice's share alone
                    own = np.log(np.maximum(c - discount, 0) / tokens)
                mixed = np.logaddexp(own, math.log(discount * distinct / tokens) + back)
            else:
                mixed = back
            out.append(mixed)
            back = mixed if len(out) == 2 else back  # languages fall back on the common frequencies
        return np.stack(out, axis=1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch["total"].to_numpy()
            by_class = batch["by_class"].flatten().to_numpy().reshape(len(total), -1) if classes else np.zeros((len(total), 0))
            logs = log_scores(batch["word"].to_pylist(), np.concatenate([total[:, None], by_class], axis=1))
            yield pa.RecordBatch.from_pydict({"word": batch["word"], "total": total, "known": (total > 0).astype(np.int64),
                                              **{f"s{i}": c for i, c in enumerate(logs.T)}})

    sums = [f"s{i}" for i in range(2 + len(classes))]
    table = staged(words.mapInArrow(scored, "word string, total long, known long, " + ", ".join(f"{s} double" for s in sums)),
                   "word_scores")
    frequent = table.where(F.col("total") >= max(1.0, n / FREQUENT_ONE_IN)).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        ({w.encode(): i for i, w in enumerate(frequent["word"])}, frequent[["known", *sums]].to_numpy(np.float64)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text a row with the sums over frequent words, and a row for each other word."""
        places, values = shared.value
        values = np.concatenate([values, np.zeros((1, values.shape[1]))])
        made = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            own = [[*words_of(t), b""] for t in batch["text"].to_pylist()]
            lengths = np.array([len(ws) for ws in own])
            flat = [w for ws in own for w in ws]
            numbered: dict[bytes, int] = {}
            ids = np.fromiter((numbered.setdefault(w, len(numbered)) for w in flat), np.int64, len(flat))
            at = np.fromiter((places.get(w, -1) for w in numbered), np.int64, len(numbered))[ids]
            before = earlier_occurrences(np.repeat(np.arange(len(own)), lengths) * len(numbered) + ids)
            terms = values[at]
            again = np.flatnonzero((before > 0) & (at >= 0))
            terms[again, 2:] = np.log(np.exp(terms[again, 2:]) + before[again, None] / corpus_weight)
            found = np.add.reduceat(terms, np.cumsum(lengths) - lengths, axis=0)
            # the sum of log(1 + i / corpus_weight) over all places i of a text
            found[:, 2:] -= np.array([math.lgamma(corpus_weight + m) - math.lgamma(corpus_weight) - m * math.log(corpus_weight)
                                      for m in lengths.tolist()])[:, None]
            rows_made = made + np.arange(len(own))
            made += len(own)
            rare = np.flatnonzero(at < 0)
            blank = pa.nulls(len(rare), pa.float64())
            yield pa.RecordBatch.from_pydict({
                "row": rows_made, "key": batch["key"], "word": pa.nulls(len(own), pa.string()),
                "before": pa.nulls(len(own), pa.int64()), "tokens": lengths,
                **dict(zip(["known", *sums], map(pa.array, found.T)))})
            yield pa.RecordBatch.from_pydict({
                "row": np.repeat(rows_made, lengths)[rare], "key": pa.nulls(len(rare), pa.int64()),
                "word": pa.array([flat[i].decode("utf-8", "replace") for i in rare.tolist()], pa.string()),
                "before": before[rare], "tokens": pa.nulls(len(rare), pa.int64()), **{name: blank for name in ["known", *sums]}})

    parts = staged(rows.select("key", "text").mapInArrow(
        read, "row long, key long, word string, before long, tokens long, known double, " + ", ".join(f"{s} double" for s in sums)), "text_scores")
    numbers = ["known", *sums]
    again = [F.when(F.col("before") > 0, F.log(F.exp(s) + F.col("before") / corpus_weight)).otherwise(F.col(s)).alias(s)
             for s in sums[1:]]
    others = (parts.where("word IS NOT NULL").select("row", "word", "before").join(table.select("word", *numbers), "word")
              .select("row", F.lit(None).cast("long").alias("key"), F.lit(0).cast("long").alias("tokens"), "known", "s0", *again))
    whole = (parts.where("word IS NULL").select("row", "key", "tokens", *numbers).unionByName(others).groupBy("row")
             .agg(F.max("key").alias("key"), F.sum("tokens").alias("n_tokens"), *[F.sum(c).alias(c) for c in numbers]))
    logs = [F.col(s) + float(p) for s, p in zip(sums[1:], [prior[-1], *prior[:-1]])]
    most = F.greatest(*logs) if len(logs) > 1 else logs[0]
    return whole.select(F.col("key").alias(key), "n_tokens", F.col("known").cast("long").alias("n_known"),
                        F.lit(int(n)).cast("long").alias("train_tokens"), F.col("s0").alias("base_score"),
                        ((most + F.log(sum((F.exp(x - most) for x in logs), F.lit(0.0)))) / float(np.log(10))).alias("score"))
