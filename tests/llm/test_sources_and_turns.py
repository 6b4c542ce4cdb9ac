"""Conversation repair, source mixing and source differences against plain versions of the same definitions."""

import hashlib
import heapq
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import conversation_repair as R
from riskloom.llm import source_divergence as D
from riskloom.llm import source_mix as X

NEXT = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}


def faults(rows):
    """(role, text, fault) of sorted turns."""
    seen, found = set(), []
    for _, role, text in rows:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = ("blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else None)
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def cheapest_repair(turns):
    """(cost, edits, repaired turns) by searching all edit sequences in the order of cost and letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "assistant"):
            return cost, edits, out
        if (i, last) in done:
            continue
        done.add((i, last))
        heapq.heappush(heap, (cost + 2, edits + "I", i, NEXT[last], (*out, (NEXT[last], ""))))
        if i == len(turns):
            continue
        role, text, fault = turns[i]
        heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last, out))
        if fault not in ("blank", "duplicate"):
            more = cost + (fault == "truncated")
            if role == NEXT[last] or role == "system" and not last:
                heapq.heappush(heap, (more, edits + "K", i + 1, role, (*out, (role, text))))
            heapq.heappush(heap, (more + 2, edits + "R", i + 1, NEXT[last], (*out, (NEXT[last], text))))


def invented_turns():
    """Conversations made up for the test: random roles, gaps, repeats, blank and cut off texts, nulls."""
    draw, rows = np.random.default_rng(5), []
    for conv in range(60):
        for turn in range(int(draw.integers(1, 12))):
            role = draw.choice(["system", "user", "assistant", "user", "assistant", "tool"])
            text = draw.choice(["Yes.", "No!", " ", "and then", "Why? ", "", f"Answer {turn}."])
            for _ in range(int(draw.integers(0, 3))):
                rows.append((conv, None if draw.random() < 0.05 else int(turn), str(role), str(text)))
    rows += [(70, 1, None, None), (71, None, "user", "Hello."), (None, 1, "user", "Lost.")]
    # a long one without any usable role, which guesses about the costs behind a chunk don't settle
    return rows + [(72, i, "tool", f"Line {i}.") for i in range(301)]


@pytest.mark.parametrize("bits", [2, 12])
def test_repairs_are_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(R, "CHUNK_BITS", bits)  # chunks of 4 turns cut most conversations
    rows = invented_turns()
    summary, repaired = R.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    have = {r["conv_id"]: r for r in summary.join(R.digest_conversations(repaired), "conv_id", "left").collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn, role or "", text or ""))
    del by_conv[None]
    assert set(have) == set(by_conv)
    for conv, turns in by_conv.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        found, numbers, got = faults(turns), {t[0] for t in turns if t[0] is not None}, have[conv]
        cost, edits, out = cheapest_repair(found)
        assert (got["cost"], got["audit"]) == (cost, edits)
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [sum(t[2] == f for t in found)
                                                                         for f in ("blank", "duplicate", "truncated")]
        assert got["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert got["sha256"] == (digest if out else None)


def test_no_turns_give_no_repairs(spark):
    summary, repaired = R.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert summary.count() == repaired.count() == 0


def test_nearest_sum_is_the_best_of_all():
    draw = np.random.default_rng(3)
    for _ in range(40):
        sizes = draw.choice(np.arange(1, 30), 5, replace=False)
        counts, budget = draw.integers(0, 3, 5), int(draw.integers(1, 80))
        taken = X.nearest_sum(sizes, counts, budget)
        sums = {sum(s * int(n) for s, n in zip(sizes, take)) for take in np.ndindex(*(counts + 1))}
        assert (taken <= counts).all() and (taken >= 0).all()
        assert abs(int((taken * sizes).sum()) - budget) == min(abs(s - budget) for s in sums)


def test_large_budgets_are_met_with_few_words_in_the_knapsack():
    sizes, counts = np.arange(1, 2001), np.full(2000, 50)
    taken = X.fit_budget(sizes, counts, 40_000_001, knapsack=5000)
    assert (taken * sizes).sum() == 40_000_001 and (taken <= counts).all()
    assert X.fit_budget(np.array([9_000_000]), np.array([3]), 10_000_000, knapsack=5000).tolist() == [1]


def shared_by_weight(sizes, weights, most):
    """Targets by sharing the excess again and again; ``sizes`` by source in order."""
    target, full = {}, set()
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = [s for s in sizes if s not in full]
        target = {s: most * sizes[s] for s in full} | {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark):
    draw = np.random.default_rng(1)
    source = ["b"] * 300 + ["a"] * 20 + ["c"] * 40 + [None] * 60 + ["empty"] * 3
    rows = [(i, None if s == "empty" else "w " * int(draw.integers(0, 60)), s) for i, s in enumerate(source)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("of another table"))
    mixed = X.mix_sources(docs, (5, 2, 1))
    got = mixed.toPandas()
    assert sorted(got["doc_id"]) == list(range(len(rows)))
    again = X.mix_sources(docs.repartition(5), (5, 2, 1)).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    words = {i: len((t or "").split()) for i, t, _ in rows}
    sizes = {s: sum(words[i] for i, _, of in rows if of == s) for s in ["a", "b", "c", "empty", None]}
    want, taken = shared_by_weight(sizes, (5, 2, 1), 3), Counter()
    for doc, size, whole, target, times, words_taken in got.itertuples(index=False):
        of = source[doc]
        assert (size, whole, words_taken) == (words[doc], sizes[of], size * times) and 0 <= times <= 3
        assert target == pytest.approx(want[of])
        taken[of] += words_taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_mix_of_nothing(spark):
    assert X.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string"), (5, 2, 1)).count() == 0


TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_pointers_sort_whole_words():
    texts = ["The internationalisation, internationalised THE", "", "é Éa internationalisation" + "x" * 40, "tail", "ends", " the "]
    data = [t.encode() for t in texts]
    letters, starts, lengths, docs = D.word_pointers(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    order, first = D.sort_pointers(letters, starts, lengths)
    words = [(letters[s:s + n].tobytes(), int(d)) for s, n, d in zip(starts[order], lengths[order], docs[order])]
    assert words == sorted((w.encode(), i) for i, t in enumerate(texts) for w in TERM.findall(lowered(t)))
    assert [i for i, f in enumerate(first) if f] == [i for i in range(len(words)) if not i or words[i][0] != words[i - 1][0]]


def test_source_differences_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(D, "SHARD_BYTES", 300)
    monkeypatch.setattr(D, "TERMS_AT_A_TIME", 7)
    draw, rows = np.random.default_rng(2), []
    words = ["alpha", "Beta", "gammagamma", "gammagammb", "delta's", "été", "x", "alphabetical", "日本語", "a1b"]
    for i in range(150):
        text = " ".join(draw.choice(words, int(draw.integers(0, 12)), p=np.arange(1, 11) / 55))
        rows.append((["en", "fr", None][i % 3], str(draw.choice(["s1", "s2", "s3"])), text if i % 20 else None))
    rows += [("xx", "s1", "rare"), ("xx", "s2", None), ("en", "silent", "")]
    got = D.audit_sources(spark.createDataFrame(rows, "lang string, source string, text string"), least_documents=10, top=3)

    count, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = Counter(TERM.findall(lowered(text or "")))
        count[lang or "", source].update(found)
        documents[lang or ""].update(found.keys())
    want = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 10]
        sources = sorted(s for of, s in count if of == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(count[lang, s]) for s in sources}
        q = shares(sum((count[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in sources if o != s)
            terms = sorted((-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept
                           if count[lang, s][t] and p[s][t] > q[t])[:3]
            want |= {(lang, s, "pair", o, -v, r) for r, (v, o) in enumerate(pairs, 1)}
            want |= {(lang, s, "term", t.decode(), -v, r) for r, (v, t) in enumerate(terms, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_shares_are_exact_beyond_doubles():
    count, total = np.array([8_999_999_999_999_990, 7, 123_456_789_012_345]), np.array([8_999_999_999_999_999] * 3)
    assert D.parts_per_billion(count, total).tolist() == [10 ** 9 * int(c) // int(t) for c, t in zip(count, total)]


def test_no_documents_no_differences(spark):
    assert D.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
