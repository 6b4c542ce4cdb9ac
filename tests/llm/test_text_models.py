"""Learned text operators on small corpora made up for the test, and page extraction."""

import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import html_text, language_id, lattice_lm, quality_rules, toxicity

STEMS = {"aa": ["bal", "dor", "mek", "tis"], "bb": ["qua", "xef", "zuy", "wok"]}


def sentence(rng, lang, words=30):
    return " ".join("".join(rng.choices(STEMS[lang], k=rng.randint(1, 3))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def corpus():
    """Two invented languages; every fifth document holds a made-up insult with a varying ending."""
    rng, rows = random.Random(4), []
    for i in range(300):
        lang, toxic = ("aa", "bb")[i % 2], int(i % 5 == 0)
        words = sentence(rng, lang).split()
        if toxic:
            words.insert(rng.randrange(len(words)), "grumf" + rng.choice(["", "o", "tis", "wok,"]))
        rows.append((i, " ".join(words), lang, toxic))
    return rows


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string, lang string, toxic int")


ODD = [(900, None), (901, ""), (902, " \n "), (903, "12 34 !!"), (904, "bal " * 20_000), (None, "bal dor")]


def test_toxic_words_are_found_in_held_out_documents(spark, docs, corpus):
    field = toxicity.fit_toxicity(docs, docs.where("doc_id >= 100").select("doc_id", "toxic"))
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, field).collect()}
    held = [r for r in corpus if r[0] < 100]
    assert np.mean([(got[i]["score"] >= 0.5) == bool(y) for i, _, _, y in held]) >= 0.95
    text, spans = corpus[0][1], got[0]["spans"]
    assert [text[a:b].startswith("grumf") for a, b in spans] == [True]
    odd = toxicity.score_toxicity(spark.createDataFrame(ODD, "toxicity long, text string"), field).collect()
    assert len(odd) == len(ODD) and all(r["toxicity"]["score"] < 0.5 for r in odd)


def test_languages_of_held_out_documents(spark, docs, corpus):
    net = language_id.fit_languages(docs.where("doc_id >= 100"))
    got = {r["doc_id"]: r["language"] for r in language_id.identify_languages(docs, net).collect()}
    assert np.mean([got[i]["lang"] == lang for i, _, lang, _ in corpus if i < 100]) >= 0.95
    assert all(0 <= x["score"] <= 1 for x in got.values())
    odd = {r[0]: r["language"]["lang"] for r in language_id.identify_languages(spark.createDataFrame(ODD, "id long, text string"), net).collect()}
    assert [odd[i] for i in (900, 901, 902, 903, 904)] == ["und"] * 4 + ["aa"]


def test_languages_without_words_or_with_long_texts_only(spark, docs, corpus):
    """Language cc has only a line break, dd only a long text; both are made up for the test."""
    more = spark.createDataFrame([(901, "\n", "cc", 0), (902, "hij klim nop " * 2000, "dd", 0)], docs.schema)
    net = language_id.fit_languages(docs.where("doc_id >= 100").unionByName(more))
    assert net.languages == ["aa", "bb", "dd"]
    held = docs.where("doc_id < 100").unionByName(spark.createDataFrame([(903, "nop klim hij", "dd", 0)], docs.schema))
    got = language_id.identify_languages(held, net).select("doc_id", "lang", "language.lang").collect()
    assert np.mean([r[1] == r[2] for r in got]) >= 0.95 and all(r[2] == "dd" for r in got if r[0] == 903)


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    net = language_id.train(["ab"], ["x"], hidden=3)
    net.languages, net.weights = ["x", "y"], [rng.standard_normal(w.shape[:-1] + (2,) if i > 5 else w.shape) for i, w in enumerate(net.weights)]
    letters, mask = language_id.windows([b"abc", b"d", b"bb"])
    truth = np.array([0, 1, 1])
    loss = lambda: -(np.log(net.probabilities(letters, mask)[:, np.arange(3), truth]) * mask).sum() / mask.sum()
    for w, g in zip(net.weights, language_id.gradients(net, letters, mask, truth)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += 1e-5
        high = loss()
        w[at] -= 2e-5
        assert math.isclose((high - loss()) / 2e-5, g[at], rel_tol=1e-3)
        w[at] += 1e-5


def test_likelihood(spark, docs, corpus):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocabulary = f.read()
    new = [(-1, "zorbl zorbl zorbl zorbl"), (-2, "zorbl zorbf zorbk zorbd")]
    odd = spark.createDataFrame([(*r, None, 0) for r in [*ODD, *new]], docs.schema)
    got = lattice_lm.score_texts(docs.unionByName(odd), F.col("doc_id") >= 100, vocabulary).collect()
    rows = {r[0]: (r[1] or "").encode().lower().split() + [None] for r in [*corpus, *ODD, *new]}
    seen = Counter(w for i, ws in rows.items() if i is not None and i >= 100 for w in ws)
    total, gain = sum(seen.values()), 0
    assert len(got) == len(rows)
    for r in got:
        words = rows[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in seen for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words), rel_tol=1e-9)
        gain += (r["score"] - r["base_score"]) * (r["doc_id"] is not None and r["doc_id"] < 100)
        assert r["score"] < 0
    assert gain > 0
    scores = {r["doc_id"]: r["score"] for r in got}
    assert scores[-1] > scores[-2] + 3  # a text's own new words are likelier to come again


def test_likelihood_of_a_long_unseen_word(spark, docs, monkeypatch):
    fitted, fit = [], lattice_lm.adapt_pieces
    monkeypatch.setattr(lattice_lm, "adapt_pieces", lambda *a: fitted.append(fit(*a)) or fitted[0])
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocabulary = f.read()
    word = "".join(random.Random(1).choices("abcdefgh", k=10_000))
    rows = docs.where("doc_id < 60").withColumn("lang", F.lit(None).cast("string"))
    new = spark.createDataFrame([(-1, word, None, 0)], docs.schema)
    got = lattice_lm.score_texts(rows.unionByName(new), F.col("doc_id") >= 0, vocabulary).where("doc_id = -1").first()
    log_p, data = dict(zip(fitted[0].pieces, fitted[0].log_p.tolist())), f" {word}".encode()
    ahead = [0.0]
    for stop in range(1, len(data) + 1):
        terms = [ahead[at] + log_p[data[at:stop]] for at in range(max(0, stop - 40), stop) if data[at:stop] in log_p]
        ahead.append(max(terms) + math.log(sum(math.exp(x - max(terms)) for x in terms)))
    seen = Counter(w for r in rows.collect() for w in [*r["text"].split(), None])
    total, times = sum(seen.values()), Counter(seen.values())
    discount = min(0.95, max(0.05, times[1] / (times[1] + 2 * times[2])))
    unseen = discount * len(seen) / total
    want = math.log(unseen) + ahead[-1] + math.log((seen[None] - discount) / total + unseen * 1e-3) - math.log(1 + 1 / 1000)
    assert math.isclose(got["score"], want / math.log(10), rel_tol=1e-9)


def test_likelihood_knows_all_languages(spark, docs):
    """Ten made-up languages with the same texts but for the first letter of each word."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocabulary = f.read()
    rng = random.Random(3)
    texts = [rng.choices(range(10, 40), k=30) for _ in range(12)]
    rows = [(100 * n + i, " ".join(f"{x}{w}" for w in text), x, 0) for n, x in enumerate("abcdefghij") for i, text in enumerate(texts)]
    got = lattice_lm.score_texts(spark.createDataFrame(rows, docs.schema), F.col("doc_id") % 100 > 0, vocabulary).collect()
    held = [r["score"] for r in got if r["doc_id"] % 100 == 0]
    assert len(held) == 10 and max(held) - min(held) < 1


def test_earlier_occurrences():
    assert lattice_lm.earlier_occurrences(np.array([5, 3, 5, 5, 3, 9])).tolist() == [0, 0, 1, 2, 1, 0]
    assert lattice_lm.earlier_occurrences(np.array([], np.int64)).tolist() == []


def test_lattice_adds_up_all_segmentations():
    pieces = [b" a", b"b", b"ab", b" ab", b" ", b"a"]
    lattice = lattice_lm.Lattice(pieces, np.log([0.1, 0.2, 0.05, 0.3, 0.15, 0.2]))
    want = 0.3 + 0.1 * 0.2 + 0.15 * 0.05 + 0.15 * 0.2 * 0.2
    assert math.isclose(math.exp(lattice.log_words([b"ab"])[0]), want)
    assert math.isclose(lattice.expected([b"ab"]) @ [len(p) for p in pieces], 3)


@pytest.fixture(scope="module")
def vocabulary_lattice():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return lattice_lm.vocabulary_lattice(f.read())


def test_lattice_has_pieces_of_any_length(vocabulary_lattice):
    longest = max((p for p in vocabulary_lattice.pieces if p.startswith(b" ")), key=len)
    own = vocabulary_lattice.log_p[vocabulary_lattice.pieces.index(longest)]
    assert len(longest) > 16 and vocabulary_lattice.log_words([longest[1:]])[0] >= own


def test_words_of_mixed_lengths_match_a_plain_recursion(vocabulary_lattice, monkeypatch):
    monkeypatch.setattr(lattice_lm, "BYTES_AT_ONCE", 700)
    log_p = dict(zip(vocabulary_lattice.pieces, vocabulary_lattice.log_p.tolist()))
    rng = random.Random(2)
    words = [b"", *("".join(rng.choices("thereéäмир监梦", k=rng.randint(1, 60))).encode() for _ in range(100))]
    for word, got in zip(words, vocabulary_lattice.log_words(words)):
        data, ahead = b" " + word, [1.0]
        for stop in range(1, len(data) + 1):  # scaled at each place so that long words don't vanish
            ahead.append(sum(ahead[at] * math.exp(log_p[data[at:stop]] + 9 * (stop - at))
                             for at in range(max(0, stop - 60), stop) if data[at:stop] in log_p))
        assert math.isclose(got, math.log(ahead[-1]) - 9 * len(data), rel_tol=1e-9)


def test_text_without_spaces_is_read_at_once(vocabulary_lattice):
    """A thousand made-up sentences without spaces take about half a second; one by one they would take minutes."""
    rng = random.Random(5)
    sentences = ["".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(rng.randint(100, 160))).encode() for _ in range(1000)]
    began = time.perf_counter()
    assert (vocabulary_lattice.log_words(sentences) < -100).all()
    assert time.perf_counter() - began < 5


def test_quality_rules_and_ratio(spark):
    good = [(i, sentence(random.Random(i), "aa"), 1) for i in range(60)]
    junk = [(100 + i, " ".join(f"{w}%%$" for w in sentence(random.Random(i), "aa").split()), 0) for i in range(15)]
    rows = [*good, *junk, *[(i, t, 0) for i, t in ODD], (905, "a b c d e " * 4, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ratio = quality_rules.fit_ratio(docs, docs.where("quality = 1 AND doc_id < 40").select("doc_id"))
    got = {r["doc_id"]: r["quality"] for r in quality_rules.judge_quality(docs, ratio).collect()}
    assert all(got[i]["kept"] for i, _, _ in good) and not any(got[i]["kept"] for i, _, _ in junk)
    assert got[900]["base_failed"] and got[905]["n_repeat_words"] == 20
    for i, text, _ in rows:
        words = (text or "").split()
        if len(words) > 1000:
            continue
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-comments"><header>Site, name.</header>
<nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">We use cookies, of course.</div>%s
<aside>More, to read.</aside><div id="comments"><p>First, I say!</p></div><form>Search <input></form>
<footer>&copy; us.</footer><script>var a = "</p><p>no";</script></body>"""
BODY = "<h1>A title</h1><p>Some <b>bold</b> text, with a&nbsp;mark &amp; more.<p>Second   paragraph, longer than the first one.<br>End.</p><p>Be.</p>"
TEXT = "A title Some bold text, with a mark & more. Second paragraph, longer than the first one. End. Be."


@pytest.mark.parametrize("html,text", [(PAGE % f"<article>{BODY}</article>", TEXT), (PAGE % f"<div><div class=post>{BODY}</div></div>", TEXT),
                                       (PAGE % "", ""), (None, ""), ("", ""), ("just text", "just text"), ("<p>a<!-- b --> c < d", "a c < d")])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("times", [1, 40])
@pytest.mark.parametrize("marked", ["<div>%s</div>", "<article>%s</article>"])
def test_main_text_from_sibling_containers(marked, times):
    """The same layout with a short and a long middle part; the text is made up for the test."""
    middle = ["A longer part of the text, with several words, stands in the middle of the page."] * times
    html = (f"<body><div><a href=x>Home</a> <a href=y>About</a></div><div><h1>The title</h1></div><div><p>A lead, in short.</p></div>"
            f"{marked % ''.join(f'<p>{p}</p>' for p in middle)}<div><h2>Last</h2><p>The end, at last.</p></div>"
            "<div><ul><li><a href=x>Terms</a></li><li><a href=y>Contact</a></li></ul></div></body>")
    assert html_text.main_text(html) == " ".join(["The title", "A lead, in short.", *middle, "Last", "The end, at last."])


@pytest.mark.parametrize("wrapper", ['div class="layout has-sidebar"', 'div class="no-comments"', 'div id="search-page"', "form"])
@pytest.mark.parametrize("inner", ["<article>%s</article>", "<div>%s</div>"])
def test_main_text_in_a_wrapper_with_a_noise_word(wrapper, inner):
    html = f"<body><{wrapper}>{inner % BODY}<div class='sidebar'><p>More, to read.</p></div></{wrapper.split()[0]}></body>"
    assert html_text.main_text(html) == TEXT


def test_main_text_without_long_comments():
    comments = "<p>Well, I for one do not agree with this, as I said before.</p>" * 20
    assert html_text.main_text(f"<body><div>{BODY}</div><div id='comments'>{comments}</div></body>") == TEXT


def test_all_toxic_marginals_count():
    """Documents of 50 words with 0, 1, 3 and 6 words of probability 0.7 are ranked by them."""
    odds, lengths = np.full(200, 1e-3), np.full(4, 50)
    for d, n in enumerate([0, 1, 3, 6]):
        odds[50 * d:50 * d + n] = 0.7 / 0.3
    seen = toxicity.evidence(odds, lengths)
    assert np.allclose(np.exp(4 * seen[:, 1]), [n * math.log(0.3) ** 4 + (50 - n) * math.log1p(1e-3) ** 4 for n in (0, 1, 3, 6)])
    labels = np.array([0.0, 0.0, 1.0, 1.0])
    scores = seen @ toxicity.fit_mapping(seen, labels, np.ones(4))
    assert (np.diff(scores) > 0).all() and scores[0] < 0 < scores[2]


def test_documents_with_doubtful_words_are_ranked_and_marked(spark):
    """Words made up for the test, with weights that give them probabilities of 0.6 and 0.8."""
    weights = np.zeros(toxicity.FEATURES)
    for word, p in (("grumf", 0.6), ("zzgrob", 0.8), ("bal", 0.001)):
        weights[toxicity.features(word.encode())[0]] = math.log(p / (1 - p))
    docs = spark.createDataFrame([(0, "bal bal bal"), (1, "bal grumf bal"), (2, "bal zzgrob bal"), (3, "grumf zzgrob bal")], "id long, text string")
    got = [r["toxicity"] for r in toxicity.score_toxicity(docs, toxicity.Field(weights, np.zeros((2, 2)))).orderBy("id").collect()]
    assert 0 < got[0]["score"] < got[1]["score"] < got[2]["score"] < got[3]["score"]
    assert [len(r["spans"]) for r in got] == [0, 1, 1, 2]


def test_deeply_nested_pages_take_linear_time():
    began = time.process_time()
    found = html_text.main_text("<div>word " * 100_000 + "</b></div>" * 100_000)
    assert set(found.split()) <= {"word"}
    assert time.process_time() - began < 20  # about 2 s; searching all open elements at each tag would take hours
