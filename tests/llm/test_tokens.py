"""Token ids, files and packing: exact round trips and comparison with the tokenizer libraries."""

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st

from riskloom.llm import byte_pairs, packing, text_encoder, token_files
from riskloom.llm.shared import tokenizer_file
from riskloom.sources.sinks import run_folder

ODD = ["", "  a  b \n c", "a\r\nb c  ", "\n\nx", "'s it's  I'll.", "x" * 3000, "<|endoftext|> hi \x1c y", " \n", "a \n b", "é ΟΔΟΣ. ",
       "日本語 テスト 123abc", "word, word. word!? word", "tab\tand space"]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    whole = text_encoder.library_encoder(tokenizer_file(name))
    assert text_encoder.TextEncoder(whole, limit=5)(ODD * 2) == whole(ODD * 2)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_together(name, monkeypatch):
    whole, asked = text_encoder.library_encoder(tokenizer_file(name)), []
    monkeypatch.setattr(text_encoder, "library_encoder", lambda _: lambda texts: (asked.append(len(texts)), whole(texts))[1])
    words = ["Straße", "ΟΔΟΣ", "日本語", "a", "internationalisation", "é"]
    encode = text_encoder.word_encoder(tokenizer_file(name))
    assert encode(words) == whole([" " + w for w in words])
    assert asked == [1]
    words.append("İx")  # in lower case its dot is a character of its own, which is no letter
    assert encode(words) == whole([" " + w for w in words])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_are_read_from_arrow(name):
    whole = text_encoder.library_encoder(tokenizer_file(name))
    texts = pa.array([*ODD, None, "no end. Straße\nno|end,"] * 2)
    encoder = text_encoder.shared_encoder(tokenizer_file(name))
    assert encoder(texts[3:]) == encoder(texts[3:]) == whole([t or "" for t in texts[3:].to_pylist()])


def test_byte_pairs_equal_tiktoken():
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    peer = tiktoken.Encoding("peer", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = text_encoder.TextEncoder(byte_pairs.rank_encoder(ranks))
    for text, ids in zip(ODD, encoder(ODD)):
        assert np.frombuffer(ids, np.uint32).tolist() == peer.encode_ordinary(text)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 60_000) | st.integers(0, 3), max_size=300))
def test_words_hold_any_ids(ids):
    ids = np.array(ids, np.uint32)
    assert np.array_equal(token_files.unpack_ids(*token_files.pack_ids(ids), len(ids)), ids)


def test_files_keep_order_and_ids(spark, definition):
    rows = [(50 - i, t, "x") for i, t in enumerate([*ODD, None])]
    path = run_folder(spark, "token_file_test")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5), path, definition, 0)
    got = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    whole, start = text_encoder.library_encoder(definition), 0
    for (key, text, _), row in zip(sorted(rows), got, strict=True):
        ids = np.frombuffer(whole([text or ""])[0], np.uint32).tolist() + [0]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (key, start, ids)
        start += len(ids)


def test_byte_pair_column_round_trip(spark):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.encode_texts(spark.createDataFrame([(t,) for t in [*ODD, None]], "text string"), ranks)
    for text, back in coded.select("text", byte_pairs.decoded(coded["ids"], ranks)).collect():
        assert bytes(back) == (text or "").encode()


def test_sequences_are_gapless_and_few(spark):
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(3, 1, 3000).astype(int) + 1, 100).tolist() + [100, 1]
    df = spark.createDataFrame([(i, n, 9) for i, n in enumerate(lengths)], "doc_id long, length long, offset int")
    rows = packing.pack(df, 100, group_rows=400).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(lengths)))
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in map(sorted, sequences.values()):
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1].tolist()] and sum(n for _, n in parts) <= 100
    assert len(sequences) <= 1.01 * -(-sum(lengths) // 100) + 1


def test_only_long_texts_are_cut(spark, definition):
    df = spark.createDataFrame([(1, "a b c d e"), (2, None), (3, "a b c")], "doc_id long, text string")
    got = packing.token_pieces(df, definition, 0, 4).orderBy("doc_id", "piece").collect()
    assert [tuple(r)[:4] for r in got] == [(1, 0, 0, 4), (1, 1, 4, 2), (2, 0, 0, 1), (3, 0, 0, 4)]
