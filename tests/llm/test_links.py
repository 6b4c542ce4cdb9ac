"""Embedding links, fingerprints and components against brute force, on rows made up for the test."""

import numpy as np
import pytest
import xxhash

from riskloom.llm import components, embedding_links, simhash


def groups(ids, links):
    """Smallest reachable id of each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((12, 8))
    vectors = np.concatenate([base, base[:6] + 0.05 * rng.standard_normal((6, 8)), base[:4] * 3, base[:3] + 0.1 * rng.standard_normal((3, 8))])
    rows = [(i, v.tolist(), i % 2 if i < 6 else 0) for i, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [], 0), (102, [0.0] * 8, 0), (103, [float("nan")] + [1.0] * 7, 0),
             (104, vectors[0].tolist(), None), (105, [None] + [1.0] * 7, 0), (106, [1.0, 2.0], 0), (107, [2.0, 4.0], 0)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, label int, n_links int")
    good = {i: (np.array(v) / np.linalg.norm(v), y) for i, v, y in rows
            if v and y is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = [(i, j) for i in good for j in good if i < j and good[i][1] == good[j][1] and len(good[i][0]) == len(good[j][0])
             and good[i][0] @ good[j][0] >= 0.98]
    assert links
    root = groups([r[0] for r in rows], links)
    want = {i: (sum(i in x for x in links), root[i], root[i] == i) for i, _, _ in rows}
    for tile in (3, 1024):
        got = embedding_links.link_embeddings(df, tile_rows=tile).collect()
        assert len(got) == len(rows) and {r[0]: tuple(r)[1:] for r in got} == want


def test_empty_table_has_no_links(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_links.link_embeddings(empty).count() == 0
    assert simhash.group_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r[0]: r[1] for r in got.collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("run_rows", [2, 2048])
def test_fingerprints_within_three_bits_are_found(spark, run_rows):
    rng = np.random.default_rng(1)
    prints = set()
    for value in rng.integers(-2 ** 63, 2 ** 63, 20):
        prints.add(int(value))
        for _ in range(6):
            for bit in rng.choice(64, rng.integers(1, 5), replace=False):
                value = int(np.int64(value) ^ np.int64(np.uint64(1) << np.uint64(bit)))
            prints.add(value)
    near = lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3
    links = [(a, b) for a in prints for b in prints if a < b and near(a, b)]
    found = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "f long"), 3, run_rows).collect()
    assert groups(prints, [(r[0], r[1]) for r in found]) == groups(prints, links)


def test_documents_group_by_fingerprint(spark):
    texts = [None, "", " \n", "One two", "ONE two", "a b c d e f g", "A b c d e f g", "x" * 5000, "é è ê ü"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "one two", "kept")]
    got = simhash.group_documents(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    by_id = {r["doc_id"]: r for r in got}
    assert len(got) == len(rows)
    assert [by_id[i]["component_id"] for i in range(7)] == [0, 0, 0, 3, 3, 5, 5] and by_id[None]["component_id"] == 3
    assert by_id[0]["fingerprint"] == 0
    assert by_id[3]["fingerprint"] % 2 ** 64 == xxhash.xxh64_intdigest(b"one two", 42)
