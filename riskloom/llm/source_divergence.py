"""How the sources of a language differ in their words.

Words are counted by sorting pointers: in the Arrow buffer of a shard of
documents every word is a pointer to its first byte.  The pointers are sorted
by slices of eight bytes; only runs that agree so far and have longer words go
on to the next slice.  In a finished run all pointers stand at the same word, in
document order, so its steps from one document and one source to the next give
document frequency and counts.  Spark adds up the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from riskloom.llm.shared import staged

#: Bytes of text that are sorted together; a longer document is a shard of its own.
SHARD_BYTES = 16 << 20
#: Terms whose frequencies are compared at a time.
TERMS_AT_A_TIME = 4096

#: ASCII letters in lower case and all bytes of other characters; 0 ends a word.
LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 0 for b in range(256)], np.uint8)
#: Keeps the first n of eight bytes.
FIRST_BYTES = np.array([0] + [(1 << 64) - (1 << 8 * (8 - n)) for n in range(1, 9)], np.uint64)


def word_pointers(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(letters, starts, lengths, documents) of all words of texts that lie one after the other in ``text``."""
    letters = np.zeros(len(text) + 8, np.uint8)  # a slice may reach over the end
    np.take(LETTERS, text, out=letters[:len(text)])
    inside = letters[:len(text) + 1] != 0
    starts, ends = inside.copy(), ~inside
    starts[1:] &= ~inside[:-1]
    ends[1:] &= inside[:-1]
    ends[0] = False
    edges = offsets[(offsets > 0) & (offsets < len(text))]
    starts[edges] = inside[edges]  # words end with their document
    ends[edges] = inside[edges - 1]
    begin = np.flatnonzero(starts)
    return letters, begin, np.flatnonzero(ends) - begin, np.searchsorted(offsets, begin, "right") - 1


def sort_pointers(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, first): pointers in byte order of their words, earlier ones first, and where a new word begins."""
    slices = np.ndarray(len(letters) - 7, ">u8", letters, strides=(1,))

    def keys(of: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(lengths[of] - depth, 0, 8)
        return slices[np.where(left > 0, starts[of] + depth, 0)].astype(np.uint64) & FIRST_BYTES[left]

    key = keys(np.arange(len(starts)), 0)
    order = np.argsort(key, kind="stable")
    first = np.ones(len(order), bool)
    first[1:] = np.diff(key[order]) != 0
    depth = 8
    while len(order):
        run = np.cumsum(first) - 1
        longer = np.zeros(run[-1] + 1, bool)
        longer[run[lengths[order] > depth]] = True
        longer &= np.bincount(run) > 1
        at = np.flatnonzero(longer[run])
        if not len(at):
            break
        key = keys(order[at], depth)
        by = np.lexsort((key, run[at]))
        order[at], key = order[at][by], key[by]
        first[at[1:]] |= np.diff(key) != 0
        depth += 8
    return order, first


def _cut(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The words at the given pointers as an Arrow array."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = letters[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def count_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    """(lang, source, term, documents, count) for a batch of (lang, source, text) without nulls."""
    shard = shard.take(pc.sort_indices(shard, [("lang", "ascending"), ("source", "ascending")]))
    text = shard["text"]
    offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    letters, starts, lengths, docs = word_pointers(data, offsets - offsets[0])
    order, first = sort_pointers(letters, starts, lengths)
    docs = docs[order]
    lang, source = (shard[c].dictionary_encode().indices.to_numpy() for c in ("lang", "source"))
    group = np.concatenate([[0], np.cumsum((np.diff(lang) != 0) | (np.diff(source) != 0))])[docs] if len(docs) else docs
    new_doc = first.copy()
    new_doc[1:] |= np.diff(docs) != 0
    new = first
    new[1:] |= np.diff(group) != 0
    at = np.flatnonzero(new)
    return pa.RecordBatch.from_pydict({
        "lang": shard["lang"].take(pa.array(docs[at])), "source": shard["source"].take(pa.array(docs[at])),
        "term": _cut(letters, starts[order[at]], lengths[order[at]]),
        "documents": np.add.reduceat(new_doc, at, dtype=np.int64) if len(at) else at,
        "count": np.diff(np.append(at, len(order)))})


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + SHARD_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, documents, count) over all of ``docs`` (lang, source, text); nulls count as empty.

    Terms are runs of ASCII letters, in lower case, and characters beyond ASCII.
    """
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    shards = filled.mapInArrow(lambda batches: map(count_shard, _shards(batches)),
                               "lang string, source string, term string, documents long, count long")
    return shards.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))


def parts_per_billion(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """floor(10^9 * count / total) by long division, exact for totals up to 9 * 10^15."""
    found, rest = np.zeros(np.broadcast(count, total).shape, np.int64), count
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // total, rest % total
    return found


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def audit_sources(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source lies from the others of its language.

    A language keeps the terms of at least ``least_documents`` of its
    documents.  Part ``pair`` has the divergence from every other source, summed
    over all kept terms; part ``term`` the ``top`` terms that the source uses more
    than its language does.  Null lang, source and text count as empty; a source
    without kept terms is compared like any other; an empty table gives no rows.
    """
    counted = staged(count_terms(docs), "source_terms")
    terms = staged(counted.groupBy("lang", "term")
                   .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("counts"))
                   .where(F.col("documents") >= least_documents).select("lang", "term", "counts"), "source_kept_terms")
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    kept = {r["lang"]: r["terms"] for r in terms.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    # The result has a row for every two sources of a language, so the list of sources is far smaller than the result.
    sources: dict[str, dict[str, int]] = {}
    for r in groups.join(totals, ["lang", "source"], "left").orderBy("lang", "source").collect():
        sources.setdefault(r["lang"], {})[r["source"]] = r["total"] or 0

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                for start in range(0, rows.num_rows, TERMS_AT_A_TIME):
                    yield from compare_terms(lang, rows.slice(start, TERMS_AT_A_TIME))

    def compare_terms(lang: str, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, total = list(sources[lang]), np.array(list(sources[lang].values()), np.int64)
        place = {name: i for i, name in enumerate(names)}
        flat = rows["counts"].flatten()
        count = np.zeros((rows.num_rows, len(names)), np.int64)
        at = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows["counts"]).to_numpy(zero_copy_only=False))
        count[at, [place[s] for s in flat.field("source").to_pylist()]] = flat.field("count").to_numpy()
        p = 1 + parts_per_billion(count + 2, total + 2 * kept[lang])
        q = 1 + parts_per_billion(count.sum(1) + 2, total.sum() + 2 * kept[lang])
        for i, name in enumerate(names):
            others = [j for j in range(len(names)) if j != i]
            value = divergence(p[:, i, None], p).sum(0)[others]
            own = np.flatnonzero((count[:, i] > 0) & (p[:, i] > q))
            more = divergence(p[own, i], q[own])
            terms = rows["term"].take(pa.array(own)).to_pylist()
            best = sorted(zip(-more, terms), key=lambda x: (x[0], x[1].encode()))[:top]
            n = len(others) + len(best)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * n, pa.string()), "source": pa.array([name] * n, pa.string()),
                "part": pa.array(["pair"] * len(others) + ["term"] * len(best), pa.string()),
                "item": pa.array([names[j] for j in others] + [t for _, t in best], pa.string()),
                "value": pa.array([*value.tolist(), *[-int(v) for v, _ in best]], pa.int64())})

    compared = terms.mapInArrow(compare, "lang string, source string, part string, item string, value long")
    # Languages without kept terms still compare their sources, with the value 0.
    other = groups.withColumnRenamed("source", "item")
    pairs = groups.join(other, "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item",
                                                                    F.lit(0).cast("long").alias("value"))
    summed = compared.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (summed.withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))
