"""Near-duplicate embeddings by quantised tile products with an error bound.

Vectors are scaled to unit length and rounded to 8-bit integers.  The product
of two rounded vectors is off from their cosine by no more than the sum of
their rounding errors, so a matrix product of small integers rules out nearly
all pairs and only the rest is computed in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskloom.llm.components import connected_components, deal_into_cells, local_roots
from riskloom.llm.shared import staged

#: Vectors of one tile; a cell compares two tiles.
TILE_ROWS = 1024
#: Pairs recomputed at a time.
PAIRS_AT_A_TIME = 1 << 16


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, the scale of each and the length of what rounding took from each."""
    scale = np.abs(unit).max(axis=1, initial=0) / 127
    scale[scale == 0] = 1
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: single precision holds the sum of up to 1,000 products of 8-bit numbers."""
    out = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], 1000):
        out += a[:, at:at + 1000].astype(np.float32) @ b[:, at:at + 1000].astype(np.float32).T
    return out


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs with cosine >= ``threshold``; ``same``: a is b, each pair once."""
    ua, ub = (x / np.linalg.norm(x, axis=1)[:, None] for x in (a, b))
    (qa, sa, ea), (qb, sb, eb) = quantise(ua), quantise(ub)
    # |u.v - u'.v'| <= |u||v-v'| + |u-u'||v'| with |u| = 1 and |v'| <= 1 + |v-v'|; the last term is for double rounding
    bound = eb[None, :] + ea[:, None] * (1 + eb[None, :]) + 1e-9
    maybe = products(qa, qb) * sa[:, None] * sb[None, :] + bound >= threshold
    if same:
        maybe &= np.tri(len(a), k=-1, dtype=bool).T
    i, j = np.nonzero(maybe)
    near = np.zeros(len(i), bool)
    for at in range(0, len(i), PAIRS_AT_A_TIME):
        part = slice(at, at + PAIRS_AT_A_TIME)
        near[part] = np.einsum("ij,ij->i", ua[i[part]], ub[j[part]]) >= threshold
    return i[near], j[near]


def link_embeddings(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label", tile_rows: int = TILE_ROWS) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``.

    Two rows are linked if their labels are equal and not null and the cosine
    of their vectors is at least ``threshold``.  Rows with a null key, a null,
    empty or zero vector, a null or non-finite component or no label have no
    links; vectors of different lengths aren't compared.  Rows must have
    different keys.  No table of pairs is made: each cell returns a row for each
    vector with its number of links there and the smallest vector it reaches.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.col(label).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite
                         & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector")))

    def compare(table: pa.Table) -> pa.Table:
        tile, ids = table["tile"].to_numpy(), table["id"].to_numpy()
        data = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        same = table["low"][0].as_py() == table["high"][0].as_py()
        one = np.flatnonzero(tile == table["low"][0].as_py())
        two = one if same else np.flatnonzero(tile != table["low"][0].as_py())
        i, j = close_pairs(data[one], data[two], threshold, same)
        a, b = ids[one[i]], ids[two[j]]
        nodes, roots = local_roots(a, b)
        return pa.table({"id": nodes, "root": roots,
                         "links": np.bincount(np.searchsorted(nodes, np.concatenate([a, b])), minlength=len(nodes))})

    found = staged(deal_into_cells(usable, ["label", "size"], "id", tile_rows)
                   .groupBy("label", "size", "low", "high")
                   .applyInArrow(compare, "id long, root long, links long"), "embedding_links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    linked = counts.join(components.withColumnRenamed("node", "id"), "id")
    return (rows.select("id").join(linked, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
