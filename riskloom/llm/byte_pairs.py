"""Byte-level BPE by rank files, with a segment tree over byte positions.

A leaf holds the rank of the token that the parts starting at its byte and at
the next live byte would form.  The root then holds the lowest rank, and a walk
down its left-most path finds the pair to merge next.  A merge changes three
leaves, so it costs the logarithm of the length and long runs stay affordable.
Short pieces of text, nearly all there are, merge in lockstep: their trees are the
rows of one array, and each step merges one pair in every row.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from riskloom.llm.shared import DOCS_AT_A_TIME, kept_in_worker
from riskloom.llm.text_encoder import TextEncoder

#: How the vocabularies of this format split text before any merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = 1 << 62
#: Tokens that are looked up together.
DECODED_AT_A_TIME = 1 << 20
#: Pieces of text that a worker remembers with their ids, about 300 MB; merges cost more than the memory.
KEPT_PIECES = 1_300_000


def read_ranks(text: str) -> dict[bytes, int]:
    """Ranks of a file with a base64 token and its rank in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}


def merge(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match of the split pattern."""
    if part in ranks:
        return [ranks[part]]
    size = len(part)
    leaves = 1 << (size - 2).bit_length() if size > 1 else 1  # one for each pair of neighbours
    following = list(range(1, size + 2))  # where the next live token starts
    before = list(range(-1, size))
    rank = ranks.get
    tree = [NONE] * leaves + [rank(part[i:i + 2], NONE) for i in range(size - 1)] + [NONE] * (leaves - size + 1)
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(at: int, value: int) -> None:
        node = at + leaves
        if tree[node] == value:
            return
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                break
            tree[node] = value

    while tree[1] != NONE:
        node, low = 1, tree[1]
        while node < leaves:
            node = 2 * node + (tree[2 * node] != low)
        at = node - leaves
        gone = following[at]
        end = following[at] = following[gone]
        if end <= size:
            before[end] = at
        if end < size:
            put(gone, NONE)
            put(at, rank(part[at:following[end]], NONE))
        else:  # the last token starts no pair
            put(at, NONE)
        if at:
            put(before[at], rank(part[before[at]:end], NONE))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[part[at:following[at]]])
        at = following[at]
    return ids


class Merger:
    """Merges many pieces of text at once."""

    #: Pairs of neighbours that trees in lockstep hold; longer pieces merge on their own.
    WIDTHS = (4, 8, 16, 32)
    NO_PAIR = np.int32((1 << 31) - 1)

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        pairs = {(ranks[token[:i]] << 32) + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([*map(pairs.__getitem__, self.pairs.tolist()), self.NO_PAIR], np.int32)

    def pair(self, left: np.ndarray, right: np.ndarray, valid: np.ndarray) -> np.ndarray:
        """The rank of the token that two tokens form, where ``valid`` and there is one."""
        key = (left.astype(np.int64) << 32) + right
        at = np.searchsorted(self.pairs, key)
        found = valid & (np.append(self.pairs, -1)[at] == key)
        return np.where(found, self.merged[at], self.NO_PAIR)

    def lockstep(self, parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each part) for parts of 2 to ``width`` + 1 bytes."""
        n, sizes = len(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        places = np.arange(width + 1)
        live = places < sizes[:, None]
        token = np.zeros((n, width + 2), np.int32)  # the place behind the last byte is read, never used
        token[:, :-1][live] = self.single[np.frombuffer(b"".join(parts), np.uint8)]
        following, before = np.tile(np.arange(1, width + 3), (n, 1)), np.tile(np.arange(-1, width + 1), (n, 1))
        tree = np.full((n, 2 * width), self.NO_PAIR, np.int32)
        tree[:, width:] = self.pair(token[:, :width], token[:, 1:width + 1], live[:, 1:])
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2

        def put(row: np.ndarray, at: np.ndarray, value: np.ndarray | np.int32) -> None:
            node = at + width
            tree[row, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        while len(row := np.flatnonzero(tree[:, 1] != self.NO_PAIR)):
            low, node = tree[row, 1], np.ones(len(row), np.int64)
            for _ in range(width.bit_length() - 1):
                node = 2 * node
                node += tree[row, node] != low
            at = node - width
            gone = following[row, at]
            end = following[row, gone]
            following[row, at], before[row, end], token[row, at], live[row, gone] = end, at, low, False
            inner = gone < width  # the last byte has no leaf
            put(row[inner], gone[inner], self.NO_PAIR)
            put(row, at, self.pair(low, token[row, end], end < sizes[row]))
            later = at > 0
            row, at = row[later], at[later]
            start = before[row, at]
            put(row, start, self.pair(token[row, start], token[row, at], np.ones(len(row), bool)))
        return token[:, :-1][live], live.sum(1)

    def __call__(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, where the ids of each part start and, at last, end)."""
        count, found, groups = np.ones(len(parts), np.int64), [], {}
        whole = np.fromiter((self.ranks.get(p, -1) for p in parts), np.int64, len(parts))
        for i in np.flatnonzero(whole < 0).tolist():
            groups.setdefault(next((w for w in self.WIDTHS if len(parts[i]) <= w + 1), 0), []).append(i)
        for width, members in groups.items():
            if width:
                ids, sizes = self.lockstep([parts[i] for i in members], width)
            else:
                each = [merge(parts[i], self.ranks) for i in members]
                ids, sizes = np.concatenate(each), np.array(list(map(len, each)))
            count[members] = sizes
            found.append((members, ids, sizes))
        starts = np.concatenate([[0], np.cumsum(count)])
        out = np.zeros(starts[-1], np.uint32)
        out[starts[:-1][whole >= 0]] = whole[whole >= 0]
        for members, ids, sizes in found:
            out[np.repeat(starts[members] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(ids))] = ids
        return out, starts


def rank_encoder(ranks: dict[bytes, int], pattern: str = SPLIT) -> Callable[[list[str]], list[bytes]]:
    split, merger = regex.compile(pattern).findall, Merger(ranks)

    def encode(texts: list[str]) -> list[bytes]:
        parts = [split(text) for text in texts]
        ids, starts = merger([part.encode("utf-8", "replace") for of in parts for part in of])
        ends, coded = (4 * starts[np.cumsum([0, *map(len, parts)])]).tolist(), ids.tobytes()
        return [coded[a:b] for a, b in zip(ends, ends[1:])]

    return encode


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as an array (null or empty text: an empty array)."""
    def encode(texts: pa.Array) -> pa.Array:
        encoder = kept_in_worker(("ranks", rank_file), lambda: TextEncoder(rank_encoder(read_ranks(rank_file)), KEPT_PIECES))
        coded = [x for at in range(0, len(texts), DOCS_AT_A_TIME) for x in encoder(texts[at:at + DOCS_AT_A_TIME].to_pylist())]
        ends = [0]
        for x in coded:
            ends.append(ends[-1] + len(x) // 4)
        ids = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(coded))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    return docs.withColumn(name, arrow_udf(encode, "array<int>")(F.col(text)))


class TokenBytes:
    """The bytes of every token, one after the other."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array(list(map(len, tokens)))
        self.starts, self.data = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(tokens), np.uint8)

    def __call__(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        return self.data[np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())].tobytes()


def decoded(ids: Column, rank_file: str) -> Column:
    """The bytes that an array of ids stands for."""
    def decode(lists: pa.Array) -> pa.Array:
        tokens = kept_in_worker(("tokens", rank_file), lambda: TokenBytes(read_ranks(rank_file)))
        each = (x.values.to_numpy() if x.is_valid else None for x in lists)
        return pa.array([None if x is None else b"".join(tokens(x[at:at + DECODED_AT_A_TIME]) for at in range(0, len(x), DECODED_AT_A_TIME))
                         for x in each], pa.binary())

    return arrow_udf(decode, "binary")(ids)
