"""Helpers that several operators of this subpackage use."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.sources.sinks import run_folder

#: Documents that a Python worker turns into words at a time.
DOCS_AT_A_TIME = 500


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared output folder and read it back.

    The plan runs once, later steps start at the files, and a lost executor
    costs no more than the tasks that it was running.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds`` (a null key counts as empty text)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a vocabulary file in ``folder`` (default: TOKENIZER_DIR), read on the Spark driver.

    Public vocabularies have a fixed size of about 1 MB, so tasks get them in their closure.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_KEPT: dict[object, object] = {}


def kept_in_worker(key: object, make: Callable[[], object]) -> object:
    """What ``make`` gives, made once for each Python worker and key, and used by all tasks that it runs.

    The last few keys are kept.
    """
    if key not in _KEPT:
        while len(_KEPT) >= 3:
            _KEPT.pop(next(iter(_KEPT)))
        _KEPT[key] = make()
    return _KEPT[key]


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def slices(batches: Iterable[pa.RecordBatch], rows: int = DOCS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sums_by_document(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum rows of ``values`` over consecutive runs of the given lengths; empty runs give zero."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


class WordRows:
    """A table with one row of numbers for each distinct word, computed when a word is first seen.

    It is emptied when it holds ``limit`` words, so memory stays bounded on any corpus.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 500_000):
        self.compute, self.limit = compute, limit
        self.index: dict[bytes, int] = {}
        self.rows: np.ndarray | None = None

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """The rows of ``words``, one for each, in their order."""
        distinct = set(words)
        if len(self.index) > self.limit:
            self.index, self.rows = {}, None
        new = [w for w in distinct if w not in self.index]
        if new or self.rows is None:
            found, used = self.compute(new), len(self.index)
            if self.rows is None:
                self.rows = np.empty((0, *found.shape[1:]), found.dtype)
            if used + len(new) > len(self.rows):
                grown = np.empty((2 * (used + len(new)), *found.shape[1:]), found.dtype)
                grown[:used] = self.rows[:used]
                self.rows = grown
            self.rows[used:used + len(new)] = found
            self.index.update(zip(new, range(used, used + len(new))))
        return self.rows[np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))]
