"""Per-entity summaries of a statement history.

``entity_history`` computes, for every entity, the statistics of each numeric
column (mean, sample deviation, min, max, last non-missing value, count),
of each categorical column (count, last non-missing value, distinct count),
the change between the last two rows, and the last row itself.

Plan shape, chosen for wide rows and skewed keys (one entity may own a large
share of all rows, and one record may be delivered many times):

* Rows are dealt out by entity and sorted, and each task summarises whole
  entities, a column at a time.  A row is a few times narrower than its partial
  aggregates would be, so this also moves less data.
* The rows of entities with more than ``LARGE_ENTITY`` rows are cut into parts at
  places in their order.  Each task summarises its part, and the few summaries of
  an entity are merged.
* ``statistics`` and ``differences`` alone are plain aggregations, combined map-side,
  and a ranking limited to the first places before the shuffle.  There a query
  computes only the aggregates that it asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.functions.scalar import order_key, packed_order_key, quote, with_nan_as_null
from riskloom.session import materialize
from riskloom.spec import PanelSpec

#: Rows of an entity above which many tasks aggregate its history.
LARGE_ENTITY = 5_000
NUMERIC_STATS = ("mean", "std", "min", "max", "last")
CATEGORICAL_STATS = ("count", "last", "nunique")


def prepare_panel(rows: DataFrame, spec: PanelSpec) -> DataFrame:
    """Drop rows without a key and read NaN as missing."""
    return with_nan_as_null(rows.where(F.col(spec.key).isNotNull()))


def _integral(dt: T.DataType) -> bool:
    return isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))


def _difference(last: F.Column, prev: F.Column, dt: T.DataType) -> F.Column:
    """last - prev stored as float; integers subtract exactly first."""
    if _integral(dt):
        return (last.cast("decimal(20,0)") - prev.cast("decimal(20,0)")).cast("float")
    return (last - prev).cast("float")


def last_rows(rows: DataFrame, spec: PanelSpec, count: int) -> DataFrame:
    """Each entity's last ``count`` rows (NaN read as null) with their place from the end, 1 for the last, as ``_place``."""
    panel = prepare_panel(rows, spec)
    newest = Window.partitionBy(spec.key).orderBy(order_key(spec.order_by, panel.schema).desc())
    return panel.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= count)


def differences(rows: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per entity: its last row minus the row before, ``x_diff1`` (float) for every numeric ``x``."""
    types = spec.numeric_types(rows.schema)
    values = F.struct(*[F.col(x) for x in spec.numeric])
    pairs = last_rows(rows, spec, 2).groupBy(spec.key).agg(
        *[F.max(F.when(F.col("_place") == place, values)).alias(name) for place, name in ((1, "_last"), (2, "_before"))])
    return pairs.select(spec.key, *[_difference(F.col("_last").getField(x), F.col("_before").getField(x), types[x])
                                    .alias(f"{x}_diff1") for x in spec.numeric])


def statistics(rows: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per entity with every statistic over its history at full precision.

    Columns: key; per numeric ``x``: ``x_mean x_std`` (double), ``x_min x_max
    x_last`` (source type), ``x_n`` (long); per categorical ``c``:
    ``c_count`` (long), ``c_last`` (source type), ``c_nunique`` (int).
    """
    panel = prepare_panel(rows, spec)
    # The ordering key is built once per row and shared by every max_by.
    panel = panel.withColumn("_ord", packed_order_key(panel, spec.order_by))
    ordk = F.col("_ord")

    aggs = []
    for x in spec.numeric:
        c = F.col(x)
        aggs += [
            F.avg(c.cast("double")).alias(f"{x}_mean"),
            F.stddev_samp(c.cast("double")).alias(f"{x}_std"),
            F.min(c).alias(f"{x}_min"),
            F.max(c).alias(f"{x}_max"),
            F.max_by(c, F.when(c.isNotNull(), ordk)).alias(f"{x}_last"),
            F.count(c).alias(f"{x}_n"),
        ]
    for x in spec.categorical:
        c = F.col(x)
        aggs += [
            F.count(c).alias(f"{x}_count"),
            F.max_by(c, F.when(c.isNotNull(), ordk)).alias(f"{x}_last"),
            F.size(F.collect_set(c)).alias(f"{x}_nunique"),
        ]
    return panel.groupBy(spec.key).agg(*aggs)


def _change(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    if last.dtype.kind == "i":
        last = last.astype(np.longdouble)  # holds the difference of any two integers
    return (last - before).astype(np.float32)


def _number_summary(values: pa.Array, rows: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
    """mean, std, min, max, last, count, diff1 and the last row's value of ``values[rows]``, for each run of ``sizes`` rows."""
    x, valid = (a.to_numpy(zero_copy_only=False)[rows] for a in (values.fill_null(0), values.is_valid()))
    valid &= ~np.isnan(x)
    ends = np.cumsum(sizes) - 1
    n = np.add.reduceat(valid, ends - sizes + 1, dtype=np.int64)
    some, kept = n > 0, x[valid]
    starts, counts = (np.cumsum(n) - n)[some], n[some]

    def column(found: np.ndarray, present: np.ndarray = some) -> pa.Array:
        every = np.zeros(len(n), found.dtype)
        every[some] = found
        return pa.array(every, mask=~present)

    with np.errstate(all="ignore"):
        number = kept.astype(np.float64)
        mean = np.add.reduceat(number, starts) / counts
        away = number - np.repeat(number[starts], counts)  # equal values deviate by exactly zero
        away -= np.repeat(np.add.reduceat(away, starts) / counts, counts)
        std = np.sqrt(np.add.reduceat(away * away, starts) / (counts - 1))
        mean = np.where(std == 0, number[starts], mean)
        change = _change(x[ends], x[ends - 1])
    return [column(mean), column(std, n > 1), column(np.minimum.reduceat(kept, starts)), column(np.maximum.reduceat(kept, starts)),
            column(kept[starts + counts - 1]), pa.array(n), pa.array(change, mask=~(valid[ends] & valid[ends - 1] & (sizes > 1))),
            pa.array(x[ends], mask=~valid[ends])]


def _category_summary(values: pa.Array, rows: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
    """count, last, distinct count and distinct values of ``values[rows]``, for each run of ``sizes`` rows."""
    valid = values.is_valid().to_numpy(zero_copy_only=False)[rows]
    n = np.add.reduceat(valid, np.cumsum(sizes) - sizes, dtype=np.int64)
    kept = np.append(rows[valid], 0)
    last = pa.array(kept[np.cumsum(n) - 1], mask=n == 0)
    coded = values.dictionary_encode()
    codes, width = coded.indices.fill_null(0).to_numpy(zero_copy_only=False)[kept[:-1]], max(len(coded.dictionary), 1)
    different = np.unique(np.repeat(np.arange(len(n)), n) * width + codes)
    distinct = np.bincount(different // width, minlength=len(n)).astype(np.int32)
    each = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(distinct)), pa.int32()), coded.dictionary.take(pa.array(different % width)))
    return [pa.array(n), values.take(last), pa.array(distinct), each]


def _merged(parts: pa.Table, spec: PanelSpec) -> dict[str, object]:
    """The summary of an entity from those of its parts, which are in order."""
    found = {}
    for x in spec.numeric:
        mean, std, low, high, last, n, change, end = (parts[f"{x}_{s}"] for s in (*NUMERIC_STATS, "n", "diff1", "end"))
        weight = n.to_numpy()
        count, some = int(weight.sum()), weight > 0
        found |= {f"{x}_{s}": None for s in (*NUMERIC_STATS, "diff1")} | {f"{x}_n": count}
        if count:
            weight, means, stds = weight[some], mean.to_numpy()[some], std.fill_null(0).to_numpy()[some]
            with np.errstate(all="ignore"):
                away = means - means[0]  # equal means deviate by exactly zero
                shift = (weight * away).sum() / count
                squares = (stds ** 2 * (weight - 1)).sum() + (weight * (away - shift) ** 2).sum()
                found[f"{x}_mean"] = means[0] + shift if np.isfinite(means).all() else means.sum()
                found[f"{x}_std"] = np.sqrt(squares / (count - 1)) if count > 1 else None
            found |= {f"{x}_min": pc.min(low).as_py(), f"{x}_max": pc.max(high).as_py(), f"{x}_last": last.drop_null()[-1].as_py()}
        if parts["_rows"][-1].as_py() > 1:
            found[f"{x}_diff1"] = change[-1].as_py()
        elif len(parts) > 1 and end[-2:].null_count == 0:
            before, after = end[-2:].to_numpy()[:, None]
            found[f"{x}_diff1"] = float(_change(after, before)[0])
    for x in spec.categorical:
        last = parts[f"{x}_last"].drop_null()
        found |= {f"{x}_count": pc.sum(parts[f"{x}_count"]).as_py(), f"{x}_last": last[-1].as_py() if len(last) else None,
                  f"{x}_nunique": len(pc.unique(pc.list_flatten(parts[f"{x}_values"])))}
    return found


def _known_rows(starts: np.ndarray, sizes: np.ndarray, at: np.ndarray, dates: list[int] | None) -> tuple[np.ndarray, ...]:
    """For each entity and distinct value of ``at`` in it, or each of ``dates``, the rows up to that value, if there are any.

    Returns the rows of all pairs and, for each pair, how many, the entity and the value.
    """
    low, width = at.min(), int(at.max()) - int(at.min()) + 1
    pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes) * width + (at - low))
    entity, until = pairs // width, pairs % width + low
    if dates:
        entity, until = np.repeat(np.arange(len(sizes)), len(dates)), np.tile(dates, len(sizes))
        some = until >= np.minimum.reduceat(at, starts)[entity]
        entity, until = entity[some], until[some]
    each = sizes[entity]
    first = np.cumsum(each) - each
    rows = np.repeat(starts[entity] - first, each) + np.arange(each.sum())
    known = at[rows] <= np.repeat(until, each)
    return rows[known], np.add.reduceat(known, first, dtype=np.int64), entity, until


def _summaries(ordered: DataFrame, spec: PanelSpec, at: str | None, dates: list[int] | None = None) -> DataFrame:
    """A summary for each entity in each partition of ``ordered``, whose rows are sorted by entity and order.

    With ``at``, one for each of the entity's dates there, or each of ``dates``; ``dates`` tells that entities are cut
    into parts, so the summaries have what ``_merged`` needs.
    """
    schema, labels, parts = ordered.schema, [spec.key, *([at] if at else [])], dates is not None
    number = [("mean", "double"), ("std", "double"), ("min", None), ("max", None), ("last", None), ("n", "long"), ("diff1", "float"), ("end", None)]
    category = [("count", "long"), ("last", None), ("nunique", "int"), ("values", "array")]
    kept = (len(number), len(category)) if parts else (len(number) - 1, len(category) - 1)
    kinds = {"double": T.DoubleType(), "long": T.LongType(), "float": T.FloatType(), "int": T.IntegerType()}
    fields = [T.StructField(c, schema[c].dataType) for c in labels]
    for columns, stats in ((spec.numeric, number[:kept[0]]), (spec.categorical, category[:kept[1]])):
        for x in columns:
            own = schema[x].dataType
            fields += [T.StructField(f"{x}_{s}", kinds.get(kind, T.ArrayType(own) if kind else own)) for s, kind in stats]
    if parts:
        fields += [T.StructField("_rows", T.LongType()), T.StructField("_part", T.LongType())]
    names = [f.name for f in fields]

    def summary(rows: pa.RecordBatch, starts: np.ndarray, part: int) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(rows)))
        if at:
            places, sizes, entity, until = _known_rows(starts, sizes, rows[at].cast(pa.int32()).to_numpy(), dates)
            found = [rows[spec.key].take(pa.array(starts[entity])), pa.array(until, pa.int32()).cast(rows[at].type)]
        else:
            places, found = np.arange(len(rows)), [rows[spec.key].take(pa.array(starts))]
        for x in spec.numeric:
            found += _number_summary(rows[x], places, sizes)[:kept[0]]
        for x in spec.categorical:
            found += _category_summary(rows[x], places, sizes)[:kept[1]]
        if parts:
            found += [pa.array(sizes), pa.array(np.full(len(sizes), part))]
        return pa.RecordBatch.from_arrays(found, names)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, part = None, TaskContext.get().partitionId() << 32  # the last entity's rows, as more may follow
        for batch in batches:
            rows = pa.concat_batches([rest, batch]) if rest else batch
            keys = rows[spec.key]
            starts = np.append(0, np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1)
            if parts and len(rows):  # an entity may go on in another part anyway
                yield summary(rows, starts, part)
                part += 1
                continue
            if starts[-1]:
                yield summary(rows[:starts[-1]], starts[:-1], part)
            rest = rows[starts[-1]:]
        if rest:
            yield summary(rest, np.array([0]), part)

    return ordered.select(*labels, *spec.numeric, *spec.categorical).mapInArrow(summarise, T.StructType(fields))


def entity_history(rows: DataFrame, spec: PanelSpec, at: str | None = None, large: int = LARGE_ENTITY) -> DataFrame:
    """``statistics`` and ``differences`` of every entity in one row.

    With ``at``, a date column without nulls, there is a row for each of an entity's dates, over its rows up to that date.
    Entities with more than ``large`` rows are summarised in parts; with ``at``, they have a row for every date in ``rows``
    from their first on.
    """
    # NaN in numbers is read as missing by the summaries: a projection of so many columns is too long for Java to compile.
    panel = with_nan_as_null(rows.where(F.col(spec.key).isNotNull()), [c for c in rows.columns if c not in spec.numeric])
    order = [F.col(c).asc_nulls_first() for c in (spec.key, *spec.order_by)]
    # At most one entity for every ``large`` rows.
    many = materialize(panel.groupBy(spec.key).count().where(F.col("count") > large).select(spec.key))
    if many.isEmpty():
        return _summaries(panel.repartition(spec.key).sortWithinPartitions(*order), spec, at)
    few = _summaries(panel.join(F.broadcast(many), spec.key, "left_anti").repartition(spec.key).sortWithinPartitions(*order), spec, at)
    dates = [r[0] for r in panel.select(F.unix_date(at)).distinct().collect()] if at else []
    # Ranges are found by reading the rows once more, so those of the large entities are picked out first.
    rest = materialize(panel.join(F.broadcast(many), spec.key, "left_semi"))
    parts = _summaries(rest.repartitionByRange(*order).sortWithinPartitions(*order), spec, at, sorted(dates))
    labels, kind = [spec.key, *([at] if at else [])], to_arrow_schema(few.schema)

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("_part").combine_chunks()
        return pa.Table.from_pylist([{c: table[c][0].as_py() for c in labels} | _merged(table, spec)], kind)

    return few.unionByName(parts.groupBy(*labels).applyInArrow(merge, few.schema))


def customer_features(history: DataFrame, spec: PanelSpec, schema: T.StructType, by: tuple[str, ...] = ()) -> DataFrame:
    """The stored feature table: one row per entity (and value of ``by``, whose columns follow the key).

    Column order: key; ``x_mean x_std x_min x_max x_last`` per numeric input;
    ``c_count c_last c_nunique`` per categorical input; ``x_diff1`` per
    numeric input.  Numeric aggregates are float, counts int, and ``c_last``
    keeps its type except that 64-bit integers narrow to int.
    """
    cols = [quote(c) for c in (spec.key, *by)]
    for x in spec.numeric:
        cols += [f"cast({quote(f'{x}_{s}')} AS float) AS {quote(f'{x}_{s}')}" for s in NUMERIC_STATS]
    for x in spec.categorical:
        last = quote(f"{x}_last")
        if isinstance(schema[x].dataType, T.LongType):
            last = f"cast({last} AS int) AS {last}"
        cols += [f"cast({quote(f'{x}_count')} AS int) AS {quote(f'{x}_count')}", last,
                 f"cast({quote(f'{x}_nunique')} AS int) AS {quote(f'{x}_nunique')}"]
    cols += [quote(f"{x}_diff1") for x in spec.numeric]
    return history.selectExpr(*cols)


def _long_form(df: DataFrame, key: str, features, fields) -> DataFrame:
    """Unpivot per-feature column groups into (key, feature, fields...).

    ``fields`` pairs an output name with a function from a feature name to
    the SQL text of its value; the unpivot is one projection.
    """
    def entry(x: str) -> str:
        parts = ", ".join(f"'{name}', {expr(x)}" for name, expr in fields)
        literal = x.replace("\\", "\\\\").replace("'", "\\'")
        return f"named_struct('feature', '{literal}', {parts})"
    rows = ", ".join(entry(x) for x in features)
    return df.selectExpr(quote(key), f"inline(array({rows}))")


def numeric_profile(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Long form: key, feature, mean, std, min, max, last, n (values as double)."""
    fields = [("mean", lambda x: quote(f"{x}_mean")), ("std", lambda x: quote(f"{x}_std"))]
    fields += [(s, (lambda s: lambda x: f"cast({quote(f'{x}_{s}')} AS double)")(s)) for s in ("min", "max", "last")]
    fields += [("n", lambda x: quote(f"{x}_n"))]
    return _long_form(history, spec.key, spec.numeric, fields)


def categorical_profile(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Long form: key, feature, count, last (as text), nunique."""
    fields = [
        ("count", lambda x: f"cast({quote(f'{x}_count')} AS int)"),
        ("last", lambda x: f"cast({quote(f'{x}_last')} AS string)"),
        ("nunique", lambda x: f"cast({quote(f'{x}_nunique')} AS int)"),
    ]
    return _long_form(history, spec.key, spec.categorical, fields)


def last_difference(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Long form: key, feature, diff1 (float)."""
    return _long_form(history, spec.key, spec.numeric, [("diff1", lambda x: quote(f"{x}_diff1"))])


def latest_rows(rows: DataFrame, spec: PanelSpec) -> DataFrame:
    """Each entity's last row, every column as stored (NaN read as null)."""
    return last_rows(rows, spec, 1).drop("_place")


def last_mean_diff(features: DataFrame, spec: PanelSpec) -> DataFrame:
    """Long form: key, feature, last_mean_diff = x_last - x_mean (float)."""
    return _long_form(features, spec.key, spec.numeric, [
        ("last_mean_diff",
         lambda x: f"cast(cast({quote(f'{x}_last')} AS float) - cast({quote(f'{x}_mean')} AS float) AS float)"),
    ])


def last_round2(features: DataFrame, spec: PanelSpec, schema: T.StructType) -> DataFrame:
    """Long form over floating inputs: key, feature, last_round2 (float)."""
    from riskloom.functions.scalar import round_half_even_2_sql
    return _long_form(features, spec.key, spec.floating(schema), [
        ("last_round2", lambda x: round_half_even_2_sql(f"cast({quote(f'{x}_last')} AS float)")),
    ])


def category_cardinality(rows: DataFrame, spec: PanelSpec) -> DataFrame:
    """Per categorical column: distinct non-null values, nulls and rows.

    Distinct values are counted with a two-level aggregation on (column,
    value) after an unpivot, so no task ever holds a set of values and the
    work does not depend on how many distinct values a column has.
    """
    panel = rows.where(F.col(spec.key).isNotNull())
    n_rows = panel.agg(F.count(F.lit(1)).alias("n_rows"),
                       *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in spec.categorical])
    nulls = n_rows.select(F.col("n_rows"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("n_null")) for c in spec.categorical])))
    long = panel.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in spec.categorical
    ]))).where(F.col("value").isNotNull())
    distinct = long.distinct().groupBy("column").agg(
        F.count(F.lit(1)).alias("n_distinct"))
    return (nulls.join(distinct, "column", "left")
            .select("column", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
                    F.col("n_null"), F.col("n_rows").cast("long").alias("n_rows")))
