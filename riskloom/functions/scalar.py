"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Class weight of the rank metric: a non-default (target 0) counts 20 times.
NEGATIVE_WEIGHT = 20
# Share of the total class weight that forms the "top" of a ranking.
TOP_FRACTION = 0.04
# Key rule: 64 lower-case hexadecimal characters.
HEX_KEY_PATTERN = r"\A[0-9a-f]{64}\z"


def nan_to_null(c: Column | str, dtype: T.DataType) -> Column:
    """NaN means missing: turn it into null for float and double columns."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(F.isnan(col), F.lit(None).cast(dtype)).otherwise(col)
    return col


def with_nan_as_null(df, columns=None):
    """Replace NaN by null in every floating column (or the given ones)."""
    names = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        if (names is None or f.name in names) and isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            out.append(nan_to_null(f.name, f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def _order_parts(order_by: tuple[str, ...], schema: T.StructType) -> list[Column]:
    """The ordering columns as integers (dates as days, timestamps as microseconds), nulls kept."""
    parts = []
    for name in order_by:
        dt, c = schema[name].dataType, F.col(name)
        if isinstance(dt, T.DateType):
            c = F.unix_date(c)
        elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        parts.append(c.cast("long"))
    return parts


def order_key(order_by: tuple[str, ...], schema: T.StructType) -> Column:
    """A null-free struct that orders rows ascending with nulls first.

    Nulls become the smallest integer, so struct comparison gives exactly the
    documented order without relying on null placement inside structs.
    """
    lowest = F.lit(-(2 ** 63)).cast("long")
    return F.struct(*[F.coalesce(c, lowest).alias(name) for name, c in zip(order_by, _order_parts(order_by, schema))])


def packed_order_key(rows: DataFrame, order_by: tuple[str, ...]) -> Column:
    """``order_key`` packed into one decimal, which hash aggregation can hold, or the struct if the values' ranges don't fit.

    The ranges come from one aggregation over the ordering columns.
    """
    parts = _order_parts(order_by, rows.schema)
    ranges = rows.agg(*[f(c) for c in parts for f in (F.min, F.max)]).first()
    low = [0 if x is None else x for x in ranges[::2]]
    sizes = [0 if x is None else x - a + 2 for a, x in zip(low, ranges[1::2])]  # place 0 is for nulls
    if math.prod(max(n, 1) for n in sizes) >= 10 ** 37 or max(sizes) >= 2 ** 63:
        return order_key(order_by, rows.schema)
    key = F.lit(0).cast("decimal(38,0)")
    for c, a, n in zip(parts, low, sizes):
        place = F.coalesce(c - F.lit(a) + F.lit(1), F.lit(0).cast("long")).cast("decimal(38,0)")
        key = (key * F.lit(max(n, 1)).cast("decimal(20,0)")).cast("decimal(38,0)") + place
    return key.cast("decimal(38,0)")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def round_half_even_2_sql(x: str) -> str:
    """SQL text of ``round_half_even_2`` for the SQL expression ``x``."""
    scaled = f"cast(cast({x} AS float) * cast(100.0 AS float) AS double)"
    return f"cast(rint({scaled}) / 100.0D AS float)"


def round_half_even_2(name: str) -> Column:
    """Two-decimal rounding in single precision, ties to even.

    Multiplies by 100 as float, rounds to the nearest integer with ties to
    even (``rint``), divides by 100 and stores as float.  Spark's ``round``
    and ``bround`` work on the decimal expansion and give other answers for
    values such as 2.675f.
    """
    return F.expr(round_half_even_2_sql(quote(name)))


def half_precision_sql(x: str) -> str:
    """SQL text of ``half_precision`` for the SQL expression ``x``.

    Written as text so that a wide table is quantised by one projection
    built in a single call rather than hundreds of expression objects.
    """
    d = f"cast({x} AS double)"
    step = f"pow(2.0D, greatest(floor(log2(abs({d}))), -14.0D) - 10.0D)"
    q = f"(rint({d} / {step}) * {step})"
    inf = f"CASE WHEN {d} > 0 THEN double('Infinity') ELSE double('-Infinity') END"
    return (f"cast(CASE WHEN {d} IS NULL OR isnan({d}) THEN {d} "
            f"WHEN abs({d}) = 0 THEN {d} "
            f"WHEN abs({q}) >= 65520.0D THEN {inf} "
            f"WHEN abs({d}) >= 65520.0D THEN {inf} "
            f"ELSE {q} END AS float)")


def half_precision(name: str) -> Column:
    """Quantise a float column to the nearest IEEE half-precision value.

    Keeps 11 significant bits (10 below the leading one) with ties to even,
    flushes to the subnormal grid below 2**-14, and sends magnitudes that
    round past the largest half value (65504) to infinity.
    """
    return F.expr(half_precision_sql(quote(name)))


def class_weight(y: Column) -> Column:
    """20 for a non-default (target 0), else 1."""
    return F.when(y == 0, F.lit(NEGATIVE_WEIGHT)).otherwise(F.lit(1))


def is_hex_key(c: Column) -> Column:
    return c.rlike(HEX_KEY_PATTERN)


def normalised_text(c: Column) -> Column:
    """Lower-case without white space around it, for loosely written enumerations."""
    return F.lower(F.regexp_replace(c, r"\A\s+|\s+\z", ""))
