"""Category codes for the last-value categorical features.

``fit_dictionary`` numbers the distinct values of each column, 0 to n-1 in
ascending order of the stored value (integers by number, strings by code
point), with null after every non-null value.  A dictionary is an ordinary
table of any size; encoding joins its columns, by broadcast only where they
have few entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from riskloom.functions.scalar import quote
from riskloom.operators.ranking import ranked_running_totals

RESERVED_CODE = -1
#: Entries of one column up to which its codes are broadcast, a few megabytes.
BROADCAST_ENTRIES = 100_000


def fit_dictionary(table: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value as text, code) for every distinct value, null included."""
    schema = table.schema
    entries = []
    for c in columns:
        is_num = isinstance(schema[c].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
        entries.append(F.struct(
            F.lit(c).alias("column"),
            (F.col(c).cast("long") if is_num else F.lit(None).cast("long")).alias("_num"),
            (F.lit(None).cast("string") if is_num else F.col(c).cast("string")).alias("_str"),
        ))
    values = table.select(F.inline(F.array(*entries))).distinct()
    ordered = ranked_running_totals(values, ["column"], [F.col("_num").asc_nulls_last(), F.col("_str").asc_nulls_last()], {})
    return ordered.select("column", F.coalesce(F.col("_num").cast("string"), F.col("_str")).alias("value"),
                          (F.col("rank") - 1).cast("int").alias("code"))


def encode(table: DataFrame, dictionary: DataFrame, columns: list[str], strict: bool = True) -> DataFrame:
    """Replace each column by its code; unseen values fail (strict) or get -1."""
    entries = {r["column"]: r["count"] for r in dictionary.groupBy("column").count().collect()}
    # The other columns go through the joins as one value: a join copies every column of its rows.
    others = [c for c in table.columns if c not in columns]
    out = table.select(F.struct(F.lit(0).alias("_row"), *[F.col(quote(c)) for c in others]).alias("_others"), *[F.col(quote(c)) for c in columns])
    codes = []
    for i, c in enumerate(columns):
        own = dictionary.where(F.col("column") == c).select(F.col("value").alias(f"_value_{i}"), F.col("code").alias(f"_code_{i}"))
        if entries.get(c, 0) <= BROADCAST_ENTRIES:
            own = F.broadcast(own)
        value = F.col(quote(c)).cast("string")
        out = out.join(own, value.eqNullSafe(F.col(f"_value_{i}")), "left")
        unseen = (F.raise_error(F.concat(F.lit(f"unseen category value in {c}: "), F.coalesce(value, F.lit("null")))).cast("int")
                  if strict else F.lit(RESERVED_CODE))
        codes.append(F.coalesce(F.col(f"_code_{i}"), unseen).alias(c))
    return out.select(*codes, F.inline(F.array("_others"))).select(*[F.col(quote(c)) for c in table.columns])


def unseen_values(table: DataFrame, dictionary: DataFrame, columns: list[str], key: str = "customer_ID") -> DataFrame:
    """(column, value, customers) for every value the dictionary lacks."""
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    counted = (table.select(F.col(key), F.inline(rows)).groupBy("column", "value")
               .agg(F.countDistinct(key).cast("long").alias("customers")))
    known = dictionary.select(F.col("column").alias("_column"), F.col("value").alias("_value"))
    return counted.join(known, (F.col("column") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value")), "left_anti")
