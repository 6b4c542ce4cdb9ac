"""Column roles of a statement panel.

A panel has one row per entity and statement.  ``PanelSpec`` names the entity
key, the columns that order an entity's rows (last = greatest), the
categorical inputs and the numeric inputs.  Nothing else in the library hard
codes dataset column names: every operator takes a spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eleven categorical statement columns, as the model treats them.
CARD_CATEGORICALS = (
    "B_30", "B_38", "D_114", "D_116", "D_117", "D_120", "D_126",
    "D_63", "D_64", "D_66", "D_68",
)

# Card statement columns in stored order, with their declared types.
CARD_STATEMENT_COLUMNS = (
    ("customer_ID", T.StringType()),
    ("S_2", T.DateType()),
    ("P_2", T.DoubleType()),
    ("D_39", T.IntegerType()),
    ("B_1", T.FloatType()), ("B_2", T.FloatType()), ("R_1", T.FloatType()),
    ("S_3", T.FloatType()), ("D_41", T.FloatType()), ("B_3", T.FloatType()),
    ("D_42", T.FloatType()), ("D_43", T.FloatType()),
    ("D_44", T.IntegerType()),
    ("B_4", T.FloatType()), ("D_45", T.FloatType()), ("B_5", T.FloatType()),
    ("R_2", T.FloatType()), ("D_48", T.FloatType()), ("B_7", T.FloatType()),
    ("B_9", T.FloatType()), ("R_3", T.FloatType()), ("D_50", T.FloatType()),
    ("D_52", T.FloatType()), ("P_3", T.FloatType()), ("B_11", T.FloatType()),
    ("S_5", T.FloatType()), ("D_59", T.FloatType()), ("S_7", T.FloatType()),
    ("B_18", T.FloatType()), ("D_61", T.FloatType()), ("R_5", T.FloatType()),
    ("S_12", T.FloatType()), ("P_4", T.FloatType()),
    ("B_31", T.LongType()),
    ("B_30", T.IntegerType()),
    ("D_63", T.StringType()),
    ("D_64", T.StringType()),
    ("D_66", T.IntegerType()),
    ("D_68", T.LongType()),
    ("B_38", T.IntegerType()),
    ("D_114", T.IntegerType()), ("D_116", T.IntegerType()),
    ("D_117", T.IntegerType()), ("D_120", T.IntegerType()),
    ("D_126", T.IntegerType()),
    ("statement_id", T.LongType()),
    ("loaded_at", T.TimestampType()),
)


@dataclass(frozen=True)
class PanelSpec:
    """Roles of the columns of an entity-by-time panel.

    ``order_by`` lists the columns that order an entity's rows, most
    significant first; the last row is the greatest.  Nulls sort first.
    ``numeric`` and ``categorical`` keep the stored column order, which is
    also the order of the feature columns built from them.
    """

    key: str
    order_by: tuple[str, ...]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str = "target"
    record_id: str | None = None
    version_col: str | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def numeric_types(self, schema: T.StructType) -> dict[str, T.DataType]:
        return {c: schema[c].dataType for c in self.numeric}

    def floating(self, schema: T.StructType) -> tuple[str, ...]:
        """Numeric inputs stored as float or double."""
        return tuple(c for c in self.numeric
                     if isinstance(schema[c].dataType, (T.FloatType, T.DoubleType)))

    @classmethod
    def from_schema(cls, schema: T.StructType, key: str, order_by: tuple[str, ...],
                    categorical: tuple[str, ...], non_features: tuple[str, ...] = (),
                    **kw) -> "PanelSpec":
        """Every column that is not key, order, listed as non-feature or
        categorical is numeric (kept in stored order)."""
        skip = {key, *order_by, *non_features, *categorical}
        numeric = tuple(f.name for f in schema.fields if f.name not in skip)
        cats = tuple(c for c in categorical if c in schema.fieldNames())
        return cls(key=key, order_by=tuple(order_by), numeric=numeric,
                   categorical=cats, **kw)


def card_statement_schema() -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in CARD_STATEMENT_COLUMNS])


def statement_update_schema() -> T.StructType:
    return T.StructType(card_statement_schema().fields
                        + [T.StructField("change_type", T.StringType(), True)])


STATEMENTS = PanelSpec.from_schema(
    card_statement_schema(),
    key="customer_ID",
    order_by=("S_2", "loaded_at", "statement_id"),
    categorical=CARD_CATEGORICALS,
    record_id="statement_id",
    version_col="loaded_at",
)
