"""Missing-value handling.

Loaders deliver NaN where a measure is missing.  In Spark NaN is a value: it
passes ``isNotNull`` and turns a sum into NaN, so every reader maps it to
NULL before any operator sees it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def nan_to_null(column: Column) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    return F.nanvl(column, F.lit(None).cast("double"))


def conform_columns(df: DataFrame, schema: StructType, nan_as_null: bool = True) -> list[Column]:
    """Column expressions binding ``df`` to ``schema`` by name (see :func:`conform`)."""
    present = set(df.columns)
    out = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(f"`{field.name}`")
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if nan_as_null and isinstance(field.dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        out.append(c.alias(field.name))
    return out


def conform(df: DataFrame, schema: StructType, nan_as_null: bool = True) -> DataFrame:
    """Select ``schema``'s columns by name, cast to their types, NaN as NULL.

    Columns the frame lacks come back as NULL; extra columns are dropped.
    ``nan_as_null=False`` keeps NaN, for checks that report it.
    """
    return df.select(*conform_columns(df, schema, nan_as_null))
