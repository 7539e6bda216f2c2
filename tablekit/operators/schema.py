"""Binding a table to a record type by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

_WIDTH = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4, FloatType: 5, DoubleType: 6}


def _widens(src: DataType, dst: DataType) -> bool:
    if src == dst:
        return True
    a, b = _WIDTH.get(type(src)), _WIDTH.get(type(dst))
    return a is not None and b is not None and a <= b


def conform(df: DataFrame, record: StructType | str, required: tuple[str, ...] = ()) -> DataFrame:
    """Select the record's fields by name, in its order, with safe widening only.

    A missing field or a narrowing conversion raises at once.  A NULL in a field
    named in ``required`` fails the job when the row is read.  Extra columns are
    dropped.
    """
    schema = record if isinstance(record, StructType) else StructType.fromDDL(record)
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            raise ValueError(f"column {field.name!r} is missing; the table has {sorted(have)}")
        if not _widens(have[field.name], field.dataType):
            raise TypeError(
                f"column {field.name!r} is {have[field.name].simpleString()}, "
                f"which does not widen to {field.dataType.simpleString()}"
            )
        c = F.col(field.name).cast(field.dataType)
        if field.name in required:
            c = F.when(c.isNotNull(), c).otherwise(
                F.raise_error(F.lit(f"required field {field.name} is NULL"))
            ).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)
