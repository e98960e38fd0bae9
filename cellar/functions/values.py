"""Value cleaning for item attributes on their way into the store.

Item attributes arrive with several spellings of "missing": null, ``''`` or the text
``'NULL'`` for strings, null or ``-1`` for numbers. The store keeps every value as text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

ColumnOrName = Column | str

MISSING_TEXT = ("", "NULL")
MISSING_NUMBER = -1


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_present(c: ColumnOrName) -> Column:
    """True when a text attribute is set: not null, not ``''`` and not ``'NULL'``."""
    col = _col(c)
    return col.isNotNull() & ~col.isin(*MISSING_TEXT)


def number_present(c: ColumnOrName) -> Column:
    """True when a numeric attribute is set: not null and not ``-1`` (``0`` is a real value)."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(MISSING_NUMBER))


def fill_defaults(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace nulls by defaults: ``''`` for text columns and ``-1`` for numeric ones.

    Only ``columns`` are touched (all columns when omitted); set values, ``'NULL'``
    included, pass unchanged.
    """
    wanted = set(df.columns if columns is None else columns)
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in wanted and isinstance(field.dataType, StringType):
            c = F.coalesce(c, F.lit(""))
        elif field.name in wanted and isinstance(field.dataType, NumericType):
            c = F.coalesce(c, F.lit(MISSING_NUMBER).cast(field.dataType))
        out.append(c.alias(field.name))
    return df.select(*out)


def cast_ids_and_values(
    df: DataFrame, ids: dict[str, str], values: dict[str, str]
) -> DataFrame:
    """Turn text ids into 64-bit numbers and numeric values into decimal text.

    ``ids`` and ``values`` map an output name to an input column. A text id such as
    ``'0123'`` gives ``123``; text that is not a number gives null. Null values stay null.
    """
    cols = [F.col(src).try_cast("long").alias(dst) for dst, src in ids.items()]
    cols += [F.col(src).cast("string").alias(dst) for dst, src in values.items()]
    return df.select(*cols)
