"""Cleaning steps for extracts that arrive as text.

Each step is a column expression applied to chosen columns, so a whole
extract is cleaned in one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.contracts import TableContract

#: Date layouts found in the extracts, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def strip_qualifiers(df: DataFrame, cols: Sequence[str], quote: str = '"') -> DataFrame:
    """Remove one pair of enclosing quotes from values that start and end with one."""
    q = "\\" + quote
    pattern = rf"(?s)\A{q}(.*){q}\z"
    return df.withColumns({c: F.regexp_replace(F.col(c), pattern, "$1") for c in cols})


def null_literals(df: DataFrame, cols: Sequence[str], token: str = "NULL") -> DataFrame:
    """Turn the text ``token`` into a real null in the chosen columns."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(token)) for c in cols})


def parse_date(col: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """The first layout that parses the text as a real calendar date, else null."""
    return F.coalesce(*[F.try_to_date(col, fmt) for fmt in formats])


def coerce_types(df: DataFrame, schema: T.StructType, date_formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Cast text columns to the declared types; values that do not fit become null.

    Use :func:`shelfwise.operators.integrity`-style checks (non-null input,
    null output) to find the values that did not fit.
    """
    out = {}
    for field in schema.fields:
        if field.name not in df.columns:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            out[field.name] = parse_date(c, date_formats)
        elif not isinstance(field.dataType, T.StringType):
            out[field.name] = c.try_cast(field.dataType)
    return df.withColumns(out)


def swap_delimiter(df: DataFrame, col: str, old: str, new: str) -> DataFrame:
    """Replace every ``old`` by ``new`` in one column (mask or restore embedded commas)."""
    return df.withColumn(col, F.replace(F.col(col), F.lit(old), F.lit(new)))


def normalize_table(df: DataFrame, contract: TableContract) -> DataFrame:
    """Project an extract to its table: contract columns in order, file-only columns dropped."""
    return df.select(*contract.table_columns)
