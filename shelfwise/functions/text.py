"""Text helpers: identifier patterns and normalisation of names and addresses."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def id_pattern(prefix: str, digits: int) -> str:
    """Regex for a whole identifier: the prefix, then exactly ``digits`` ASCII digits.

    ``\\A`` and ``\\z`` anchor at the very start and end: unlike ``^``/``$`` they
    reject a trailing line break.
    """
    return rf"\A{re.escape(prefix)}[0-9]{{{digits}}}\z"


def matches_id(col: Column | str, prefix: str, digits: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(id_pattern(prefix, digits))


def normalize_key_text(value: str | None) -> str | None:
    """Unicode NFC, then lower case, then trimmed with inner white space collapsed."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", value).lower()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def tidied_text(values: pd.Series) -> pd.Series:
    """Unicode NFC, trimmed, with inner white space collapsed."""
    return values.map(lambda v: " ".join(unicodedata.normalize("NFC", v).split()), na_action="ignore")


@F.pandas_udf(T.StringType())
def normalized_text(values: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_key_text` (Spark has no Unicode normal-form function)."""
    return values.map(normalize_key_text, na_action="ignore")
