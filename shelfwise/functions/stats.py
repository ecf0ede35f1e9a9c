"""Exact and approximate quantiles, interquartile fences, exact means."""

from __future__ import annotations

from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exact_mean(col: str) -> Column:
    """Mean of a decimal column from its exact sum, as a double.

    ``avg`` on decimals rounds to six places first; summing exactly and dividing
    once keeps the full precision.
    """
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def exact_decimal_mean(col: str) -> Column:
    """Mean of a decimal column as a high-scale decimal (exact sum / count)."""
    return F.try_divide(F.sum(col), F.count(col))


def round_half_up(col: Column, places: int, precision: int) -> Column:
    """Decimal rounding half away from zero, cast to ``decimal(precision, places)``."""
    return F.round(col, places).cast(f"decimal({precision},{places})")


def quantiles(col: str, probs: list[float], exact: bool = True, accuracy: int = 10000) -> Column:
    """Quantiles of ``col`` as an array of doubles.

    ``exact`` uses linear interpolation between adjacent ranks (position
    p*(n-1)). Its final merge keeps one counter per distinct value, which is
    bounded for prices and salaries (two-decimal money). For unbounded
    columns pass ``exact=False``: a mergeable sketch whose rank error is at
    most n/accuracy.
    """
    value = F.col(col).cast("double")
    if exact:
        return F.percentile(value, F.array(*[F.lit(p) for p in probs]))
    return F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), accuracy)


def iqr_fences(df: DataFrame, col: str, k: float = 1.5, exact: bool = True) -> DataFrame:
    """One row: q1, q3 and the fences ``q1 - k*IQR`` and ``q3 + k*IQR`` (doubles)."""
    q = df.agg(quantiles(col, [0.25, 0.75], exact=exact).alias("q"))
    q = q.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "q3",
                    (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
                    (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"))


def fence_values(df: DataFrame, col: str, k: float = 1.5, exact: bool = True) -> tuple[float | None, float | None]:
    """The two fences as numbers (one small aggregate job)."""
    row = iqr_fences(df, col, k, exact).first()
    return (row.lower_fence, row.upper_fence) if row else (None, None)


def outside_fences(col: str, lower: float | None, upper: float | None):
    """Condition: the value lies strictly outside the fences (never true for null)."""
    value = F.col(col).cast("double")
    return (value < F.lit(lower)) | (value > F.lit(upper))


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5, exact: bool = True) -> DataFrame:
    """Rows whose value lies strictly outside the fences, with the fences appended.

    The fences are computed first as two numbers, so the outlier filter is a
    comparison with literals that runs where the rows are (and can skip
    Parquet row groups by their statistics).
    """
    lower, upper = fence_values(df, col, k, exact)
    if lower is None:
        return df.limit(0).withColumns({"lower_fence": F.lit(None).cast("double"),
                                        "upper_fence": F.lit(None).cast("double")})
    data_type = df.schema[col].dataType
    if isinstance(data_type, T.DecimalType):
        # a slightly wider range on the decimal column itself reaches the Parquet scan;
        # the double comparison below stays the exact test
        unit = Decimal(1).scaleb(-data_type.scale)
        low = (Decimal(lower) / unit).to_integral_value(rounding=ROUND_CEILING) * unit + unit
        high = (Decimal(upper) / unit).to_integral_value(rounding=ROUND_FLOOR) * unit - unit
        df = df.filter((F.col(col) < F.lit(low)) | (F.col(col) > F.lit(high)))
    return (df.filter(outside_fences(col, lower, upper))
              .withColumns({"lower_fence": F.lit(lower).cast("double"), "upper_fence": F.lit(upper).cast("double")}))
