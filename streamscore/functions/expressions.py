"""Scalar column expressions: rounding to storage scale, error bands, exact means.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT, HIGH_BAND, LOW_BAND, MEDIUM_BAND, Contract

# Decimal number text as written in CSV cells: optional sign, digits with an
# optional fraction, optional exponent, surrounding blanks allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal_text_to_double(text: Column) -> Column:
    """Read decimal number text as double; anything else (N/A, words, numbers beyond range) is null."""
    number = F.trim(text).try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def to_storage_scale(value: Column, precision: int, scale: int) -> Column:
    """Round a double half away from zero (on its shortest text) to a stored decimal.

    Values that do not fit the decimal become null, which callers treat as
    unstorable.
    """
    return value.try_cast(f"decimal({precision},{scale})")


def prediction_error(actual: Column, predicted: Column, contract: Contract = DEFAULT_CONTRACT) -> Column:
    """Absolute difference of the unrounded scores, stored at score scale."""
    p, s = contract.score_precision
    return to_storage_scale(F.abs(actual - predicted), p, s)


def absolute_error(actual_stored: Column, predicted_stored: Column) -> Column:
    """Absolute difference of the stored decimals; may differ from the stored error by 0.001."""
    return F.abs(actual_stored - predicted_stored).cast("decimal(6,3)")


def error_band(error: Column, contract: Contract = DEFAULT_CONTRACT) -> Column:
    """Low error up to the low threshold, Medium up to the high one, High above."""
    return (F.when(error <= F.lit(contract.low_band), F.lit(LOW_BAND))
            .when(error <= F.lit(contract.high_band), F.lit(MEDIUM_BAND))
            .otherwise(F.lit(HIGH_BAND)))


def _decimal_mean(value: Column, scale: int = 3) -> Column:
    """Sum / count computed in decimals with 24 fractional digits.

    The sum keeps ``scale`` digits and 14 integer digits, the count 20 digits;
    those widths make Spark keep the full quotient scale instead of cutting it
    to six places, so a later rounding happens once.
    """
    total = F.sum(value).cast(f"decimal({14 + scale},{scale})")
    return F.try_divide(total, F.count(value).cast("decimal(20,0)"))


def rounded_mean(value: Column, places: int = 4, scale: int = 3) -> Column:
    """Exact mean of stored decimals, rounded once half away from zero, as double.

    ``round(avg(x), 4)`` would round twice, because Spark's decimal average
    already rounds to a fixed scale; summing exactly and dividing once avoids it.
    """
    return F.round(_decimal_mean(value, scale), places).cast("double")


def exact_mean(value: Column, scale: int = 3) -> Column:
    """Exact mean of stored decimals as double, unrounded; null when empty."""
    return _decimal_mean(value, scale).cast("double")



def percentage(part: Column, whole: Column, places: int = 2) -> Column:
    """100 x part / whole rounded half away from zero, null on a zero whole."""
    return F.round(F.try_divide(part.cast("decimal(20,0)") * F.lit(100),
                                whole.cast("decimal(20,0)")), places).cast("double")


def year_to_date(year: Column) -> dict[str, Column]:
    """The date dimension attributes of 1 January of a survey year."""
    full_date = F.make_date(year, F.lit(1), F.lit(1))
    return {
        "date_id": (year * F.lit(10000) + F.lit(101)).cast("bigint"),
        "full_date": full_date,
        "year": year.cast("int"),
        "month": F.month(full_date),
        "day": F.dayofmonth(full_date),
        "quarter": F.quarter(full_date),
        "month_name": F.date_format(full_date, "MMMM"),
    }


def time_bucket(ts: Column, grain: str = "minute") -> Column:
    """Truncate a wall-clock timestamp (no zone) to the grain."""
    return F.date_trunc(grain, ts).cast("timestamp_ntz")
