"""Arithmetic that yields NULL where a division or parse would fail."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator, denominator)


def simple_return(current: Column, previous: Column) -> Column:
    """``current / previous - 1``; NULL when either is NULL or ``previous`` is 0."""
    return F.try_divide(current, previous) - F.lit(1.0)


def text_or_null(text: Column) -> Column:
    """The text itself, with the empty string read as missing."""
    return F.when(text != F.lit(""), text)


def utc_timestamp(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` read as a UTC instant; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def yyyymmdd_date(value: Column) -> Column:
    """An integer such as 20240315 as a date; NULL when invalid or NULL."""
    return F.try_to_date(value.cast("string"), "yyyyMMdd")
