"""ISBN validation and normalization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_isbn10_format(isbn: Column) -> Column:
    """Check for nine ASCII digits followed by a digit or an uppercase X."""
    return isbn.rlike(r"\A[0-9]{9}[0-9X]\z")


def _weighted_digit_sum(digits: Column, weights: Iterable[int]) -> Column:
    return sum(
        (F.ascii(F.substring(digits, position, 1)) - ord("0")) * weight
        for position, weight in enumerate(weights, start=1)
    )


def _append_check_digit(digits: Column) -> Column:
    """Append the ISBN-10 check digit to nine digits, making the weighted sum divisible by 11."""
    check_digit = F.pmod(-_weighted_digit_sum(digits, range(10, 1, -1)), F.lit(11))
    return F.concat(
        digits, F.when(check_digit == 10, "X").otherwise(check_digit.cast("string"))
    )


def strip_separators(isbn: Column) -> Column:
    """Remove spaces and hyphens from ``isbn`` and convert x to uppercase."""
    return F.translate(isbn, "x -", "X")


def standard_isbn(isbn: Column) -> Column:
    """Normalize an ISBN without separators to a valid ISBN-10, or null if that is not possible.

    ISBN-13 values with the 978 prefix are converted, and up to three missing leading zeros are
    restored.
    """
    is_isbn13 = isbn.rlike(r"\A978[0-9]{10}\z") & (
        _weighted_digit_sum(isbn, [1, 3] * 6 + [1]) % 10 == 0
    )
    padded = F.lpad(isbn, 10, "0")
    is_isbn10 = isbn.rlike(r"\A[0-9]{6,9}[0-9X]\z") & (
        padded == _append_check_digit(F.substring(padded, 1, 9))
    )
    return F.when(is_isbn13, _append_check_digit(F.substring(isbn, 4, 9))).when(
        is_isbn10, padded
    )
