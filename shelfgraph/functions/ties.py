"""Sort keys that treat scores as tied when they differ only due to floating-point summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_DIGITS = 9


def tie_key(score_col: str, decimals: int = TIE_DIGITS) -> Column:
    """Return a sort key for ``score_col`` rounded to ``decimals`` decimal places."""
    return F.rint(F.col(score_col) * 10.0**decimals)


def round_for_ties(score_col: str) -> Column:
    """Round ``score_col`` to the precision of :func:`tie_key` so that tied scores are equal."""
    return tie_key(score_col) / 10.0**TIE_DIGITS


def relative_tie_key(score_col: str, digits: int = TIE_DIGITS) -> Column:
    """Return a sort key for a positive ``score_col`` rounded to ``digits`` significant digits."""
    exponent = F.floor(F.log10(score_col))
    significand = F.rint(F.col(score_col) * F.pow(10, digits - 1 - exponent))
    # Scale by the number of significands per exponent, so a score that rounds up to a power of ten shares its key.
    return exponent * (9 * 10 ** (digits - 1)) + significand
