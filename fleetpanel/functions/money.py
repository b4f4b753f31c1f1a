"""Parsing and validation of billing system amounts, such as ``84,310`` or `` -1,200.50 ``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpanel.functions.numeric import ColumnOrName, as_column

_NUMBER_OR_BLANK_PATTERN = r"\A(?:-?[0-9]+(?:\.[0-9]+)?)?\z"
_ZERO_PATTERN = r"\A-?0+(?:\.0+)?\z"


def _clean_amount_text(text: ColumnOrName) -> Column:
    return F.trim(F.replace(text, F.lit(",")))


def is_malformed_amount(text: ColumnOrName) -> Column:
    """Check whether the text is neither blank nor a plain decimal number; null for null input."""
    return ~_clean_amount_text(text).rlike(_NUMBER_OR_BLANK_PATTERN)


def is_zero(text: ColumnOrName) -> Column:
    """Check whether the text is a number equal to 0; null for null input."""
    # Nearly all amounts start with 1 to 9, so the comparison short-circuits the regex for them.
    return (as_column(text) < "1") & _clean_amount_text(text).rlike(_ZERO_PATTERN)


def parse_valid_amount(text: ColumnOrName) -> Column:
    """Parse an already validated amount, returning null if it is blank."""
    return _clean_amount_text(text).try_cast("double")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount, returning null if it is null, blank or malformed."""
    return F.when(~is_malformed_amount(text), parse_valid_amount(text))
