"""Text expressions used when cleaning scraped values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from a price before it is read: the rupee sign, the
# thousands separator and stray double quotes.
PRICE_NOISE = "₹,\""

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Leading and trailing white space of any Unicode kind (tab, no-break space).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space.

    ``F.trim`` only removes the ASCII space, so tabs and no-break spaces
    around scraped values would survive it.
    """
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_currency(col: Column, strict: bool = True) -> Column:
    """Read price text such as ``"₹12,34,567.50"`` as a double.

    Every rupee sign, comma and double quote is removed and surrounding white
    space stripped; what remains must be a decimal number. Null or empty text
    gives null. Other text raises an error when ``strict`` (the job fails
    rather than silently losing a price), or gives null otherwise.
    """
    text = strip_space(F.translate(col.cast("string"), PRICE_NOISE, ""))
    is_number = text.rlike(DECIMAL_NUMBER)
    value = F.when(text == "", F.lit(None).cast("double"))
    if strict:
        value = value.when(
            ~is_number,
            F.raise_error(F.concat(F.lit("price text is not a number: "), col)),
        )
    else:
        value = value.when(~is_number, F.lit(None).cast("double"))
    return value.otherwise(text.cast("double"))


def capitalized(col: Column) -> Column:
    """Surrounding white space removed, first letter upper-case, the rest lower-case."""
    text = strip_space(col)
    return F.concat(F.upper(text.substr(1, 1)), F.lower(text.substr(F.lit(2), F.length(text))))


def folded(col: Column) -> Column:
    """Surrounding white space removed and lower-cased, for comparing identifiers such as emails."""
    return F.lower(strip_space(col))
