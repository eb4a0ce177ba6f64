"""Text column helpers: Unicode stripping, number validation and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it (str.isspace): tab, line feed, vertical tab, form feed, carriage
# return, the separators 0x1C-0x1F, space, next line, no-break space, ogham space mark, en quad through hair
# space (0x2000-0x200A), line and paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = "".join(
    chr(c)
    for c in (
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
        *range(0x2000, 0x200B),
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)

# A decimal number with optional sign and exponent, or NaN / Infinity (also inf) in any case.
NUMBER_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"

# A calendar date written YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip(col: Column) -> Column:
    """Remove white space at both ends, tabs and Unicode spaces included (``trim`` only removes blanks).

    ``btrim`` with an explicit character set scans code points, far cheaper than a regular expression.
    """
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_number(col: Column) -> Column:
    """Whether already stripped text is a number as defined by ``NUMBER_PATTERN``; NULL for NULL."""
    return col.rlike(NUMBER_PATTERN)


def whole_money(col: Column) -> Column:
    """Money with thousands separators and no decimals, halves to even: ``1,081,539``."""
    return F.format_number(col, 0)


def one_decimal(col: Column) -> Column:
    """A score with exactly one decimal, no separators; ``nan`` for NULL."""
    return F.when(col.isNull(), F.lit("nan")).otherwise(F.format_string("%.1f", col))
