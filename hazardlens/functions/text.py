"""Column functions for the dirty text of landed feeds and workbooks.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a text, Unicode included: ASCII
# controls tab..carriage return, the separators 0x1C-0x1F, space, next
# line, no-break space, ogham space, the spaces U+2000-U+200A, line and
# paragraph separators, narrow no-break, medium mathematical and
# ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Month prefixes, January first: a month text is read by its first three letters.
MONTH_PREFIXES = ["jan", "feb", "mar", "apr", "may", "jun",
                  "jul", "aug", "sep", "oct", "nov", "dec"]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim all white space at both ends; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def lenient_whole_number(c) -> Column:
    """Read trimmed decimal text truncated toward zero; null, empty or
    non-numeric text gives 0."""
    t = strip_ws(c)
    value = F.when(t.rlike(_DECIMAL), t.try_cast("double").try_cast("bigint"))
    return F.coalesce(value, F.lit(0).cast("bigint"))


def is_integer_text(c) -> Column:
    """True when the trimmed text is an integer that fits a long."""
    t = strip_ws(c)
    return F.coalesce(t.rlike(_INTEGER) & t.try_cast("bigint").isNotNull(), F.lit(False))


def integer_or_null(c, type_: str = "bigint") -> Column:
    """Trimmed integer text as a number; null, empty or other text gives null."""
    t = strip_ws(c)
    return F.when(t.rlike(_INTEGER), t.try_cast(type_))


def is_blank_or_integer(c) -> Column:
    """True for null, empty (after trimming) or integer text."""
    t = strip_ws(c)
    return col_of(c).isNull() | (t == "") | is_integer_text(c)


def month_number(c) -> Column:
    """Month 1..12 from a month name read by its first three letters in any
    case; null when it is not a month."""
    key = F.lower(F.substring(strip_ws(c), 1, 3))
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_PREFIXES]), key)
    return F.when(pos > 0, pos.cast("int"))


def iso_date(c) -> Column:
    """The trimmed text as a real calendar date written yyyy-MM-dd, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def decimal_or_null(c) -> Column:
    """Trimmed decimal text as a double; anything else gives null."""
    t = strip_ws(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))
