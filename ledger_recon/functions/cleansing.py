"""Column expressions that turn messy feed text into typed values.

Every function here takes and returns a ``Column`` built only from Spark's
own expressions, so the cleaning runs inside whole-stage code generation and
never leaves the JVM.  Money is parsed into decimals, rounded half up, so the
results do not depend on floating point or on partition order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the accounting scrub deletes before reading a number: the 52
# ASCII letters, the space and these symbols.
SCRUB_SYMBOLS = ",)£*_?/\\!#@%^&+={}<>~`"
SCRUB_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
SCRUB_DELETE = SCRUB_SYMBOLS + SCRUB_LETTERS + " "

# Sentinel date given to feed rows whose date cannot be read.
SENTINEL_DATE = _dt.date(2099, 12, 31)

# Prices keep ten places so that a quantity times a price is exact before it
# is rounded.
PRICE = "decimal(28,10)"
AMOUNT = "decimal(28,5)"

_AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_TEXT = r"^-?[0-9]+\z"
_DAY_FIRST_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Trailing white space in Python's sense: Java's Unicode white space plus the
# four information separators U+001C..U+001F.
_TRAILING_SPACE = r"(?U)[\s\x{1c}-\x{1f}]+\z"


def text(col: Column | str) -> Column:
    """A feed cell as text, null read as ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def scrub_numeric(col: Column | str, delete: str = SCRUB_DELETE) -> Column:
    """'(' becomes '-' and the scrub characters are deleted."""
    return F.translate(text(col), "(" + delete, "-")


def clean_amount(col: Column | str, scale: int = 5, delete: str = SCRUB_DELETE) -> Column:
    """Accounting text to a decimal rounded half up to ``scale`` places; 0 when unreadable."""
    s = scrub_numeric(col, delete)
    parsed = F.when(s.rlike(_AMOUNT_TEXT), s.try_cast(f"decimal(28,{scale})"))
    return F.coalesce(parsed, F.lit(0).cast(f"decimal(28,{scale})"))


def clean_quantity(col: Column | str, delete: str = SCRUB_DELETE) -> Column:
    """Quantity text to a whole number, truncated at the first '.'; 0 when unreadable."""
    head = F.substring_index(scrub_numeric(col, delete), ".", 1)
    parsed = F.when(head.rlike(_INTEGER_TEXT), head.try_cast("long"))
    return F.coalesce(parsed, F.lit(0).cast("long"))


def parse_day_first(col: Column | str) -> Column:
    """A ``d/m/yyyy`` date, or null when the text is not exactly a real date of that form."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_DAY_FIRST_TEXT), F.try_to_date(c, "d/M/yyyy"))


def clean_date(col: Column | str, default: _dt.date = SENTINEL_DATE) -> Column:
    """Day-first feed date; anything unreadable becomes ``default``."""
    return F.coalesce(parse_day_first(col), F.lit(default))


def parse_iso_date(col: Column | str) -> Column:
    """A ``yyyy-mm-dd`` date, or null when the text is not one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def clean_description(col: Column | str) -> Column:
    """Remove every double quote, then all trailing white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.translate(c, '"', ""), _TRAILING_SPACE, "")


def plain_number(col: Column | str) -> Column:
    """Text read as a plain number ('1e-3' is 0.001), else null."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(1e18)), d.try_cast(PRICE))


def price_value(col: Column | str) -> Column:
    """A price cell: a plain number when it is one, else the accounting scrub; null when absent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.coalesce(plain_number(c), clean_amount(c).try_cast(PRICE)))


def transfer_value(quantity: Column, price: Column) -> Column:
    """A whole ``quantity`` times a ``PRICE``, rounded half up to 5 places; 0 past the largest amount.

    Whole pounds and the rest are multiplied apart: together they could need
    more digits than a decimal has.
    """
    pounds = F.when(price < 0, F.ceil(price)).otherwise(F.floor(price)).cast("decimal(18,0)")
    n = quantity.cast("decimal(19,0)")
    rest = F.round(n * (price - pounds).cast("decimal(10,10)"), 5)
    return F.coalesce(F.try_add(n * pounds, rest).try_cast(AMOUNT), F.lit(0).cast(AMOUNT))


def nullif_blank(col: Column | str) -> Column:
    """Null for null or '' text, the text otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", c)
