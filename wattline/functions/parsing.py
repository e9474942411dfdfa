"""Column functions that turn landed text into typed values.

Every feed column arrives as text. These helpers read it strictly, all on the
JVM side (regular expressions plus ``try_cast``), so they stay inside
whole-stage code generation and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional point (or a
# leading point), optional exponent.  "n/d", "", "NaN", "1,5" and "12d" fail.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar date, YYYY-MM-DD.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# An ISO date-time: a date, 'T' or a space, then HH:MM with optional seconds
# and fraction, without a zone.
DATETIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?\z"
)

# Settlement versions in ascending rank.  Anything else, null included, ranks
# above the last one.
VERSION_ORDER = ("TX1", "TX2", "TX3", "TXF", "TXR")

# White_Space characters of the Unicode standard, as one character class that
# Java and RE2 both read the same way.
UNICODE_SPACE = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Text to double; anything that is not plain decimal text becomes null.

    ``try_cast`` alone would accept ``NaN`` and ``1d``, so the shape is checked
    first.  Numbers beyond the range of a double become null too, so one typing
    error cannot make a whole sum infinite.  The result is never NaN.
    """
    c = _col(c)
    number = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text reads as a number under :func:`to_number`."""
    c = _col(c)
    return to_number(c).isNotNull()


def parse_datetime(c: Column | str, allow_date: bool = False) -> Column:
    """Text to ``timestamp_ntz``; null when it is not a valid ISO date-time.

    With ``allow_date`` a bare ``YYYY-MM-DD`` is accepted as midnight.  The
    calendar is checked too, so ``2024-02-30T05:00:00`` is null.
    """
    c = _col(c)
    shape = c.rlike(DATETIME_TEXT)
    if allow_date:
        shape = shape | c.rlike(DATE_TEXT)
    return F.when(shape, c.try_cast("timestamp_ntz"))


def is_malformed_datetime(c: Column | str, allow_date: bool = False) -> Column:
    """True for non-null text that :func:`parse_datetime` rejects."""
    c = _col(c)
    return c.isNotNull() & parse_datetime(c, allow_date).isNull()


def calendar_date(c: Column | str) -> Column:
    """The date of a date or date-time text (time part ignored), else null."""
    return parse_datetime(c, allow_date=True).cast("date")


def strict(parsed: Column, raw: Column | str, what: str) -> Column:
    """Fail the job when ``raw`` is non-null but ``parsed`` is null."""
    raw = _col(raw)
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), raw)),
    ).otherwise(parsed)


def version_rank(c: Column | str, order: tuple[str, ...] = VERSION_ORDER) -> Column:
    """Rank of a settlement version, 1 for the first of ``order``.

    Exact text; an unknown or null version ranks ``len(order) + 1``, above all
    known ones.
    """
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(len(order) + 1))
    for i, v in enumerate(order, start=1):
        expr = expr.when(c == F.lit(v), F.lit(i))
    return expr.otherwise(F.lit(len(order) + 1))


def strip_text(c: Column | str) -> Column:
    """Strip surrounding Unicode whitespace (tabs and no-break spaces too)."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def round_to_int(c: Column | str) -> Column:
    """Round half to even to a nullable whole number."""
    return F.bround(_col(c), 0).cast("long")


def thousands_label(c: Column | str, decimals: int = 2) -> Column:
    """A number as text with comma-grouped thousands and fixed decimals.

    ``format_number`` rounds the exact binary value half to even, so 2.675
    (stored as 2.67499...) gives 2.67 and 0.375 gives 0.38.
    """
    return F.format_number(_col(c), decimals)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "MM")
