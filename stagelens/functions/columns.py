"""Column-level building blocks.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage codegen.  The helpers encode the few parsing and
rounding rules that every report depends on:

* text is trimmed of surrounding whitespace (tabs and newlines included), and a
  blank becomes NULL;
* a measurement is a double only when the trimmed text is a finite decimal
  number; anything else (``NA``, ``NaN``, ``<LOD``, ``12..4``) is missing;
* rounding is half away from zero on the decimal scale, the same in every
  report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are taken to this many decimals before they are rounded for a report.
SNAP_DIGITS = 10

# Whitespace removed around text values (as Python's str.strip does for ASCII).
WHITESPACE = " \t\n\r\x0b\x0c"
# Characters a decimal number may contain.
NUMBER_CHARS = "0123456789.+-eE"
# A decimal number with optional sign and exponent: "12", "-3.5", ".5", "1e3".
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A calendar day, optionally followed by a wall-clock time of day.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (Spark's trim keeps tabs).

    A character-set trim, not a regular expression, so it stays cheap per value.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when the trimmed text is empty."""
    t = strip_ws(c)
    return F.when(t != "", t)


def is_finite_number_text(c: Column | str) -> Column:
    """True when the trimmed text reads as a finite decimal number.

    Only digits, a point, signs and an exponent letter may appear, which rules
    out what Java's parser would also take (``1d``, ``0x1p3``, ``Infinity``,
    ``NaN``); the cast then decides the shape.  Same set as ``NUMBER_PATTERN``.
    """
    t = strip_ws(c)
    v = t.try_cast("double")
    return (F.translate(t, NUMBER_CHARS, "") == "") & v.isNotNull() & (F.abs(v) < F.lit(float("inf")))


def parse_number(c: Column | str) -> Column:
    """Trimmed text as a double when it is a finite decimal number, else NULL."""
    t = strip_ws(c)
    return F.when(is_finite_number_text(c), t.try_cast("double"))


def parse_day(c: Column | str) -> Column:
    """A reading day: ``yyyy-MM-dd`` optionally followed by `` HH:mm:ss``; else NULL.

    Both the day and the time of day must be real; the time is then dropped.
    """
    t = strip_ws(c)
    day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    stamp = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(
        t.rlike(DAY_PATTERN),
        F.when(F.length(t) == 10, day).otherwise(F.to_date(stamp)),
    )


def parse_iso_date(c: Column | str) -> Column:
    """Trimmed text in strict ``yyyy-MM-dd`` form as a date, else NULL."""
    t = strip_ws(c)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(t, "yyyy-MM-dd"),
    )


def parse_stage(c: Column | str) -> Column:
    """Stage text as a number truncated to int (``2.0`` is 2); NULL when not numeric."""
    v = parse_number(c)
    return F.when(F.abs(v) < 2147483648.0, v.cast("int"))


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals.

    The double is first taken to ten decimals (which removes binary noise such as
    ``186.04999999999998`` for 186.05) and then rounded by its decimal digits, where
    a tie goes away from zero.  The rule is the same for values of every size.
    """
    return F.round(F.round(_col(c).cast("double"), SNAP_DIGITS), digits)


def mean(c: Column | str) -> Column:
    """Mean of the non-NULL values, as doubles of any size.

    The last bits depend on the order in which tasks combine their sums;
    :func:`round_half_away` removes them before it rounds.
    """
    return F.avg(_col(c).cast("double"))


def mean_over(c: Column | str, window) -> Column:
    """Windowed mean of the non-NULL values.

    A sliding frame re-aggregates its rows for every output row, so the sum is
    kept in doubles (cheap); the frame's order is fixed by the window's ordering,
    and rounding takes the result to ten decimals first, which absorbs the
    binary noise of a short sum.
    """
    return F.avg(_col(c).cast("double")).over(window)


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def count_nulls(c: Column | str) -> Column:
    """Number of NULL values of a column within a group."""
    return F.count_if(_col(c).isNull())


def season_label(d: Column | str) -> Column:
    """Policy season of a date: October-December of year Y and January-February of
    year Y+1 belong to season ``Y-YY`` (e.g. ``2022-23``); other months have none."""
    d = _col(d)
    m = F.month(d)
    start = F.when(m >= 10, F.year(d)).when(m <= 2, F.year(d) - 1)
    return F.when(
        start.isNotNull(),
        F.format_string("%d-%02d", start, (start + 1) % 100),
    )
