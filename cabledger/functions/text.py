"""Strict parsing of numbers, dates and timestamps, and string formatting for reports.

Spark's casts are too permissive for input feeds (they accept "NaN", "1d" and "2026"), so values are
validated with a regex before casting. Invalid input parses to null regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_number, lit, replace, when

from cabledger.schemas import MONEY

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIME_PATTERN = DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"
_NUMBER_PATTERN = r"^ *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_TRILLION = 1e12

# Characters to escape in HTML. The ampersand must come first to avoid double escaping.
_HTML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with optional fractional seconds and offset, defaulting to UTC."""
    with_offset = when(
        text.rlike(rf"^{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z"))
    ).when(text.rlike(rf"^{_LOCAL_TIME_PATTERN}{_OFFSET_PATTERN}\z"), text)
    return with_offset.try_cast("timestamp_ltz")


def is_number(text: Column) -> Column:
    """Check for a decimal or scientific-notation number of magnitude below 1e12. Never null."""
    magnitude = F.abs(text.try_cast("double"))
    # 999999999999.99999 rounds up to 1e12 as a double; the leading 9 shows it is below the limit.
    rounded_up = (magnitude == _TRILLION) & text.rlike(r"^[ +\-0.]*9")
    return coalesce(
        text.rlike(_NUMBER_PATTERN) & ((magnitude < _TRILLION) | rounded_up), lit(False)
    )


def is_negative(text: Column) -> Column:
    """Check whether a numeric string is negative before rounding: "-0.001" is, but "-0" is not."""
    return text.rlike(r"^ *-[0.]*[1-9]")


def parse_amount(text: Column) -> Column:
    """Parse a numeric string as a decimal, rounded to two places."""
    # The decimal cast cannot handle exponents like "0e99" or "1e-999999", which round to 0.00.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    return when(is_number(text), when(is_near_zero, "0").otherwise(text)).try_cast(
        MONEY
    )


def format_amount(amount: Column | str) -> Column:
    """Format an amount like "1,234.50", regardless of locale."""
    return format_number(amount, 2)


def format_percent(ratio: Column) -> Column:
    """Format a ratio like "66.7%", or as "-" if null. Tiny negatives keep their sign: "-0.0%"."""
    sign = when(ratio < 0, "-").otherwise("")
    digits = F.round(F.abs(ratio) * 100, 1).cast("string")
    return coalesce(concat(sign, digits, lit("%")), lit("-"))


def escape_html(text: Column) -> Column:
    """Escape special characters so that text can be safely embedded in HTML."""
    for character, entity in _HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text
