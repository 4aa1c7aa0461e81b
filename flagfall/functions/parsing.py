"""Lenient parsers for the feed's string columns. Malformed values become null and never fail a job.

Each parser deliberately repeats its expensive expression, so that Spark's subexpression elimination evaluates it once
in a small generated method of its own. Otherwise a record's 18 parsers share one method that the JVM is slow to
compile, and jobs take twice as long.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "NaN", "1d" and "0x1p3". Restricting input to these characters allows only plain numbers.
_NUMBER_CHARACTERS = r"\A[-+.0123456789eE \t\n\x0B\f\r]+\z"

# Most codes and surcharges are one of these strings, and a map lookup is much cheaper than parsing.
_COMMON_NUMBERS = ("0.0", "1.0", "1", "2", "0.5", "2.5", "2.0")

# Capture groups: date, hour, minute, second, fractional seconds and UTC offset.
_ISO_TIME = (
    r"\A\s*((?!0000)\d\d\d\d-\d\d-\d\d)"
    r"(?:[T ](\d\d)(?::(\d\d)(?::(\d\d)(\.\d+)?)?)?(?:Z|([+-]\d\d(?::?\d\d)?))?)?\s*\z"
)
_EMPTY_PART = r"(?<=[T:])(?=:|UTC)"


def parse_double(name: str) -> Column:
    """Parse ASCII decimal or scientific notation as a finite double, normalizing negative zero to zero."""
    return F.expr(_finite_number_sql(name))


def parse_int(name: str) -> Column:
    """Parse a number and truncate it toward zero, so "1.0" is 1 and "2.7" is 2. Return null on 32-bit overflow."""
    return F.expr(f"try_cast({_finite_number_sql(name)} AS int)")


def _finite_number_sql(name: str) -> str:
    map_entries = ", ".join(f"'{text}', {text}D" for text in _COMMON_NUMBERS)
    cast_sql = f"CASE WHEN {name} RLIKE r'{_NUMBER_CHARACTERS}' THEN try_cast({name} AS double) END"
    number_sql = f"coalesce(map({map_entries})[{name}], {cast_sql})"
    # x - x * 0 maps infinity (overflow) to NaN and negative zero to zero, leaving other values unchanged.
    return f"nanvl({number_sql} - {number_sql} * 0D, NULL)"


def parse_timestamp(name: str) -> Column:
    """Parse an ISO timestamp with a T or space separator. Missing time fields default to zero and the offset to UTC."""
    # Fast path: the feed's own format (2023-01-02T08:00:00.000) skips the regex. These checks ensure that Spark's cast
    # can only parse it with two digits per field.
    is_feed_format = f"octet_length({name}) = 23 AND endswith({name}, '.000') AND instr({name}, '-') = 5 AND {name} > '1'"
    expanded_sql = f"regexp_replace({name}, r'{_ISO_TIME}', '$1T$2:$3:$4$5UTC$6')"
    normalized_sql = f"""
        CASE
            WHEN {is_feed_format} THEN concat({name}, 'Z')
            WHEN {name} RLIKE r'{_ISO_TIME}' THEN regexp_replace({expanded_sql}, r'{_EMPTY_PART}', '00')
        END
    """
    timestamp_sql = f"try_cast({normalized_sql} AS timestamp)"
    return F.expr(f"greatest({timestamp_sql}, {timestamp_sql})")
