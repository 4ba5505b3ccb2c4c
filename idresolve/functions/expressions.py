"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idresolve.functions.patterns import (
    GUID_PATTERN,
    ID_PATTERN,
    SURROUNDING_SPACE,
    TOMBSTONE_PREFIX,
)

# Java's ``$`` also matches before a final line feed, so the patterns are
# anchored with ``\A`` and ``\z`` to match the whole value and nothing less.
_ID_FULL = rf"\A(?:{ID_PATTERN})\z"

_SPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in SURROUNDING_SPACE) + "]"
_STRIP_PATTERN = rf"\A{_SPACE_CLASS}+|{_SPACE_CLASS}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nonblank(line: Column | str) -> Column:
    """True for a line that is not the empty string (white space counts as content)."""
    line = _col(line)
    return line.isNotNull() & (line != F.lit(""))


def is_live(guid: Column | str = "guid") -> Column:
    """True for an add-on that can be returned by a lookup.

    A NULL guid fails, as does a tombstone guid; the prefix test is case-sensitive.
    Written as ``IS NOT NULL AND NOT STARTSWITH`` so that a filter on it reaches
    the Parquet scan; it is never NULL itself.
    """
    guid = _col(guid)
    return guid.isNotNull() & ~guid.startswith(TOMBSTONE_PREFIX)


def is_digits(line: Column | str) -> Column:
    """True when the whole value is ASCII digits."""
    return F.coalesce(_col(line).rlike(_ID_FULL), F.lit(False))


def is_guid(line: Column | str, pattern: str = GUID_PATTERN) -> Column:
    """True when the whole value has a guid's shape, by default one of the two usual ones."""
    return F.coalesce(_col(line).rlike(rf"\A(?:{pattern})\z"), F.lit(False))


def line_kind(line: Column | str, guid_pattern: str = GUID_PATTERN) -> Column:
    """Classify a line as ``id``, ``guid`` or ``slug`` (anything else, malformed guids included).

    ``guid_pattern`` is the regular expression that a whole guid matches, for catalogs with other rules.
    """
    line = _col(line)
    return (
        F.when(is_digits(line), F.lit("id"))
        .when(is_guid(line, guid_pattern), F.lit("guid"))
        .otherwise(F.lit("slug"))
    )


def named_number(line: Column | str) -> Column:
    """The 64-bit number a line of ASCII digits names, else NULL.

    Leading zeros are allowed; signs, decimals, exponents, other scripts' digits
    and values past the 64-bit range name nothing.
    """
    line = _col(line)
    return F.when(is_digits(line), line.try_cast("bigint"))


def lookup_key(kind: Column | str, line: Column | str) -> Column:
    """The catalog key a line stands for when read as ``kind``.

    Numbers are rendered back in canonical decimal, so ``007`` and ``7`` meet
    the same key; guids and slugs are used byte for byte.
    """
    kind, line = _col(kind), _col(line)
    return (
        F.when(kind.isin("id", "user_id"), named_number(line).cast("string"))
        .when(kind.isin("guid", "slug"), line)
    )


def strip_surrounding_space(line: Column | str) -> Column:
    """Remove leading and trailing white space, including no-break and zero-width spaces."""
    return F.regexp_replace(_col(line), _STRIP_PATTERN, "")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day_us = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day_us)) / day_us).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def tombstone_target(guid: Column | str) -> Column:
    """The add-on id a tombstone guid points to, or NULL if the rest is not a 64-bit number."""
    guid = _col(guid)
    rest = F.substring(guid, len(TOMBSTONE_PREFIX) + 1, 1 << 30)
    return F.when(guid.startswith(TOMBSTONE_PREFIX), named_number(rest))


def escape_field(value: Column | str) -> Column:
    """Text of a field for a multi-column export: NULL as empty, every ',' as '\\,'."""
    return F.replace(F.coalesce(_col(value).cast("string"), F.lit("")), F.lit(","), F.lit("\\,"))

