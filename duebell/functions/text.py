"""String cleaning and formatting for notices and feed files."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "|"


def record_key(type_code: str, record_number: Column | str) -> Column:
    """Format a staff-facing record key such as ``p1234a``; null if the record number is null."""
    return F.concat(
        F.lit(type_code), _to_column(record_number).cast("string"), F.lit("a")
    )


def coalesce_title(marc_title: Column | str, plain_title: Column | str) -> Column:
    """Return the MARC title, even if empty, falling back to the plain title only when it is null."""
    return F.coalesce(marc_title, plain_title)


def trim_title(title: Column | str) -> Column:
    """Strip the trailing slashes that cataloguers add to titles. Whitespace is preserved."""
    return F.rtrim(title, F.lit("/"))


def clean_barcode(barcode: Column | str) -> Column:
    """Remove all ASCII spaces. Tabs and non-breaking spaces are preserved."""
    return F.replace(barcode, F.lit(" "), F.lit(""))


def ascii_digits(text: Column | str) -> Column:
    """Remove all characters except 0-9. Non-ASCII digits are also removed."""
    return F.regexp_replace(text, "[^0-9]+", "")


def normalize_match_key(text: Column | str) -> Column:
    """Lowercase ASCII letters and strip non-alphanumeric ASCII, preserving other characters."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_replace(lowercased, r"[\p{ASCII}&&[^a-z0-9]]+", "")


def field_text(value: Column | str) -> Column:
    """Cast a value to a string for a feed file, replacing null with an empty string."""
    return F.coalesce(_to_column(value).cast("string"), F.lit(""))


def format_delimited_line(*values: Column | str) -> Column:
    """Join values into a pipe-delimited line without quoting, escaping or trimming."""
    return F.concat_ws(DELIMITER, *map(field_text, values))


def has_unsafe_chars(value: Column | str) -> Column:
    """Check whether a value contains a delimiter or line break, which feed files cannot escape."""
    return field_text(value).rlike(r"[|\r\n]")


def format_file_name(
    stem: str, run_date: Column | str, week: Column | str | None = None
) -> Column:
    """Build a feed file name in the form ``<stem>MMDDYY[_<week>].txt``."""
    suffix = [] if week is None else [F.lit("_"), _to_column(week).cast("string")]
    return F.concat(
        F.lit(stem), F.date_format(run_date, "MMddyy"), *suffix, F.lit(".txt")
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
