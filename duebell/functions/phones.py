"""Normalization and validation of ten-digit phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebell.functions.text import ascii_digits
from duebell.functions.values import first_matching_label


def national_digits(phone_number: Column | str) -> Column:
    """Extract a phone number's digits, stripping country code 1 from 11-digit numbers."""
    return F.regexp_replace(ascii_digits(phone_number), "^1(?=[0-9]{10}$)", "")


def classify_phone_number(digits: Column) -> Column:
    """Label national digits as ``valid`` or with the first validation rule they fail."""
    return first_matching_label(
        {
            "missing": digits.isNull() | (digits == ""),
            "wrong_length": F.length(digits) != 10,
            "placeholder": digits.rlike(r"^([0-9])\1{9}$"),
        },
        otherwise="valid",
    )
