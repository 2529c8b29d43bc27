"""Locale-independent string helpers that do not apply Unicode case folding."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_RELEASE_PATTERN = r"\Av([0-9]+)\.([0-9]+)\z"


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or only spaces (U+0020); null for null input."""
    return F.trim(text) == ""


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def is_release_version(version: Column) -> Column:
    """Return true if the entire string matches ``v<digits>.<digits>``."""
    return version.rlike(_RELEASE_PATTERN)


def version_sort_key(version: Column) -> Column:
    """Build a key that sorts versions numerically (v2.10 after v2.9), breaking ties by string.

    Components are compared by length and then by digits, so large numbers cannot overflow.
    """
    major, minor = (
        F.ltrim(F.regexp_extract(version, _RELEASE_PATTERN, n), F.lit("0"))
        for n in (1, 2)
    )
    return F.struct(F.length(major), major, F.length(minor), minor, version)
