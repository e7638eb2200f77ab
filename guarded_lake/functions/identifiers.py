"""Regex-based detection and masking of personal identifiers in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, regexp_count, regexp_replace, struct, when

# Patterns are listed in masking order. Word boundaries use explicit lookarounds because Java's \b is not
# ASCII-only. An email match can start only at the start of a word or the end of the previous match, which gives
# the same results but keeps the search linear on very long words.
IDENTIFIER_PATTERNS = {
    "email": r"(?:\G|(?<![\w.+-]))[\w.+-]++@[\w-]++(?:\.[\w-]++)++",
    "card": r"(?<!\w)\d{4}(?: \d{4}){3}(?!\w)",
    "ssn": r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)",
    "phone": r"(?<!\w)\d{3}-\d{3}-\d{4}(?!\w)",
    "ip": r"(?<!\w)\d{1,3}(?:\.\d{1,3}){3}(?!\w)",
}

# Every pattern except email contains digits between two separators. IDs, dates and prose rarely match this prefilter.
_NUMERIC_PREFILTER_PATTERN = r"[-. ]\d{1,4}+(?:[- ]\d{4}|\.\d)"


def may_contain_identifier(text: Column) -> Column:
    """Return a cheap prefilter condition for identifiers, with no false negatives and few false positives."""
    return text.contains("@") | text.rlike(_NUMERIC_PREFILTER_PATTERN)


def count_identifiers(text: Column) -> Column:
    """Count matches for each identifier kind independently, returning an array of (kind, matches) structs."""
    return array(
        *[
            struct(
                lit(kind).alias("kind"),
                regexp_count(text, lit(pattern)).alias("matches"),
            )
            for kind, pattern in IDENTIFIER_PATTERNS.items()
        ]
    )


def mask_identifiers(text: Column) -> Column:
    """Replace each identifier with a placeholder for its kind, such as '[SSN]'."""
    masked = text
    for kind, pattern in IDENTIFIER_PATTERNS.items():
        masked = regexp_replace(masked, pattern, f"[{kind.upper()}]")
    return when(may_contain_identifier(text), masked).otherwise(text)
