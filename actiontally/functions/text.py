"""Address keys: matching users regardless of letter case and surrounding spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def simple_lower(text: Column) -> Column:
    """Lower-case letter by letter with Unicode simple case mapping.

    Spark's ``lower`` applies the full mapping: capital dotted I (U+0130)
    becomes two code points, and capital sigma at the end of a word becomes
    final sigma. Mapping those two letters first (to ``i`` and ``σ``) leaves
    one simple lower-case letter per letter; every other letter maps the
    same way under both.
    """
    return F.lower(F.translate(text, "İΣ", "iσ"))


def email_key(email: Column) -> Column:
    """Email with leading and trailing spaces removed, lower-cased; null when empty."""
    key = simple_lower(F.trim(email))
    return F.when(key != "", key)


def email_domain(email: Column) -> Column:
    """Text after the last '@' of the trimmed address, lower-cased; null without '@'."""
    trimmed = F.trim(email)
    return F.when(trimmed.contains("@"), simple_lower(F.substring_index(trimmed, "@", -1)))
