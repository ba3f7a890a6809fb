"""Text and date normalisation as native Spark expressions."""

from pyspark.sql import Column, functions as F

# Strict ISO calendar date: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# White space characters, the no-break spaces included (Spark's ``trim`` removes
# only the ASCII space): as a set for ``btrim`` and as a Java regex class.
WHITE_SPACE_CHARS = " \t\n\r\f\u000b\u00a0\u2007\u202f\u3000"
WHITE_SPACE_RUN = r"[\s\u00A0\u2007\u202F\u3000]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """The value, or null when it is an empty string."""
    c = _col(c)
    return F.when(c != "", c)


def strip(c) -> Column:
    """Outer white space removed, no-break spaces included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def trimmed(c) -> Column:
    """Outer white space removed; empty strings become null."""
    return blank_to_null(strip(c))


def lower_code(c) -> Column:
    """Trimmed, lower-cased code; empty becomes null."""
    return blank_to_null(F.lower(strip(c)))


def upper_code(c) -> Column:
    """Trimmed, upper-cased code; empty becomes null."""
    return blank_to_null(F.upper(strip(c)))


def squeeze_spaces(c) -> Column:
    """Every run of white space (no-break spaces included) made one space, ends trimmed."""
    return strip(F.regexp_replace(_col(c), WHITE_SPACE_RUN, " "))


def parse_iso_date(c) -> Column:
    """A date when the trimmed text is a valid calendar date written yyyy-MM-dd, else null."""
    c = _col(c)
    s = strip(c)
    # Most texts need no trimming, and a cast is faster than a date format.
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date")).when(s.rlike(ISO_DATE_PATTERN), s.try_cast("date"))


def has_word(c, words) -> Column:
    """True when the text holds one of ``words`` as a whole word, ignoring case.

    Words are bounded by non-letters, so 'payment' does not contain 'men'.
    """
    alternatives = "|".join(words)
    return F.lower(_col(c)).rlike(rf"(^|[^\p{{L}}])({alternatives})([^\p{{L}}]|$)")
