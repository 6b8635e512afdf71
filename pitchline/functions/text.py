"""Text and time helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything that is not a letter, digit, underscore or white space. ``(?U)`` makes ``\s`` Unicode-aware;
# ``\p{L}`` keeps accented letters.
_NOT_WORD_OR_SPACE = r"(?U)[^\p{L}\p{N}_\s]"
_SPACE_RUN = r"(?U)\s+"


def normalize_name(name: Column) -> Column:
    """Lower-case, delete punctuation, collapse white-space runs to one space, trim.

    ``"  St. Louis   Cardinals "`` becomes ``"st louis cardinals"``; ``"Montréal"`` stays ``"montréal"``.
    Applying it twice changes nothing.
    """
    kept = F.regexp_replace(F.lower(name), _NOT_WORD_OR_SPACE, "")
    return F.trim(F.regexp_replace(kept, _SPACE_RUN, " "))


def utc_instant(text: Column) -> Column:
    """ISO-8601 text (``...Z``, optional fraction) to a timestamp; null when absent or unreadable."""
    return F.try_to_timestamp(text)


def wall_clock_hour(text: Column) -> Column:
    """A local ``YYYY-MM-DDTHH:MM`` hour read as a zone-less clock time in the UTC session."""
    return F.try_to_timestamp(text)
