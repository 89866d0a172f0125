"""Symbol list expressions: split, strip, upper-case, de-duplicate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode separators (\p{Z}: spaces, no-break and
# ideographic spaces, line and paragraph separators), ASCII control white space, the
# file/group/record/unit separators 0x1C-0x1F and NEL 0x85.
WHITE_SPACE_CLASS = r"[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"
_STRIP_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def symbol_items(text: Column) -> Column:
    """Comma-separated text to upper-case items, empty items dropped, repeats kept.

    Null text gives null; text of only white space or commas gives an empty array.
    """
    return F.filter(
        F.transform(F.split(text, ","), lambda item: F.upper(strip_white_space(item))),
        lambda item: item != F.lit(""),
    )


def distinct_symbols(text: Column) -> Column:
    """Items in order of first appearance, each once."""
    return F.array_distinct(symbol_items(text))


def names_default_universe(text: Column) -> Column:
    """A request with null or empty text (before trimming) asks for the default universe."""
    return text.isNull() | (text == F.lit(""))


def provider_share_class(c: Column) -> Column:
    """Provider form of a share class: every '.' becomes '-' (ABCD.B to ABCD-B)."""
    return F.replace(c, F.lit("."), F.lit("-"))
