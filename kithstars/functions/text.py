"""Column expressions for parsing and formatting delimited text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    regexp_substr,
    split,
)

# Characters trimmed from keys: ASCII control characters and space (0x00-0x20).
KEY_PADDING = "".join(map(chr, range(0x21)))

# The suffix of a complete address, e.g. ", CA 94301".
STATE_AND_ZIP_PATTERN = r", ([A-Z]{2}) ([0-9]{5})\z"

# A category list, e.g. "List(Cafes, Food)".
CATEGORY_LIST_PATTERN = r"(?s)\AList\((.*)\)\z"
CATEGORY_SEPARATOR = ", "


def split_fields(text: Column, separator: str) -> Column:
    """Split left to right on a literal separator, keeping empty fields. Quoting is unsupported."""
    return split(text, re.escape(separator))


def trim_key(text: Column) -> Column:
    """Strip spaces and control characters from both ends. Non-breaking spaces are preserved."""
    return btrim(text, lit(KEY_PADDING))


def format_record(separator: str, *fields: Column | str) -> Column:
    """Join fields without quoting. Nulls become empty fields to preserve field positions."""
    columns = [col(field) if isinstance(field, str) else field for field in fields]
    return concat_ws(separator, *[coalesce(c.cast("string"), lit("")) for c in columns])


def extract_state_and_zip(address: Column) -> tuple[Column, Column]:
    """Extract the trailing state and ZIP code of an address. Both are null if there is no match."""
    suffix = regexp_substr(address, lit(STATE_AND_ZIP_PATTERN))
    return regexp_extract(suffix, STATE_AND_ZIP_PATTERN, 1), regexp_extract(
        suffix, STATE_AND_ZIP_PATTERN, 2
    )


def category_names(categories: Column) -> Column:
    """Parse a category list into distinct non-empty names. Malformed text gives an empty array."""
    names = split_fields(
        regexp_extract(categories, CATEGORY_LIST_PATTERN, 1), CATEGORY_SEPARATOR
    )
    return array_distinct(array_remove(names, ""))
