"""Text span redaction implemented as a Spark SQL expression."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    concat,
    decode,
    encode,
    length,
    lit,
    size,
    sort_array,
    substring,
    when,
    zip_with,
)

from kithstars.llm.documents import let

# Slice text in a fixed-width encoding, which allows random access by code point.
FIXED_WIDTH_ENCODING = "UTF-32"
BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def redact_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each maximal range of ``text`` covered by ``spans`` with ``replacement``.

    Spans use code-point offsets and may be overlapping or unordered. Starts and ends are sorted
    independently, so uncovered text occurs wherever a start is greater than the preceding end.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(sort_array(spans["start"]), length(text))

    def extract_gaps(encoded_text: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = substring(encoded_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BYTE_ORDER_MARK), gap_bytes), FIXED_WIDTH_ENCODING)

        return zip_with(gap_starts, gap_ends, extract_gap)

    def join_gaps(gaps: Column) -> Column:
        filtered_gaps = F.filter(
            gaps, lambda gap, index: (gap != "") | index.isin(0, size(gaps) - 1)
        )
        return array_join(filtered_gaps, replacement)

    gaps = let(encode(text, FIXED_WIDTH_ENCODING), extract_gaps)
    return when(array_size(spans) > 0, let(gaps, join_gaps)).otherwise(text)
