"""Quality rules for repetition within a document and boilerplate lines across a host's documents.

All rules are Spark SQL expressions. Evaluating them shuffles only line hashes and counts; texts are
shuffled once, and only if the cleaned text is selected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from kithstars.llm.documents import (
    KEY_COLUMNS,
    document_key,
    let,
    text_or_empty,
    with_findings,
)
from kithstars.llm.tables import CompressedScratchTable
from kithstars.operators.joins import lookup
from kithstars.sources.scratch import tidy

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WHITESPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Base rules: a document needs at least MIN_WORDS words, and at most MAX_REPEAT_PERCENT of them may
# fall within a repeated n-gram of WINDOW_WORDS words.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8


@tidy
def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 5,
    max_share: float = 0.002,
    min_kept_share: float = 0.3,
) -> DataFrame:
    """Remove per-host boilerplate lines and flag documents with too little text remaining.

    A line is boilerplate on a host if it appears in more than ``max_documents`` of that host's
    distinct documents, and in more than ``max_share`` of them. Lines are compared after lowercasing
    and collapsing whitespace runs to one space and digit runs to 0. Exact duplicates count as one
    document, so they are left for deduplication, which keeps one copy.

    Null hosts form their own group. Blank lines are never removed. A null or empty text fails the
    base rules. Texts are never truncated, and empty input produces empty output.

    Args:
        docs: rows with ``doc_id``, ``text`` and the ``host`` column.
        host: the name of the column that identifies a document's origin.
        max_documents: lines in at most this many of a host's documents are always kept.
        max_share: lines in at most this fraction of a host's documents are always kept.
        min_kept_share: documents retaining a smaller fraction of word characters are ``depleted``.

    Returns:
        ``docs`` with the columns from ``with_text_statistics``, ``n_removed_lines``, ``depleted``,
        ``kept`` (neither ``base_failed`` nor ``depleted``) and ``clean_text``.
    """
    boilerplate = _find_boilerplate_lines(docs, host, max_documents, max_share)

    def build_output_columns(doc_findings: Column) -> dict[str, Column]:
        remaining_chars = col("word_chars") - coalesce(doc_findings["chars"], lit(0))
        is_depleted = remaining_chars < col("word_chars") * min_kept_share
        return {
            "n_removed_lines": coalesce(array_size(doc_findings["lines"]), lit(0)).cast(
                "long"
            ),
            "depleted": is_depleted,
            "kept": ~col("base_failed") & ~is_depleted,
            "clean_text": _remove_lines(text_or_empty(), doc_findings["lines"]),
        }

    return with_findings(
        with_text_statistics(docs), boilerplate, build_output_columns, host
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics for each full ``text`` (all 0 if it is null) and the base rule result.

    Words are runs of characters other than ASCII whitespace. The added columns are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words covered by a repeated n-gram) and ``base_failed``.
    """
    text = text_or_empty()
    words = array_remove(
        split(_replace_characters(text, WHITESPACE_CHARACTERS[1:], " "), " "), ""
    )
    lines = F.filter(split(text, "\n"), _has_word)
    stats = {
        "n_words": size(words),
        "word_chars": _count_word_chars(text),
        "n_symbols": octet_length(text)
        - octet_length(_replace_characters(text, SYMBOLS, "")),
        "n_dup_lines": let(lines, _count_repeats),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    with_stats = docs.withColumns(
        {name: value.cast("long") for name, value in stats.items()}
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return with_stats.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _find_boilerplate_lines(
    docs: DataFrame, host: str, max_documents: int, max_share: float
) -> DataFrame:
    """Return the boilerplate line indices (``lines``) and total ``chars`` per affected document."""
    exploded = docs.select(
        *document_key(host),
        xxhash64(host).alias("host"),
        xxhash64("text").alias("content"),
        split("text", "\n").alias("lines"),
    ).select(
        *KEY_COLUMNS, "host", "content", posexplode("lines").alias("number", "line")
    )
    hashed = exploded.filter(_has_word(col("line"))).withColumns(
        {
            "chars": _count_word_chars(col("line")),
            "line": xxhash64(_normalise_line(col("line"))),
        }
    )
    lines = CompressedScratchTable(hashed).rows

    n_documents = count_distinct("content")
    host_counts = CompressedScratchTable(
        lines.groupBy("host").agg(n_documents.alias("n_host"))
    ).rows
    line_counts = lines.groupBy("host", "line").agg(n_documents.alias("n"))
    frequent_lines = lookup(
        line_counts.filter(col("n") > max_documents), host_counts, "host"
    )
    frequent_lines = frequent_lines.filter(col("n") > col("n_host") * max_share).select(
        "host", "line"
    )
    boilerplate = lookup(
        lines,
        CompressedScratchTable(frequent_lines).rows,
        ["host", "line"],
        "left_semi",
    )
    per_document = boilerplate.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("number", "chars")).alias("r")
    )
    chars = aggregate("r.chars", lit(0).cast("long"), lambda acc, n: acc + n)
    findings = per_document.select(
        *KEY_COLUMNS, col("r.number").alias("lines"), chars.alias("chars")
    )
    return CompressedScratchTable(findings).rows


def _normalise_line(line: Column) -> Column:
    collapsed = trim(
        regexp_replace(lower(line), f"{WHITESPACE_PATTERN}{{2,}}|[\\x09-\\x0D]", " ")
    )
    return regexp_replace(collapsed, "[0-9]+", "0")


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITESPACE_PATTERN[1:]}")


def _count_word_chars(text: Column) -> Column:
    return length(_replace_characters(text, WHITESPACE_CHARACTERS, ""))


def _replace_characters(text: Column, characters: str, replacement: str) -> Column:
    """Replace characters directly in the stored bytes, which a regex would decode and re-encode."""
    for character in characters:
        text = replace(text, lit(character), lit(replacement))
    return text


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_indices.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _count_repeats(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Hashes rule out most texts before any exact comparison."""
    starts = sequence(lit(1), size(words) - (WINDOW_WORDS - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def build_window(start: Column) -> Column:
        ngram = array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return struct(ngram.alias("words"), start.alias("start"))

    duplicate_starts = let(
        sort_array(transform(starts, build_window)), _find_duplicate_window_starts
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(let(hashes, _count_repeats) == 0, 0)
        .otherwise(let(sort_array(duplicate_starts), _count_covered_words))
    )


def _find_duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return F.filter(windows, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, index: least(lit(WINDOW_WORDS), start - get(starts, index - 1)),
    )
    return aggregate(increments, lit(0), lambda acc, n: acc + n)
