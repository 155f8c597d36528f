"""Pack documents into training sequences that each contain a target mixture of sources.

Each source is a queue scheduled by deficit round-robin (Shreedhar and Varghese, SIGCOMM 1995). In
every cycle, a queue's deficit grows by its *quantum*, its share of one sequence. The queue emits as
many whole tokens as the deficit allows and carries the remainder forward, so after ``c`` cycles it
has emitted ``floor(c * quantum)`` tokens. Any task can compute this for any cycle, so deficits
carry across sequences and partitions exactly as if the schedule had run on a single machine.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from kithstars.llm.documents import let
from kithstars.llm.running_totals import with_exclusive_running_total
from kithstars.llm.tables import CompressedScratchTable
from kithstars.llm.tokenizing import with_token_ids
from kithstars.llm.word_cache import ID_TYPE
from kithstars.operators.joins import explode_range, lookup
from kithstars.sources.scratch import tidy

ID_BYTES = ID_TYPE.itemsize

# User-supplied weights are scaled to integers up to this value to keep the schedule exact.
MAX_WEIGHT = 720_720


@tidy
def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4_096,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Tokenize documents, split them into pieces, and assign each piece to a sequence.

    Every token belongs to exactly one piece, and every sequence but the last is full. Each queue is
    ordered by ``doc_id``, so the result does not depend on the partitioning. A null text is encoded
    as just ``end_id``. Null sources share one queue, null ids sort first, and duplicate rows are
    each packed. A long document spans as many sequences as needed. Empty input produces no pieces.
    Other columns are ignored.

    Args:
        docs: rows with ``doc_id``, ``text`` and ``source``.
        tokenizer_path: path to a tokenizer file for the ``tokenizers`` library.
        end_id: the token id appended to each document.
        sequence_length: the number of tokens in a full sequence.
        weights: positive target proportions by source; unlisted sources have weight 1. When a queue
            is exhausted, its share is redistributed to the others. By default sources are weighted
            by token count, the only mixture that can be maintained through the final sequence.

    Returns:
        One row per piece: ``doc_id``, ``source``, ``doc_tokens``, its ``start`` and ``length`` in
        the document, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as bytes.
    """
    if sequence_length < 1 or any(weight <= 0 for weight in (weights or {}).values()):
        raise ValueError("the sequence length and all weights must be positive")
    encoded = with_token_ids(
        docs.select("doc_id", "source", "text"), tokenizer_path, end_id
    )
    with_counts = encoded.drop("text").withColumns(
        {"doc_tokens": expr(f"length(ids) div {ID_BYTES}"), "checksum": crc32("ids")}
    )
    # Materialize the row ids so that a task retry cannot change them.
    tokens = CompressedScratchTable(
        with_counts.withColumn("row", monotonically_increasing_id())
    ).rows

    schedule = _schedule_round_robin(
        _assign_queues(tokens.drop("ids"), sequence_length, weights)
    )
    chunks = with_exclusive_running_total(
        schedule, "length", ["cycle", "queued_at"], "position"
    )
    pieces = _split_at_sequence_boundaries(chunks, sequence_length)
    pieces_by_doc = pieces.groupBy("row").agg(collect_list("piece").alias("pieces"))

    def attach_token_ids(ids: Column) -> Column:
        def with_piece_ids(piece: Column) -> Column:
            start_byte = ID_BYTES * piece["start"] + 1
            n_bytes = ID_BYTES * piece["length"]
            return piece.withField("ids", substring(ids, start_byte, n_bytes))

        return transform("pieces", with_piece_ids)

    exploded_pieces = inline(let(col("ids"), attach_token_ids))
    joined = tokens.join(CompressedScratchTable(pieces_by_doc).rows, "row")
    return joined.select("doc_id", "source", "doc_tokens", exploded_pieces)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4_096
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into ``(sequence_id, n_tokens, ids)`` rows.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.withColumn(
        "ids", rpad("ids", (ID_BYTES * padded_length).cast("int"), padding)
    )


def _assign_queues(
    doc_sizes: DataFrame, sequence_length: int, weights: Mapping[str, float] | None
) -> DataFrame:
    """Compute each document's token offset in its queue (``ahead``) and that queue's quantum.

    The quantum is the exact fraction ``credit / price``.
    """
    sort_keys = ["source", "doc_id", "checksum", "row"]
    queued = with_exclusive_running_total(
        doc_sizes, "doc_tokens", sort_keys, "queued_at"
    )
    queued = queued.withColumn("queue", struct("source"))
    weight = F.sum("doc_tokens")
    if weights:
        scale = MAX_WEIGHT / max(1, *weights.values())
        weight_map = create_map(
            *[lit(x) for name, w in weights.items() for x in (name, float(w))]
        )
        scaled_weight = coalesce(weight_map[col("queue.source")], lit(1.0)) * scale
        weight = greatest(F.round(scaled_weight).cast("long"), lit(1))
    queues = queued.groupBy("queue").agg(
        F.min("queued_at").alias("head"), weight.alias("weight")
    )
    queues = CompressedScratchTable(queues, total=F.sum("weight"))
    return lookup(queued, queues.rows, "queue").selectExpr(
        "row",
        "doc_tokens",
        "queued_at",
        "queued_at - head AS ahead",
        f"CAST(weight AS DECIMAL(20)) * {sequence_length} AS credit",
        f"CAST({queues.metrics['total'] or 1} AS DECIMAL(20)) AS price",
    )


def _schedule_round_robin(queued: DataFrame) -> DataFrame:
    """Split each document into the non-empty chunks that its queue emits, one per cycle."""

    def cycle_sql(token_index: str) -> str:
        return f"(((ahead + {token_index} + 1) * price - 1) div credit)"

    def chunk_start_sql(cycle: str) -> str:
        return f"least(greatest(({cycle}) * credit div price - ahead, 0), doc_tokens)"

    # A queue with a quantum below 1 skips cycles, so each token gets its own turn.
    n_turns = expr(
        f"least({cycle_sql('doc_tokens - 1')} - {cycle_sql('0')} + 1, doc_tokens)"
    )
    return (
        queued.withColumn("turn", explode_range(n_turns))
        .withColumn(
            "cycle", expr(f"greatest({cycle_sql('0')} + turn, {cycle_sql('turn')})")
        )
        .withColumn("start", expr(chunk_start_sql("cycle")))
        .withColumn("length", expr(f"{chunk_start_sql('cycle + 1')} - start"))
        .select("cycle", "queued_at", "row", "start", "length")
    )


def _split_at_sequence_boundaries(chunks: DataFrame, sequence_length: int) -> DataFrame:
    first_id, last_id = (
        f"({pos}) div {sequence_length}"
        for pos in ("position", "position + length - 1")
    )
    exploded = chunks.withColumn(
        "sequence_id", explode(expr(f"sequence({first_id}, {last_id})"))
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest("position", sequence_start)
    piece_end = least(col("position") + col("length"), sequence_start + sequence_length)
    piece = struct(
        (col("start") + piece_start - col("position")).alias("start"),
        (piece_end - piece_start).alias("length"),
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
    )
    return exploded.select("row", piece.alias("piece"))
