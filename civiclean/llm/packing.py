"""Pack tokenised documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. Piece lengths are aggregated into a histogram, a
cutting-stock plan determines which lengths share a sequence and how often, and the pieces of each length fill the
plan's slots in rank order. The driver holds only the histogram and the plan, whose sizes depend only on the capacity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civiclean.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    make_text_udf,
)
from civiclean.llm.columns import text_or_empty, unwrap_row, wrap_row
from civiclean.llm.cutting_stock import build_cutting_plan, bucket_lengths
from civiclean.llm.tokens import ID_TYPE, encode_by_word, encode_whole, end_of_word_mask
from civiclean.operators.frames import create_literal_df
from civiclean.operators.ordered import count_before, running
from civiclean.workspace import materialize

SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = "array<struct<start long, length long, doc_tokens long, ids binary>>"
_SLOTS_SCHEMA = "length_class int, first_rank long, last_rank long, per_sequence long, first_sequence long"


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, eos_id: int, capacity: int
) -> pa.ListArray:
    ids = np.insert(ids, offsets[1:], eos_id)
    offsets = offsets + np.arange(len(offsets))
    piece_offsets = sizes_to_offsets(-(-np.diff(offsets) // capacity))
    doc_idx = offsets_to_segment_ids(piece_offsets)
    start = (np.arange(len(doc_idx)) - piece_offsets[doc_idx]) * capacity
    split_points = np.append(offsets[doc_idx] + start, len(ids))
    buffers = [None, pa.py_buffer(split_points * ID_TYPE.itemsize), pa.py_buffer(ids)]
    encoded = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
        pa.binary()
    )
    columns = {
        "start": start,
        "length": np.diff(split_points),
        "doc_tokens": np.diff(offsets)[doc_idx],
        "ids": encoded,
    }
    return to_list_array(
        pa.StructArray.from_arrays(list(columns.values()), list(columns)), piece_offsets
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    by_word: bool = False,
) -> DataFrame:
    """Encode each full ``text``, append ``eos_id``, and split every ``capacity`` tokens. Does not shuffle.

    Each piece has ``doc_id``, its ``start`` offset within the document's ``doc_tokens``, its ``length``, and its
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only the EOS token. Every row is
    encoded, including duplicates and rows with null ids; other columns are ignored. ``tokenizer_file`` is read once,
    on the driver. Set ``by_word`` for speed if the tokenizer splits on whitespace and punctuation and uses
    end-of-word markers.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    # Python workers reuse broadcast values across tasks, so the cache of encoded words is reused too.
    broadcast_args = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, end_of_word_mask(tokenizer), {}) if by_word else [tokenizer]
    )
    encode = encode_by_word if by_word else encode_whole

    def tokenize_batch(texts: pa.Array) -> pa.ListArray:
        return _split_into_pieces(
            *encode(*broadcast_args.value, texts), eos_id, capacity
        )

    pieces = make_text_udf(tokenize_batch, _PIECES_SCHEMA, size=1 << 21)(
        text_or_empty("text")
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def _iter_slot_ranges(plan: list[tuple[np.ndarray, int]]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks assigned to each pattern's sequences, per length class."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern, num_sequences in plan:
        for length_class in np.flatnonzero(pattern).tolist():
            first_rank = next_rank.get(length_class, 0)
            per_sequence = int(pattern[length_class])
            next_rank[length_class] = first_rank + num_sequences * per_sequence
            yield length_class, first_rank, next_rank[
                length_class
            ] - 1, per_sequence, first_sequence
        first_sequence += num_sequences


def _assign_to_sequences(pieces: DataFrame, capacity: int, classes: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``piece``, given its ``length`` and its sort key, ``turn``."""
    spark = pieces.sparkSession
    histogram = sorted(pieces.groupBy("length").count().collect())
    if histogram and not 0 < histogram[0].length <= histogram[-1].length <= capacity:
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    lengths, counts = bucket_lengths(
        *np.array(histogram, np.int64).reshape(-1, 2).T, classes
    )
    slots = create_literal_df(
        spark,
        list(_iter_slot_ranges(build_cutting_plan(lengths, counts, capacity))),
        _SLOTS_SCHEMA,
    )
    length_to_class = [
        (row.length, int(np.searchsorted(lengths, row.length))) for row in histogram
    ]

    with_class = pieces.join(
        F.broadcast(
            create_literal_df(spark, length_to_class, "length long, length_class int")
        ),
        "length",
    )
    ranked = running(
        with_class, ["length_class"], ["turn", "length"], rank=count_before()
    )
    assigned = ranked.join(F.broadcast(slots), "length_class").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    # Round-robin assignment sends consecutive ranks to different sequences, keeping copies of a document apart.
    sequence_id = F.expr(
        "first_sequence + (rank - first_rank) % ((last_rank - first_rank + 1) DIV per_sequence)"
    )
    # Window partitions are bounded: a sequence has at most ``capacity`` pieces.
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("length_class"), "rank")
    )
    offset = (cumulative_length - F.col("length")).alias("offset")
    return assigned.withColumn("sequence_id", sequence_id).select(
        "piece", "sequence_id", offset
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, classes: int = 256
) -> DataFrame:
    """Add contiguous, 0-based ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Lengths are rounded up into ``classes`` buckets for the linear program; more buckets reduce padding but take longer
    to solve. Pieces within a class are ranked by a hash of their id and start, so packing is deterministic. Duplicate
    pieces are each packed. Other columns, such as the token ids, are passed through and shuffled once. Existing
    columns with the two output names are overwritten.
    """
    # Materialize the generated ids with the pieces so they stay stable if a downstream task is retried.
    with_ids = wrap_row(
        pieces,
        piece=F.monotonically_increasing_id(),
        length="length",
        turn=F.xxhash64("doc_id", "start"),
    )
    materialized = materialize(with_ids)
    packed = materialized.join(
        _assign_to_sequences(materialized.drop("row"), capacity, classes), "piece"
    )
    return unwrap_row(packed, sequence_id="sequence_id", offset="offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``tokens`` count, padded ``ids``, and piece ``offsets`` and ``doc_ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two and so fits a smaller batch shape.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    padded = F.rpad(
        ids, padded_length.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    piece_columns = [
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    ]
    return sequences.select(
        "sequence_id", "tokens", padded.alias("ids"), *piece_columns
    )
