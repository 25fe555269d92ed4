"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

The first scan counts quotes per block to determine whether each block starts inside a quoted
field. In the second scan, each task assembles the records of its blocks. Only records that span a
block boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from instep.runtime import create_local_df, clone_session, ship_module_to_executors
from instep.sources import files

_BLOCK_COUNTS_SCHEMA = (
    "part long, block long, odd_lines long, starts_if_closed long, starts_if_open long"
)
_FRAGMENTS_SCHEMA = (
    "part long, block long, record_no long, is_piece boolean, text binary"
)

ship_module_to_executors(__name__)


class _BlockStart(NamedTuple):
    """Parser state at the start of a block, and the indexes of records spanning its boundaries."""

    in_quotes: int = 0
    records_before: int = 0
    shared: tuple[int, ...] = ()


def read_in_blocks(
    spark: SparkSession, parts_by_file: Sequence[Mapping[int, str]]
) -> DataFrame:
    """Read files as rows of ``record_no``, ``record_text`` and a ``part`` id of the source file.

    Each file is an ordered mapping of its parts, from the ``xxhash64`` of a part's URI to that URI.
    Records of any length are returned whole. The exception is an unterminated quote, which makes
    the rest of the file one record: it is returned as one fragment per block to limit task memory.
    """
    # Pin the config so both scans use the same splits, even if the split size changes in between.
    spark = clone_session(spark)
    uris = {part: uri for parts in parts_by_file for part, uri in parts.items()}
    header_parts = {next(iter(parts)) for parts in parts_by_file}

    def compute_block_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (part, block), lines in _group_by_block(batches):
            totals = np.zeros(3, np.int64)
            for _, quote_parity, starts_in_quotes in _with_quote_state(
                lines, 0, part in header_parts and block == 0
            ):
                totals += (
                    quote_parity.sum(),
                    len(quote_parity) - starts_in_quotes.sum(),
                    starts_in_quotes.sum(),
                )
            names = [field.split()[0] for field in _BLOCK_COUNTS_SCHEMA.split(",")]
            yield pa.record_batch(
                [[value] for value in (part, block, *totals)], names=names
            )

    # Safe to collect: one row per split, and Spark's query plan already holds every split.
    block_counts = (
        _lines(spark, uris)
        .mapInArrow(compute_block_counts, _BLOCK_COUNTS_SCHEMA)
        .collect()
    )
    counts_by_part = {
        part: list(rows)
        for part, rows in groupby(sorted(block_counts), lambda row: row.part)
    }
    block_starts = {}
    for parts in parts_by_file:
        block_starts |= _compute_block_starts(
            [row for part in parts for row in counts_by_part.get(part, ())]
        )

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (part, block), lines in _group_by_block(batches):
            block_start = block_starts[part, block]
            annotated_lines = _with_quote_state(
                lines, block_start.in_quotes, part in header_parts and block == 0
            )
            offset = block_start.records_before - block_start.in_quotes
            for records in _join_lines(annotated_lines):
                record_nos = np.arange(offset, offset + len(records))
                offset = offset + len(records)
                block_cols = {
                    "part": np.full(len(records), part),
                    "block": np.full(len(records), block),
                }
                record_cols = {
                    "record_no": record_nos,
                    "is_piece": np.isin(record_nos, block_start.shared),
                }
                yield pa.record_batch({**block_cols, **record_cols, "text": records})

    record_text = F.col("text").cast("string").alias("record_text")
    records_df = (
        _lines(spark, uris)
        .mapInArrow(assemble_records, _FRAGMENTS_SCHEMA)
        .filter(~F.col("is_piece"))
    )
    records_df = records_df.select("part", "record_no", record_text)
    fragment_uris = {
        part: uris[part]
        for (part, _), block_start in block_starts.items()
        if block_start.shared
    }
    if not fragment_uris:
        return records_df

    part_positions = [
        {"part": part, "file": next(iter(parts)), "place": position}
        for parts in parts_by_file
        for position, part in enumerate(parts)
    ]
    fragments_df = (
        _lines(spark, fragment_uris)
        .mapInArrow(assemble_records, _FRAGMENTS_SCHEMA)
        .filter("is_piece")
    )
    fragments_df = fragments_df.join(
        create_local_df(spark, part_positions, "part long, file long, place long"),
        "part",
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("place", "block", record_text))
    )["record_text"]
    return records_df.union(
        fragments_df.groupBy("file", "record_no").agg(
            F.array_join(sorted_fragments, "\n")
        )
    )


def _lines(spark: SparkSession, uris: Mapping[int, str]) -> DataFrame:
    paths = [files.literal_path(unquote(uri)) for uri in uris.values()]
    return spark.read.text(paths, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary"),
    )


def _compute_block_starts(
    block_counts: Sequence[Row],
) -> dict[tuple[int, int], _BlockStart]:
    """Compute each block's initial parser state from one file's ordered block counts."""
    boundaries = [(0, 0)]
    for row in block_counts:
        in_quotes, record_count = boundaries[-1]
        record_starts = row.starts_if_open if in_quotes else row.starts_if_closed
        boundaries.append(
            ((in_quotes + row.odd_lines) % 2, record_count + record_starts)
        )
    eof_state = boundaries[-1]
    return {
        (row.part, row.block): _BlockStart(
            *start_state,
            tuple(
                n - 1
                for quote_open, n in {start_state, end_state} - {eof_state}
                if quote_open
            ),
        )
        for row, start_state, end_state in zip(block_counts, boundaries, boundaries[1:])
    }


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[pa.RecordBatch]]]:
    """Group batches by part and block. Relies on tasks reading blocks one by one, in line order."""

    def split_at_block_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            split_points = (
                np.flatnonzero(np.diff(batch["part"]) | np.diff(batch["block"])) + 1
            )
            offsets = [0, *split_points, len(batch)]
            yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))

    return groupby(
        split_at_block_boundaries(),
        key=lambda chunk: (chunk["part"][0].as_py(), chunk["block"][0].as_py()),
    )


def _with_quote_state(
    batches: Iterator[pa.RecordBatch], in_quotes: int, has_header: bool
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield a block's lines with flags for an odd quote count and for starting inside quotes."""
    for batch in batches:
        quote_parity = pc.count_substring(batch["value"], '"').to_numpy() % 2
        quote_parity[0] *= not has_header
        ends_in_quotes = (in_quotes + np.cumsum(quote_parity)) % 2
        yield batch["value"], quote_parity, ends_in_quotes ^ quote_parity
        in_quotes, has_header = ends_in_quotes[-1], False


def _join_lines(
    annotated_lines: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> Iterator[pa.Array]:
    def join_by_offsets(lines: pa.Array, offsets: Sequence[int]) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), b"\n"
        )

    buffer = pa.array([], pa.binary())
    for lines, _, starts_in_quotes in annotated_lines:
        offsets = np.union1d([0], np.flatnonzero(starts_in_quotes == 0) + len(buffer))
        buffer = pa.concat_arrays([buffer, lines.cast(pa.binary())])
        yield join_by_offsets(buffer, offsets)
        buffer = buffer[offsets[-1] :]
    yield join_by_offsets(buffer, [0, len(buffer)])
