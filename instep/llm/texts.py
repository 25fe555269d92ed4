"""Packed text arrays, and helpers for processing them in Spark tasks."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    from_binary_array,
    lengths_to_offsets,
    iter_batch_slices,
    ranges,
    mix64,
)

Model = TypeVar("Model")
Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

# Text bytes per chunk. Intermediate arrays are tens of times larger and should fit in CPU cache.
CHUNK_BYTES = 1 << 18
_ROW_BYTES = 64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class PackedTexts(NamedTuple):
    """Texts concatenated into one array of UTF-8 bytes or code points, with per-text offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def utf8(cls, column: pa.Array) -> PackedTexts:
        return cls(*from_binary_array(column))

    @classmethod
    def code_points(cls, column: pa.Array) -> PackedTexts:
        utf32 = from_binary_array(column)[0].tobytes().decode().encode("utf-32-le")
        return cls(
            np.frombuffer(utf32, "<u4"),
            lengths_to_offsets(pc.utf8_length(column).to_numpy()),
        )

    def blanks(self) -> np.ndarray:
        return (self.data == SPACE) | (
            self.data - self.data.dtype.type(0x09) <= 0x0D - 0x09
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offset of each word, splitting on ASCII whitespace."""
        in_word = ~self.blanks()
        mid_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=mid_word[1:-1])
        mid_word[self.offsets] = False
        return (
            np.flatnonzero(in_word > mid_word[:-1]),
            np.flatnonzero(in_word > mid_word[1:]) + 1,
        )

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each word, and per-text offsets into those hashes."""
        starts, ends = self.words()
        itemsize = self.data.itemsize
        hashes = hash_spans(self.data, starts * itemsize, (ends - starts) * itemsize)
        return hashes, np.searchsorted(starts, self.offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    words64 = sliding_uint64(data)
    hashes = mix64(words64[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, tail_counts)
    offsets = 8 * ranges(1, tail_counts)
    tail = words64[starts[span_idx] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[span_idx] - offsets, mode="clip"
    )
    tail = mix64(mix64(tail) + offsets.view(np.uint64))
    hashes[long_spans] += np.add.reduceat(tail, lengths_to_offsets(tail_counts)[:-1])
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64)


class TextNormalizer:
    """Normalizes texts to lowercase letters and digits, with single spaces between words."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.view("<U1")
        is_word_char = np.strings.isalnum(characters)
        is_word_char[
            [
                cp
                for cp in range(0x300, 0x3100)
                if unicodedata.category(chr(cp))[0] == "M"
            ]
        ] = True
        self._table = np.where(is_word_char, code_points, np.uint32(SPACE))
        uppercase = np.flatnonzero(is_word_char & np.strings.isupper(characters))
        self._table[uppercase] = [ord(chr(cp).lower()[0]) for cp in uppercase]

    def __call__(self, column: pa.Array) -> tuple[PackedTexts, np.ndarray]:
        """Return the normalized texts, and each character's index in the concatenated input."""
        data, offsets = PackedTexts.code_points(column)
        data = self._table.take(data)
        is_word_char = data != SPACE
        follows_word_char = np.concatenate([[False], is_word_char])
        follows_word_char[offsets] = False
        source_idx = np.flatnonzero(is_word_char | follows_word_char[:-1])
        return (
            PackedTexts(data[source_idx], np.searchsorted(source_idx, offsets)),
            source_idx,
        )


def clean_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def iter_chunks(
    batches: Iterable[Rows], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        for row_slice in iter_batch_slices(sizes, chunk_bytes):
            yield batch[row_slice]


def annotate(
    docs: DataFrame,
    make_annotator: Callable[[], Callable[[pa.Array], pa.StructArray]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` without a shuffle, replacing any with the same names.

    ``make_annotator`` is called once per task and returns the function applied to each text chunk.
    Only the texts are sent to Python.
    """

    def annotate_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = make_annotator()
        batches = (pa.record_batch({"text": column}) for column in columns)
        return (annotator(chunk["text"]) for chunk in iter_chunks(batches, chunk_bytes))

    return_type = StructType.fromDDL(schema)
    result_col = F.arrow_udf(annotate_batches, return_type)(clean_text())
    # The inline generator ensures the UDF runs once, however many filters use its fields.
    return docs.drop(*return_type.names).select("*", F.inline(F.array(result_col)))


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Compress and broadcast a bounded-size model, returning a getter for tasks to call."""
    broadcast = spark.sparkContext.broadcast(
        zstandard.compress(cloudpickle.dumps(model))
    )
    cache = []

    def get_model() -> Model:
        if not cache:
            cache.append(cloudpickle.loads(zstandard.decompress(broadcast.value)))
        return cache[0]

    return get_model
