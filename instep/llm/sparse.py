"""Sparse (CSR) term-weight rows and inverse document frequencies for TF-IDF."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.llm.arrays import (
    to_binary_array,
    to_struct_array,
    from_binary_array,
    lengths_to_offsets,
    ranges,
    find_run_starts,
    sum_rows,
)
from instep.llm.texts import clean_text, iter_chunks

PACKED_ROWS_SCHEMA = "terms binary, weights binary"


class SparseRows(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counted(cls, keys: np.ndarray, num_rows: int, num_terms: int) -> SparseRows:
        """Build term counts from one key per occurrence, encoded as ``row * num_terms + term``."""
        keys = np.sort(
            keys.astype(np.uint32, copy=False)
            if num_rows * num_terms < 1 << 32
            else keys
        )
        run_starts = find_run_starts(keys)
        distinct = keys[run_starts].astype(np.int64)
        row_keys = np.arange(num_rows + 1) * num_terms
        offsets = np.searchsorted(distinct, row_keys)
        terms = distinct - np.repeat(row_keys[:-1], np.diff(offsets))
        return cls(terms, np.diff(run_starts, append=len(keys)), offsets)

    @classmethod
    def unpacked(cls, table: pa.Table | pa.RecordBatch) -> SparseRows:
        terms, offsets = from_binary_array(table["terms"], np.int32)
        return cls(
            terms.astype(np.int64),
            from_binary_array(table["weights"], np.int32)[0],
            offsets,
        )

    def packed(self) -> pa.StructArray:
        """Serialize term counts to the columns of ``PACKED_ROWS_SCHEMA``."""
        return to_struct_array(
            terms=to_binary_array(self.terms.astype(np.int32), self.offsets),
            weights=to_binary_array(self.weights.astype(np.int32), self.offsets),
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = self.lengths()[rows]
        indices = ranges(self.offsets[rows], lengths)
        return SparseRows(
            self.terms[indices], self.weights[indices], lengths_to_offsets(lengths)
        )

    def tf_idf(self, idf: np.ndarray) -> SparseRows:
        """Convert counts to L2-normalized TF-IDF rows with sublinear TF, in ``idf``'s dtype."""
        weights = (1 + np.log(self.weights, dtype=idf.dtype)) * idf[self.terms]
        norms = np.sqrt(sum_rows(weights * weights, self.offsets, idf.dtype))
        return self._replace(weights=weights / np.repeat(norms, self.lengths()))


def inverse_document_frequencies(
    docs: DataFrame,
    make_vectorizer: Callable[[], Callable[[pa.Array], SparseRows]],
    num_terms: int,
) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents. Tasks emit one partial sum per term."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_terms = make_vectorizer()
        doc_freqs = np.zeros(num_terms + 1, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(doc_freqs, count_terms(chunk["text"]).terms, 1)
            doc_freqs[num_terms] += len(chunk)
        seen_terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": seen_terms, "holders": doc_freqs[seen_terms]})

    partial_sums = docs.select(clean_text()).mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    totals = (
        partial_sums.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(num_terms + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return 1 + np.log((1 + doc_freqs[num_terms]) / (1 + doc_freqs[:num_terms]))
