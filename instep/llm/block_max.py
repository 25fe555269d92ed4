"""A block-max inverted index for exact top-k inner product search.

Rows are grouped into blocks, and each term's maximum weight in a block gives an upper bound on the
scores of its rows. A query visits blocks in descending order of upper bound and terminates early
once no remaining block can improve its top k.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from instep.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    iter_batch_slices,
    ranges,
    find_run_starts,
    sum_rows,
)
from instep.llm.sparse import SparseRows

BLOCK_ROWS = 64
_BOUNDS_PER_BATCH = 1 << 20
# Round scores so that floating-point summation order does not affect tie-breaking.
_DIGITS = 12


class BlockMaxIndex(NamedTuple):
    """Posting lists sorted by term, then row. A cell holds one term's postings in one block.

    Only non-empty cells are stored, so the index size does not scale with terms times blocks.
    ``cells``, ``starts`` and ``maxima`` are indexed by stored cell, and ``first_cells`` by term.
    """

    rows: np.ndarray
    weights: np.ndarray
    cells: np.ndarray
    starts: np.ndarray
    maxima: np.ndarray
    first_cells: np.ndarray
    blocks: int

    @classmethod
    def of(cls, vectors: SparseRows, num_terms: int) -> BlockMaxIndex:
        """Index non-negative vectors. Upper bounds are tighter when similar rows are adjacent."""
        rows = lengths_to_row_indices(vectors.lengths())
        num_blocks = len(vectors.offsets) // BLOCK_ROWS + 1
        cells = vectors.terms * num_blocks + rows // BLOCK_ROWS
        order = np.argsort(cells, kind="stable")
        run_starts = find_run_starts(cells[order])
        weights = vectors.weights[order]
        cells = cells[order][run_starts]
        maxima = np.maximum.reduceat(weights, run_starts)
        starts = np.append(run_starts, len(order))
        first_cells = lengths_to_offsets(
            np.bincount(cells // num_blocks, minlength=num_terms)
        )
        return cls(rows[order], weights, cells, starts, maxima, first_cells, num_blocks)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k rows and scores for each query, breaking ties by lowest row index.

        Rows that share no term with the query are never returned. Results with fewer than k rows
        are padded with row -1 and score 0.
        """
        lengths = queries.lengths()
        rows = np.full((len(lengths), k), -1)
        scores = np.zeros((len(lengths), k))
        cells_per_query = sum_rows(
            self._cell_counts(queries.terms), queries.offsets, np.int64
        )
        for batch in iter_batch_slices(
            cells_per_query + self.blocks, _BOUNDS_PER_BATCH
        ):
            self._improve(
                queries.take(np.arange(batch.start, batch.stop)),
                rows[batch],
                scores[batch],
            )
        return rows, scores

    def _cell_counts(self, terms: np.ndarray) -> np.ndarray:
        return self.first_cells[terms + 1] - self.first_cells[terms]

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute the score upper bound for each query and block."""
        lengths = queries.lengths()
        cell_counts = self._cell_counts(queries.terms)
        cell_idx = ranges(self.first_cells[queries.terms], cell_counts)
        bounds = np.bincount(
            np.repeat(
                (lengths_to_row_indices(lengths) - queries.terms) * self.blocks,
                cell_counts,
            )
            + self.cells[cell_idx],
            np.repeat(queries.weights, cell_counts) * self.maxima[cell_idx],
            minlength=len(lengths) * self.blocks,
        )
        return bounds.reshape(-1, self.blocks)

    def _improve(
        self, queries: SparseRows, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        bounds = self._bounds(queries)
        active = np.arange(len(bounds))
        for blocks in np.argsort(-bounds, axis=1).T:
            bound = bounds[active, blocks[active]]
            active = active[(bound > 0) & (bound + 10**-_DIGITS >= scores[active, -1])]
            if not len(active):
                break
            new_rows = blocks[active, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)
            new_scores = self._score_blocks(queries.take(active), blocks[active])
            all_rows = np.hstack([rows[active], new_rows])
            all_scores = np.hstack([scores[active], new_scores])
            top_k = np.lexsort((all_rows, -all_scores))[:, : rows.shape[1]]
            rows[active] = np.take_along_axis(all_rows, top_k, axis=1)
            scores[active] = np.take_along_axis(all_scores, top_k, axis=1)

    def _score_blocks(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        query_idx = lengths_to_row_indices(queries.lengths())
        cells = queries.terms * self.blocks + blocks[query_idx]
        cell_idx = np.minimum(np.searchsorted(self.cells, cells), len(self.cells) - 1)
        sizes = (self.starts[cell_idx + 1] - self.starts[cell_idx]) * (
            self.cells[cell_idx] == cells
        )
        postings = ranges(self.starts[cell_idx], sizes)
        scores = np.bincount(
            np.repeat(query_idx * BLOCK_ROWS, sizes) + self.rows[postings] % BLOCK_ROWS,
            np.repeat(queries.weights, sizes) * self.weights[postings],
            minlength=len(blocks) * BLOCK_ROWS,
        )
        return scores.reshape(-1, BLOCK_ROWS).round(_DIGITS)
