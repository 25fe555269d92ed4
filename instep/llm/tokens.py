"""Exact token counts of every prefix of every text, for byte-level BPE tokenizers.

Dropping the last token of an encoding leaves the encoding of the preceding text. A prefix therefore
has one more token than the prefix that ends where its last token begins, so one dynamic programming
pass computes all counts. They are stored so that later queries do not need the tokenizer.
"""

from __future__ import annotations

import json
import re
import sys
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from instep.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_struct_array,
    from_binary_array,
    lengths_to_offsets,
    ranges,
    sum_rows,
)
from instep.llm.texts import SPACE, PackedTexts, annotate, share

# Pre-tokens are deduplicated within a chunk, so larger chunks repeat less work.
_CHUNK_BYTES = 1 << 20
# With fewer remaining pre-tokens than this, plain Python is faster than a vectorized pass.
_MIN_VECTORIZED_PIECES = 64
_NO_MERGE = np.iinfo(np.int32).max
_UNSEEN, _LETTER, _DIGIT, _SIGN, _BLANK = range(5)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class Merges(NamedTuple):
    """A BPE merge table. Token ids 0 to 255 are bytes; the rest are assigned in merge order.

    ``slots`` is a hash table of merged token ids, keyed by their (left, right) pair.
    """

    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    slots: np.ndarray
    special: tuple[bytes, ...]

    def slot_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32 | right).view(np.uint64)
        return (
            pairs * GOLDEN_RATIO_64 >> np.uint64(65 - len(self.slots).bit_length())
        ).view(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, or ``_NO_MERGE``, which exceeds every id."""
        result = np.full(len(left), _NO_MERGE, np.int32)
        rows = np.arange(len(left))
        slots = self.slot_of(left, right)
        while len(rows):
            tokens = self.slots.take(slots, mode="wrap")
            occupied = np.flatnonzero(tokens)
            rows = rows[occupied]
            slots = slots[occupied]
            tokens = tokens[occupied]
            found = (self.left[tokens] == left[rows]) & (
                self.right[tokens] == right[rows]
            )
            result[rows[found]] = tokens[found]
            rows, slots = rows[~found], slots[~found] + 1
        return result


def load_merges(path: str) -> Merges:
    """Read a ``tokenizers`` JSON file. Any kind but plain byte-level BPE is refused."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens") or []
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(option)
            for option in ("dropout", "ignore_merges", "end_of_word_suffix")
        ),
        *(
            token.get(option)
            for token in added
            for option in ("lstrip", "rstrip", "single_word")
        ),
    ]
    if any(unsupported) or "merges" not in model:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The format encodes printable bytes as themselves and the rest as U+0100 and up.
    printable = {
        byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE
    }
    token_ids = {chr(byte): byte for byte in printable}
    token_ids |= {
        chr(256 + n): byte for n, byte in enumerate(sorted(set(range(256)) - printable))
    }
    tokens = [(-1, -1, 1)] * 256
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in token_ids or right not in token_ids or left + right in token_ids:
            raise ValueError(
                f"{path} does not make each token once, from earlier tokens"
            )
        token_ids[left + right] = len(tokens)
        tokens.append((token_ids[left], token_ids[right], len(left + right)))

    slots = np.zeros(1 << (8 * len(tokens)).bit_length(), np.int32)
    special = sorted(
        (token["content"].encode() for token in added), key=len, reverse=True
    )
    merges = Merges(*np.array(tokens, np.int32).T.copy(), slots, tuple(special))
    for token, slot in enumerate(
        merges.slot_of(merges.left, merges.right)[256:].tolist(), 256
    ):
        while slots[slot % len(slots)]:
            slot += 1
        slots[slot % len(slots)] = token
    return merges


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or overwrite the ``n_bytes``, ``n_tokens`` and ``token_steps`` columns.

    ``token_steps`` holds the token count delta for each character, so its cumulative sums match
    tokenizing each prefix separately. Special tokens in the text count as one token each, and none
    are inserted. Null text is treated as empty, with no tokens. All rows are kept, including
    duplicates.
    """
    get_merges = share(docs.sparkSession, load_merges(tokenizer_path))
    schema = "n_bytes long, n_tokens long, token_steps binary"
    return annotate(docs, lambda: _PrefixCounter(get_merges()), schema, _CHUNK_BYTES)


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Count tokens in the first ``n_chars`` characters (or all, if fewer) from ``token_steps``."""
    return _query_token_steps(
        lambda counts, length: counts[np.clip(length, 0, len(counts) - 1)], n_chars
    )


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, from ``token_steps``.

    Counts are not monotonic: completing a word can lower them, so a shorter prefix may exceed the
    budget.
    """
    return _query_token_steps(
        lambda counts, limit: np.flatnonzero(counts <= max(limit, 0))[-1], budget
    )


def truncate_to_budget(docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each text to its longest prefix within the token budget and update its counts.

    ``docs`` must have the columns added by ``count_prefix_tokens``.
    """
    prefix_length = max_prefix_length(budget)
    text = F.col("text").substr(F.lit(1), prefix_length.cast("int"))
    updates = {"n_tokens": tokens_in_prefix(prefix_length), "text": text}
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns(updates).withColumn("n_bytes", n_bytes).drop("token_steps")


def _query_token_steps(query_fn, argument: Column | int) -> Column:
    def query_row(deltas: bytes | None, value: int | None) -> int | None:
        if deltas is None or value is None:
            return None
        return int(
            query_fn(
                lengths_to_offsets(np.frombuffer(deltas, f"<i{deltas[0]}")[1:]), value
            )
        )

    def query_batch(deltas: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            [query_row(d.as_py(), v.as_py()) for d, v in zip(deltas, values)],
            pa.int64(),
        )

    return F.arrow_udf(query_batch, "long")("token_steps", F.lit(argument).cast("long"))


class _PrefixCounter:
    def __init__(self, merges: Merges) -> None:
        self._merges = merges
        self._special = re.compile(b"|".join(map(re.escape, merges.special)) or b"(?!)")
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._splitter = ByteLevel(add_prefix_space=False)
        self._right = merges.right.tolist()
        self._length = merges.length.tolist()
        self._by_parts = {
            pair: n for n, pair in enumerate(zip(merges.left.tolist(), self._right))
        }

    def __call__(self, column: pa.Array) -> pa.StructArray:
        data, offsets = PackedTexts.utf8(column)
        code_points, code_point_offsets = PackedTexts.code_points(column)
        char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        raw = data.tobytes()
        special_spans = [
            match.span()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
            for match in self._special.finditer(raw, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[[*offsets, *(end for _, end in special_spans)]] = True
        deltas = self._byte_steps(
            data, char_starts, self._kinds_of(code_points), is_boundary
        )
        # A special token counts as ordinary text until its last byte collapses it to one token.
        for start, end in special_spans:
            deltas[end - 1] += 1 - deltas[start:end].sum()

        counts = lengths_to_offsets(deltas)
        deltas = np.diff(counts[char_starts])
        dtype = np.dtype("<i1" if np.abs(deltas).max(initial=0) < 128 else "<i4")
        # Prefix each text's deltas with a header value that gives their item size in bytes.
        encoded = np.insert(
            deltas.astype(dtype), code_point_offsets[:-1], dtype.itemsize
        )
        return to_struct_array(
            n_bytes=np.diff(offsets),
            n_tokens=np.diff(counts[offsets]),
            token_steps=to_binary_array(
                encoded, code_point_offsets + np.arange(len(offsets))
            ),
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the pre-tokenizer for new ones as Unicode versions vary."""
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matching_classes = (
                char_class
                for char_class, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!"))
                if len(self._splitter.pre_tokenize_str(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _BLANK)
        return self._kinds[code_points]

    def _byte_steps(
        self,
        data: np.ndarray,
        char_starts: np.ndarray,
        classes: np.ndarray,
        is_boundary: np.ndarray,
    ) -> np.ndarray:
        """Pre-tokenize the data and return the token count delta for each byte.

        Merges never cross pre-tokens. A pre-token is a contraction or a run of one character class.
        A whitespace run followed by other text is split before its last character, which starts the
        next pre-token if it is a space.
        """
        is_start = is_boundary.copy()
        changes = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        is_start[char_starts[changes]] = True
        run_starts = np.flatnonzero(is_start)
        after_ws = changes[
            (classes[changes - 1] == _BLANK) & ~is_boundary[char_starts[changes]]
        ]
        last_ws = char_starts[after_ws - 1]
        ws_ends = char_starts[after_ws]
        long_ws_ends = ws_ends[~is_start[last_ws]]
        is_start[last_ws] = True
        is_start[ws_ends[data[last_ws] == SPACE]] = False
        partial_contractions = []
        for match in _CONTRACTION.finditer(data):
            start, end = match.span()
            if is_start[start] and not is_boundary[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
                partial_contractions += range(start + 1, end - 1)
        deltas = self._piece_steps(data, np.flatnonzero(is_start))

        def adjust_counts(last_bytes: np.ndarray, correction: np.ndarray) -> None:
            deltas[last_bytes] += correction
            deltas[last_bytes + 1] -= correction

        # A prefix that ends mid-contraction or with whitespace splits differently from the full text.
        partial_indices = np.array(partial_contractions, np.int64)
        adjust_counts(partial_indices, 1 - deltas[partial_indices])
        long_ws_starts = run_starts[np.searchsorted(run_starts, long_ws_ends) - 1]
        lengths = long_ws_ends - long_ws_starts
        ws_indices = ranges(long_ws_starts, lengths)
        ws_offsets = lengths_to_offsets(lengths)
        unsplit = self._piece_steps(data[ws_indices], ws_offsets)
        adjust_counts(
            long_ws_ends - 1,
            sum_rows(unsplit - deltas[ws_indices], ws_offsets, np.int32),
        )
        return deltas

    def _piece_steps(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        encoded = to_binary_array(data, offsets).dictionary_encode()
        dict_data, dict_offsets = from_binary_array(encoded.dictionary)
        deltas = np.diff(
            self._prefix_counts(dict_data, dict_offsets), prepend=np.int32(0)
        )
        deltas[dict_offsets[:-1]] = 1
        return from_binary_array(
            to_binary_array(deltas, dict_offsets).take(encoded.indices), np.int32
        )[0].copy()

    def _prefix_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count tokens up to and including each byte of a pre-token, vectorized over pre-tokens."""
        last_tokens = data.astype(np.int32)
        counts = np.ones(len(data), np.int32)
        starts = offsets[:-1]
        ends = offsets[1:]
        n_done = 1
        while True:
            is_active = ends - starts > n_done
            starts, ends = starts[is_active], ends[is_active]
            if len(starts) < _MIN_VECTORIZED_PIECES:
                break
            self._add_byte(last_tokens, counts, starts + n_done, n_done)
            n_done += 1
        for span in map(slice, starts.tolist(), ends.tolist()):
            counts[span] = self._finish(
                last_tokens[span].tolist(), counts[span].tolist(), n_done
            )
        return counts

    def _add_byte(
        self, last_tokens: np.ndarray, counts: np.ndarray, pos: np.ndarray, n_done: int
    ) -> None:
        """Compute the last token and the token count of the prefix ending at each position.

        As merges are applied to the text before a token, that text ends first in a byte and then in
        successively longer right children of its own last token. The token merges with the first of
        these candidates for which that merge ranks before the one that consumes the candidate.
        """
        merges, active = self._merges, pos
        while len(active):
            token = last_tokens[active]
            extended = np.full(len(active), _NO_MERGE, np.int32)
            rows = np.arange(len(active))
            candidate = last_tokens[active - merges.length[token]]
            parent = extended.copy()
            while len(rows):
                merged = merges.merged(candidate, token[rows])
                has_priority = merged < parent
                extended[rows[has_priority]] = merged[has_priority]
                has_children = candidate >= 256
                rows = rows[has_children]
                parent = candidate[has_children]
                candidate = merges.right[parent]
            active = active[extended != _NO_MERGE]
            extended = extended[extended != _NO_MERGE]
            last_tokens[active] = extended
            active = active[merges.length[extended] <= n_done]
        length = merges.length[last_tokens[pos]]
        counts[pos] = np.where(length <= n_done, counts[pos - length] + 1, 1)

    def _finish(
        self, last_tokens: list[int], counts: list[int], n_done: int
    ) -> list[int]:
        """Process the rest of one long pre-token with a scalar version of ``_add_byte``."""
        for pos in range(n_done, len(last_tokens)):
            extended = last_tokens[pos]
            while extended != _NO_MERGE:
                token = extended
                extended = _NO_MERGE
                parent = _NO_MERGE
                prev_pos = pos - self._length[token]
                candidate = last_tokens[prev_pos] if prev_pos >= 0 else -1
                while candidate >= 0:
                    if (
                        merged := self._by_parts.get((candidate, token), _NO_MERGE)
                    ) < parent:
                        extended = merged
                    parent = candidate
                    candidate = self._right[candidate]
            last_tokens[pos], counts[pos] = token, (
                counts[prev_pos] + 1 if prev_pos >= 0 else 1
            )
        return counts
