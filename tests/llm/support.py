"""Small test corpora and reference implementations. All texts are synthetic."""

import math
import random
import re
from itertools import accumulate

from instep.llm.texts import WORD_PATTERN
from tests.support import make_df, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "123 456",
    "\x00\x00",
    "naïve café 東京 🙂",
    "ab" * 3000,
]


def make_corpus(spark, texts, num_partitions=3):
    """Build a documents DataFrame from texts (numbered from 0) or (doc_id, text) tuples."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id long, text string", rows).repartition(num_partitions)


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Return ``num_words`` space-separated random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def split_lowercase_words(text):
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}


def expected_totals(sizes_df, targets):
    """Return each source's word total nearest its target, taking whole documents in sample order."""
    rows = collect_rows(
        sizes_df.selectExpr(
            "source", "xxhash64(key, 0) AS draw", "size * copies AS words"
        )
    )
    totals = {}
    for source, target in targets:
        source_rows = [row[1:] for row in rows if row[0] == source]
        num_buckets = math.ceil(math.sqrt(len(source_rows)))
        sizes = [
            size
            for *_, size in sorted(
                (key_hash % num_buckets, key_hash, size)
                for key_hash, size in source_rows
            )
        ]
        totals[source] = min(
            accumulate(sizes * 3, initial=0), key=lambda n: (abs(n - target), -n)
        )
    return totals


def expected_repeats(texts, window_size):
    """Yield each text's index, repeated span starts and ends, and bytes left after deduplication."""
    seen = set()
    for doc_index, text in enumerate(texts):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_starts = [
            start for start, window in enumerate(windows) if window in seen
        ]
        covered = {
            n for start in duplicate_starts for n in range(start, start + window_size)
        }
        seen.update(windows)
        starts = sorted(n for n in covered if n - 1 not in covered)
        ends = sorted(n + 1 for n in covered if n + 1 not in covered)
        yield doc_index, starts, ends, bytes(
            byte for n, byte in enumerate(data) if n not in covered
        )
