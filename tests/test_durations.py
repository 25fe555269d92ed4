import random

import pytest

from instep.operators.durations import DurationModel
from tests.support import make_df, collect_rows

SCHEMA = """
    name string, row_count long, files_size long, files_count long, total_duration_in_sec long"""


def extract(name, rows):
    """Build an extract's metrics with five seconds of overhead and per-datastore throughput."""
    return (name, rows, rows * 150, 1, round(5 + rows / {"slow": 2000}.get(name, 4000)))


def test_predicts_held_out_durations_from_size_and_name(spark):
    rng = random.Random(9)
    names = ["slow", "a", "b", "c", None]
    training_rows = [
        extract(rng.choice(names), int(10 ** rng.uniform(0, 7))) for _ in range(300)
    ]
    held_out_rows = list(
        map(extract, ["a", "a", "slow", "unseen"], [0, 300_000, 300_000, 10**6])
    )
    model = DurationModel.fit(make_df(spark, SCHEMA, training_rows))
    unlabelled_df = make_df(spark, SCHEMA, [row[:-1] for row in held_out_rows])
    predicted = [row[-1] for row in collect_rows(model.predict(unlabelled_df))]
    assert predicted == pytest.approx([row[-1] for row in held_out_rows], rel=0.35)
    assert predicted[2] > predicted[1]


@pytest.mark.parametrize(("past", "expected"), [([], 0), ([extract("a", 0)], 5)])
def test_predicts_with_empty_or_single_row_training_set(spark, past, expected):
    model = DurationModel.fit(make_df(spark, SCHEMA, past))
    [row] = collect_rows(model.predict(make_df(spark, SCHEMA, [extract("b", 10**15)])))
    assert row[-1] == pytest.approx(expected)
