import numpy as np
import pytest
from pyspark.sql import functions as F

from instep.llm import neighbours
from instep.llm.neighbours import build_index, search
from tests.support import make_df, collect_rows


def make_vectors(spark, rows):
    return make_df(spark, "vec_id long, embedding array<float>", rows)


def random_clustered_vectors(num_vectors, dim, num_clusters):
    rng = np.random.default_rng(1)
    centroids = 20 * rng.standard_normal((num_clusters, dim))
    noise = rng.standard_normal((num_vectors, dim)) * rng.uniform(
        0.7, 1.3, (num_vectors, 1)
    )
    return (centroids[rng.integers(num_clusters, size=num_vectors)] + noise).astype(
        np.float32
    )


@pytest.mark.parametrize(
    "length, clusters, tile_numbers",
    [(64, 1, 1 << 22), (5, 1, 1 << 22), (300, 9, 15_000)],
)
def test_recall_and_exact_scores(spark, monkeypatch, length, clusters, tile_numbers):
    monkeypatch.setattr(neighbours, "TILE_NUMBERS", tile_numbers)
    points = random_clustered_vectors(
        20_000 if length == 64 else 2000, length, clusters
    )
    vectors = make_vectors(spark, enumerate(points.tolist()))
    results = np.array(
        collect_rows(search(build_index(vectors), vectors.filter("vec_id < 60")))
    )
    hits = 0
    for query_id, result in enumerate(results.reshape(60, 10, 4)):
        exact_distances = np.linalg.norm(
            points.astype(float) - points[query_id], axis=1
        )
        exact_distances[query_id] = np.inf
        ids = result[:, 2].astype(int)
        scores = result[:, 3]
        assert (
            np.allclose(scores, exact_distances[ids], rtol=1e-12)
            and (np.diff(scores) >= 0).all()
        )
        hits += len({*ids} & {*np.argsort(exact_distances)[:10]})
    assert hits / 600 >= 0.99


def test_distance_lower_bounds_hold_and_prune_most_vectors(spark):
    points = random_clustered_vectors(5000, 64, 1).astype(float)
    index = build_index(make_vectors(spark, enumerate(points.tolist())))
    shard = neighbours._Shard(index.rows.toArrow(), index.quantizer, 2.5)
    lower_bounds = shard._least_squared_distances(
        *index.quantizer.rotate(points[:20]), slice(None)
    )
    squared_distances = ((points[:20, None] - points) ** 2).sum(axis=2)
    assert (lower_bounds <= squared_distances).mean() > 0.99
    assert (lower_bounds <= np.sort(squared_distances)[:, 10:11]).mean() < 0.05


def test_breaks_ties_by_smallest_id_and_excludes_invalid_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [-inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *((n, [1.0, 1.0]) for n in range(40, 10, -1)),
        *enumerate(invalid),
        (None, [1.0, 1.0]),
    ]
    vectors = make_vectors(spark, rows).withColumns(
        {"norm": F.lit("x"), "rank": F.lit(0)}
    )
    queries = vectors.filter("vec_id = 12 or vec_id < 10 or vec_id is null")
    results = search(build_index(vectors), queries.union(queries), k=3)
    assert collect_rows(results) == [
        (12, 1, 11, 0.0),
        (12, 2, 13, 0.0),
        (12, 3, 14, 0.0),
    ]


@pytest.mark.parametrize(
    "count, expected", [(0, []), (1, []), (2, [(0, 1, 1, 5), (1, 1, 0, 5)])]
)
def test_handles_fewer_than_k_vectors(spark, count, expected):
    vectors = make_vectors(spark, [(0, [1.0, 1.0]), (1, [4.0, 5.0])][:count])
    assert collect_rows(search(build_index(vectors), vectors)) == expected
