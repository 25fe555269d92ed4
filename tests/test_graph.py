import random
from functools import cache

from instep.operators import graph, lineage
from tests.support import documents, make_df, collect_rows


def make_graph_edges():
    """Build edges for a long chain, a high-degree hub and a sparse subgraph with cycles."""
    rng = random.Random(6)
    chain = [(n, n + 1) for n in range(100, 140)]
    hub = [(n, 250) for n in range(200, 220)] + [(250, n) for n in range(260, 280)]
    sparse = [(rng.randrange(40), rng.randrange(40)) for _ in range(55)]
    return (
        chain
        + hub
        + sparse
        + [(140, 200), (110, 130), (270, 300), (271, 300), (7, 7), (7, 7)]
    )


def distances_from(start, edges):
    """Return BFS distances from ``start``, which is included only if a cycle leads back to it."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distances |= dict.fromkeys(frontier, depth)
    return distances


EDGES = make_graph_edges()
NODES = sorted({node for edge in EDGES for node in edge})
DISTANCES = {node: distances_from(node, EDGES) for node in NODES}


def test_shortest_paths_match_bfs_from_every_node(spark):
    paths = graph.shortest_paths(
        make_df(spark, "src int, dst int", [*EDGES, (None, 1), (1, None)])
    )
    expected = [
        (src, dst, steps)
        for src in NODES
        for dst, steps in DISTANCES[src].items()
        if src != dst
    ]
    assert collect_rows(paths) == sorted(expected)


def test_stride_doubles_on_chains_and_stays_small_on_dense_graphs(spark, monkeypatch):
    strides = []
    original_stride_fn = graph._affordable_stride

    def record_stride(*args):
        strides.append(original_stride_fn(*args))
        return strides[-1]

    monkeypatch.setattr(graph, "_affordable_stride", record_stride)
    assert (
        graph.shortest_paths(spark.range(16).selectExpr("id src", "id + 1 dst")).count()
        == 136
    )
    assert strides == [1, 2, 4, 8, 0]

    strides.clear()
    dense_edges = [
        (n, (12 * n + offset) % 200) for n in range(200) for offset in range(12)
    ]
    paths = graph.shortest_paths(make_df(spark, "src int, dst int", dense_edges))
    assert max(strides) == 1 and paths.count() == 200 * 199
    assert collect_rows(paths.filter("src = 1")) == [
        (1, *entry)
        for entry in sorted(distances_from(1, dense_edges).items())
        if entry[0] != 1
    ]


def test_longest_path_lengths_are_exact_and_null_downstream_of_cycles(spark):
    reachable_from_cycle = {
        dst for node in NODES if node in DISTANCES[node] for dst in DISTANCES[node]
    }

    @cache
    def get_depth(node):
        return max((get_depth(src) + 1 for src, dst in EDGES if dst == node), default=0)

    nodes = make_df(spark, "node int", zip([*NODES, 999]))
    lengths_df = graph.longest_path_lengths(
        nodes, make_df(spark, "src int, dst int", EDGES)
    )
    assert reachable_from_cycle
    assert collect_rows(lengths_df) == [
        (n, None if n in reachable_from_cycle else get_depth(n)) for n in [*NODES, 999]
    ]


def test_nearest_targets_breaks_ties_by_lowest_id(spark):
    targets = [3, 17, 31, 262, 261, 300]
    expected = []
    for node in NODES:
        if candidates := [
            (steps, dst) for dst, steps in DISTANCES[node].items() if dst in targets
        ]:
            expected.append((node, *reversed(min(candidates))))
    edges = make_df(spark, "src int, dst int", EDGES)
    nearest_df = graph.nearest_targets(
        edges, make_df(spark, "target int", zip(targets))
    )
    assert collect_rows(nearest_df) == expected


def test_longest_path_lengths_converge_in_logarithmic_iterations(spark, monkeypatch):
    calls = []
    original_follow_links = graph._follow_links
    monkeypatch.setattr(
        graph,
        "_follow_links",
        lambda *args: calls.append(1) or original_follow_links(*args),
    )
    edges = spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")
    lengths_df = graph.longest_path_lengths(spark.range(1001).toDF("node"), edges)
    assert lengths_df.filter("node = steps").count() == 1001
    assert len(calls) == 10


def test_script_lineage_treats_first_table_after_each_into_as_output(spark):
    script = """-- reads dm.in_comment, not xdm.a or dm_b.c
        insert into `project.DM.Out_1` select pinto from dm.in1 join dm.out_1;
        MERGE INTO other.skipped USING dm.out2"""
    [(_, writes, reads)] = collect_rows(
        lineage.extract_script_lineage(documents(spark, {"s": script}), ["dm"])
    )
    assert writes == ["DM.OUT_1", "DM.OUT2"]
    assert reads == ["DM.IN_COMMENT", "DM.IN1", "DM.OUT_1"]


def test_connected_components_of_shuffled_chain_hub_and_cycle(spark):
    chain = [number * 37 % 101 for number in range(101)]
    pairs = [
        *zip(chain, chain[1:]),
        *((300, n) for n in range(200, 250)),
        (401, 402),
        (402, 401),
    ]
    edges = make_df(spark, "src long, dst long", [*pairs, (500, 500), (None, 7)])
    expected = [
        *((n, 0) for n in range(1, 101)),
        *((n, 200) for n in (*range(201, 250), 300)),
    ]
    assert collect_rows(graph.connected_components(edges)) == [*expected, (402, 401)]
