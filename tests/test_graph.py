"""Connected components and PageRank on small graphs built by the test."""

import random

from postflow.operators.graph import component_labels, connected_components, pagerank


def test_long_chain_is_one_component(spark):
    ids = list(range(60))
    random.Random(3).shuffle(ids)
    edges = [(ids[i], ids[i + 1]) for i in range(59)] + [(100, 100), (101, 102), (102, 101), (None, 7)]
    got = {r[0]: r[1] for r in component_labels(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(60)}, 100: 100, 101: 101, 102: 101}


def test_sizes_and_string_order(spark):
    df = spark.createDataFrame([("10", "9"), ("9", "8"), ("x", "x")], "src_author_id string, dst_author_id string")
    assert sorted(map(tuple, connected_components(df).collect())) == [
        ("10", "10", 3), ("8", "10", 3), ("9", "10", 3), ("x", "x", 1)]


def test_empty_graph_has_no_rows(spark):
    edges = spark.createDataFrame([], "src string, dst string, weight double")
    nodes = spark.createDataFrame([], "author_id string")
    assert component_labels(edges, "src", "dst").count() == 0
    assert pagerank(edges, nodes).count() == 0


def test_pagerank_without_edges_is_even(spark):
    edges = spark.createDataFrame([], "src string, dst string, weight double")
    nodes = spark.createDataFrame([("a",), ("b",)], "author_id string")
    assert {r[0]: round(r[1], 9) for r in pagerank(edges, nodes).collect()} == {"a": 0.5, "b": 0.5}
