"""Connected components: long chains, cliques and odd links."""

from cohortlens.operators.graph import component_roots, group_links


def roots(df):
    return {r["node"]: r["component"] for r in df.collect()}


def test_a_long_chain_settles(spark):
    n = 700
    order = [(i * 37) % n for i in range(n)]                      # neighbours on the chain are far apart in value
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert roots(component_roots(links)) == {i: 0 for i in range(n)}


def test_odd_links_are_left_out(spark):
    links = spark.createDataFrame([(5, 5), (None, 1), (2, None), (9, 8), (8, 9), (9, 8)], "a long, b long")
    assert roots(component_roots(links)) == {8: 8, 9: 8}
    assert roots(component_roots(links.where("false"))) == {}


def test_groups_link_through_their_smallest_member(spark):
    rows = [(3, "x", None), (1, "x", None), (2, "x", None), (2, "y", 1), (7, "y", 1), (None, "y", 1), (8, "y", 2)]
    links = group_links(spark.createDataFrame(rows, "id long, g string, h long"), "id", ["g", "h"])
    assert links.count() == 3
    assert roots(component_roots(links)) == {1: 1, 2: 1, 3: 1, 7: 1}
