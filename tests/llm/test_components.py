import random
from itertools import pairwise

from tallyforge.llm.components import connected_components
from tallyforge.sources.tables import create_small_table
from tests.llm.corpus import label_connected_components
from tests.support import assert_rows


def test_components_match_brute_force_on_path_star_and_random_graphs(either_plan):
    rng = random.Random(1)
    path_edges = list(pairwise(rng.sample(range(1000, 1040), 40)))
    star_edges = [(node, 2500) for node in range(2000, 2060)] + [
        (3000, node) for node in range(3001, 3060)
    ]
    edges = (
        path_edges + star_edges + [tuple(rng.sample(range(200), 2)) for _ in range(120)]
    )
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        connected_components(
            create_small_table(either_plan, edges, "a BIGINT, b BIGINT")
        ),
        expected.items(),
    )


def test_ignores_self_loops_duplicate_edges_and_null_endpoints(spark):
    edges = [("b", "a"), ("a", "b"), ("c", "c"), ("d", None), (None, None)]
    assert_rows(
        connected_components(create_small_table(spark, edges, "a STRING, b STRING")),
        [("a", "a"), ("b", "a")],
    )
    assert_rows(
        connected_components(create_small_table(spark, [], "a STRING, b STRING")), []
    )
