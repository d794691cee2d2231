import random

from gridloom.llm.components import connected_components
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.made_up import make_df


def test_matches_brute_force_on_chain_star_and_random_graphs(spark, either_plan):
    rng = random.Random(1)
    chain = rng.sample(range(-40, 40), 80)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 1400))]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    degenerate_edges = [(7, 7), (None, 3), (9000, None), edges[0]]
    result = connected_components(
        make_df(spark, edges + degenerate_edges, "a BIGINT, b BIGINT")
    )
    expected = {node: root for node, root in roots.items() if node != root}
    assert dict(rows(result.rows)) == expected
    assert result.n_rows == len(expected)


def test_empty_input(spark):
    assert (
        rows(connected_components(make_df(spark, [], "a BIGINT, b BIGINT")).rows) == []
    )
