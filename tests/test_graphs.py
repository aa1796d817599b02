from random import Random

import pytest

from cabledger.operators import graphs
from cabledger.operators.graphs import pagerank, connected_components
from tests.brute_force import solve_stationary_shares
from tests.support import create_dataframe, values

EDGE_SCHEMA = {"one": "bigint", "other": "bigint"}


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = Random(1).sample(range(1000), 202)
    chain = nodes[:120]
    star = nodes[120:200]
    pair = nodes[200:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
    ]

    roots_df = connected_components(
        create_dataframe(spark, EDGE_SCHEMA, Random(2).sample(edges, len(edges)))
    )

    components = (chain, star, pair)
    assert values(roots_df) == sorted(
        (n, min(c)) for c in components for n in c if n != min(c)
    )


def test_connected_components_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_STAR_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        connected_components(spark.range(50).selectExpr("id", "id + 1"))


@pytest.mark.parametrize("tolerance", [1e-10, 1e-3])
def test_pagerank_converges_within_tolerance(spark, tolerance):
    # Each node has two outgoing edges, except every seventh, which is a dangling node.
    edges = [(n, target) for n in range(40) if n % 7 for target in (n * 3 % 40, n // 2)]
    transitions_df = create_dataframe(spark, EDGE_SCHEMA, edges).selectExpr(
        "one source", "other target", "0.5D chance"
    )

    ranks_df = pagerank(
        spark.range(40).toDF("node"), transitions_df, tolerance=tolerance
    )

    assert dict(values(ranks_df)) == pytest.approx(
        solve_stationary_shares(range(40), edges), rel=2 * tolerance
    )
