"""Connected components of chains, stars and loops."""

from pitwall.llm.components import components


def test_long_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 30)]
    links += [(50, 51), (51, 52), (52, 50), (50, 51)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {found[i] for i in range(100, 161)} == {100}
    assert {found[i] for i in range(5, 30)} == {5}
    assert {found[i] for i in (50, 51, 52)} == {50}
