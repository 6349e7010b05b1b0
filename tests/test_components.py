"""Groups of linked nodes."""

from __future__ import annotations

from starmart.operators.components import connected_components


def test_components_of_chains_and_stars(spark):
    links = [(k + 1, k) for k in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (200, 201), (200, 201)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 120)} | {200: 200, 201: 200}
    assert {r["node"]: r["component"] for r in found} == expected
