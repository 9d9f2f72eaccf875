"""Check matrix-based betweenness against graph traversal. These tests do not need Spark."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tastemill.kernels import communities, graphs


def make_two_communities(density: float) -> tuple[np.ndarray, np.ndarray]:
    """Generate random edges for two 30-vertex communities with few edges between them."""
    src, dst = np.triu_indices(60, 1)
    edge_probability = np.where(src // 30 == dst // 30, density, density / 20)
    edge_mask = np.random.default_rng(0).random(len(src)) < edge_probability
    return src[edge_mask], dst[edge_mask]


@pytest.mark.parametrize("density", [0.03, 0.1, 0.5, 1.0])
@pytest.mark.parametrize("products_per_arc", [200, 100_000])
def test_matrix_and_traversal_scores_match(monkeypatch, density, products_per_arc):
    monkeypatch.setattr(graphs, "_PRODUCTS_PER_ARC", products_per_arc)
    src, dst = make_two_communities(density)
    expected, _ = graphs.CsrGraph(60, src, dst).betweenness(np.arange(60))
    assert graphs.exact_betweenness(60, src, dst) == pytest.approx(expected, rel=1e-12)


def test_rescoring_dense_component_avoids_graph_traversal():
    src, dst = make_two_communities(0.5)
    with mock.patch.object(graphs.CsrGraph, "search", side_effect=AssertionError):
        labels = communities.rescoring_table(
            len(src), 1.0, pa.table({"src": src, "dst": dst})
        )
    assert labels["label"].to_pylist() == [0] * 30 + [30] * 30
