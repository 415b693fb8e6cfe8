"""Test the NumPy kernels against loop-based reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from routelint.kernels.graphs import label_connected_components, relax
from routelint.kernels.intervals import find_last_covering_range

NODE_COUNT = 12
node_strategy = st.integers(0, NODE_COUNT - 1)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40))))
def test_finds_last_range_covering_each_position(spans):
    expected = np.full(80, -1)
    for index, (start, length) in enumerate(spans):
        expected[start : start + length] = index
    start, length = np.array(spans, dtype=np.int64).reshape(-1, 2).T
    assert (
        find_last_covering_range(80, start, start + length).tolist()
        == expected.tolist()
    )


@deterministic_settings
@given(st.lists(st.tuples(node_strategy, node_strategy)))
def test_components_are_labelled_with_min_node_id(edges):
    expected = list(range(NODE_COUNT))
    for a, b in edges * NODE_COUNT:
        expected[a] = expected[b] = min(expected[a], expected[b])
    src, dst = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    assert label_connected_components(NODE_COUNT, src, dst).tolist() == expected


@deterministic_settings
@given(
    st.lists(st.tuples(node_strategy, node_strategy, st.integers(1, 2)), min_size=1),
    st.data(),
)
def test_relax_returns_all_improved_labels(edges, data):
    endpoint_strategy = st.sampled_from(
        sorted({node for edge in edges for node in edge[:2]})
    )
    label_strategy = st.tuples(st.integers(0, 5), st.integers(-3, 3))
    initial = data.draw(st.dictionaries(endpoint_strategy, label_strategy, min_size=1))
    best = dict(initial)
    for a, b, weight in [
        *edges,
        *((b, a, weight) for a, b, weight in edges),
    ] * NODE_COUNT:
        if a in best:
            candidate = (best[a][0] + weight, best[a][1])
            best[b] = min(best.get(b, candidate), candidate)
    improved = relax(
        (pa.scalar(0),),
        pa.Table.from_pylist(
            [{"src": str(a), "dst": str(b), "weight": w} for a, b, w in edges]
        ),
        pa.Table.from_pylist(
            [
                {"node": str(n), "distance": d, "source": s}
                for n, (d, s) in initial.items()
            ]
        ),
    )
    actual = {
        int(row["node"]): (row["distance"], row["source"])
        for row in improved.to_pylist()
    }
    assert actual == {n: label for n, label in best.items() if label != initial.get(n)}
