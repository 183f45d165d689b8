import numpy as np
import pytest

from actiontally.llm.embedding_dedup import NEIGHBOURS, link_vectors, nearest_e8
from tests.llm.test_simhash_dedup import plain_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def clusters(rng, n_clusters=25, size=64):
    found = []
    for _ in range(n_clusters):
        centre = rng.normal(size=size)
        for _ in range(rng.integers(1, 12)):
            found.append(centre + rng.normal(size=size) * 0.12)
    return [v.astype(np.float32) for v in found]


def test_nearest_lattice_point():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8)) * 2
    near = nearest_e8(x)
    assert len(np.unique(NEIGHBOURS, axis=0)) == 240 and np.allclose((NEIGHBOURS**2).sum(axis=1), 2)
    assert ((2 * near) % 1 == 0).all() and (near.sum(axis=1) % 2 == 0).all()
    others = ((x[:, None] - near[:, None] - NEIGHBOURS) ** 2).sum(axis=2)
    assert (((x - near) ** 2).sum(axis=1, keepdims=True) <= others + 1e-9).all()


@pytest.mark.parametrize("block_rows", [4, 1024])
def test_links_and_groups_equal_brute_force(spark, block_rows):
    vectors = clusters(np.random.default_rng(4))
    vectors += [vectors[0], vectors[0], vectors[0] * 2]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [float("inf")] * 64, [1.0, 2.0]]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA), block_rows=block_rows).collect()}
    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    roots = plain_components(range(len(vectors)), lambda a, b: linked[a, b])
    assert len(found) == len(rows)
    assert {i: found[i].component_id for i in roots} == roots
    assert all(found[i].n_links <= linked[i].sum() - 1 for i in roots)
    assert sum(found[i].n_links for i in roots) >= 0.97 * (linked.sum() - len(vectors))
    assert all((found[1000 + i].n_links, found[1000 + i].component_id) == (0, 1000 + i) for i in range(len(odd)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
