import numpy as np

from shelfwise.llm.vectors import near_duplicate_vectors, rotate


def test_rotation_keeps_lengths_and_angles():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(5, 16))
    turned = rotate(vectors, rng.choice([-1.0, 1.0], (3, 16)))
    assert np.allclose(turned @ turned.T, 16 ** 3 * (vectors @ vectors.T))


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    vectors = np.concatenate([c + rng.normal(size=(n, 24)) * 0.1 for n, c in zip([60, *[4] * 39], centres)])
    rows = [(i, v.tolist(), int(i % 2), "x") for i, v in enumerate(vectors)]
    n = len(rows)
    bad = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23]
    rows += [(n + i, v, 0, "x") for i, v in enumerate(bad)] + [(n + 6, rows[0][1], None, "x"), (n + 7, rows[0][1], 0, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    found = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    unit = np.array([*vectors, vectors[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:n]] + [0])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None])
    group = np.array([*range(n), n + 7])
    for _ in range(n):
        group = np.where(linked, group[None], 1 << 30).min(axis=1)
    for i, at in enumerate([*range(n), n + 7]):
        assert (found[at].n_links, found[at].component_id, found[at].kept) == (linked[i].sum() - 1, group[i], group[i] == at)
    for i in range(7):
        assert (found[n + i].n_links, found[n + i].component_id, found[n + i].kept) == (0, n + i, True)
    assert near_duplicate_vectors(df.limit(0)).count() == 0
