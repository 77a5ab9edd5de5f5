import numpy as np

from feedcast.llm import vector_links


def expected(rows):
    """All pairs by brute force, then the smallest id of each component."""
    usable = [v is not None and label is not None and all(e is not None and np.isfinite(e) for e in v) and any(v) for _, v, label in rows]
    links = np.zeros((len(rows), len(rows)), bool)
    for i, (_, v, a) in enumerate(rows):
        for j, (_, w, b) in enumerate(rows[:i]):
            if usable[i] and usable[j] and a == b and len(v) == len(w):
                x, y = np.array(v, np.float32).astype(float), np.array(w, np.float32).astype(float)
                links[i, j] = links[j, i] = x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98
    group = np.arange(len(rows))
    while True:
        new = np.array([min(group[links[i]].min(initial=group[i]), group[i]) for i in range(len(rows))])
        if (new == group).all():
            break
        group = new
    least = [min((rows[j][0] for j in np.flatnonzero(group == group[i]) if rows[j][0] is not None), default=None) for i in range(len(rows))]
    return sorted(((r[0], int(links[i].sum()), least[i], r[0] is not None and r[0] == least[i]) for i, r in enumerate(rows)), key=str)


def vectors():
    rng, rows = np.random.default_rng(3), []
    for size in (1, 1, 2, 5, 150):
        for _ in range(40 if size < 5 else 2):
            base, label = rng.normal(size=16), int(rng.integers(3))
            for _ in range(size):
                rows.append((len(rows), (base + rng.normal(size=16) * rng.choice([0.02, 0.1])).tolist(), label))
    again = rows[5][1]
    rows += [(2000 + i, again, rows[5][2]) for i in range(30)] + [(3000, [2 * e for e in again], rows[5][2]), (3001, again, None)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, again[:8], again[:8], [-e for e in again]]
    rows += [(4000 + i, v, rows[5][2]) for i, v in enumerate(odd)]
    return rows + [(None, again, rows[5][2]), (7, again, rows[5][2]), (None, rng.normal(size=16).tolist(), 1)]


def test_matches_brute_force(spark, monkeypatch):
    rows = vectors()
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int").repartition(5)
    found = sorted(map(tuple, vector_links.linked_vectors(table).collect()), key=str)
    assert found == expected(rows)
    # Circles that do not fit into one block.
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 40)
    assert sorted(map(tuple, vector_links.linked_vectors(table).collect()), key=str) == found


def test_empty_table(spark):
    assert vector_links.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_tables_grow_slowly():
    assert vector_links.table_plan(10 ** 9, 0.98)[1] < 20 * vector_links.table_plan(1000, 0.98)[1]
    measured = np.random.default_rng(1).normal(size=(100_000, 2)) @ np.array([[1, 0.98], [0, np.sqrt(1 - 0.98 ** 2)]]) / vector_links.STEP
    same = np.floor(measured + np.random.default_rng(2).random((100_000, 1)))
    assert abs((same[:, 0] == same[:, 1]).mean() - vector_links.collision_chance(0.98)) < 0.01
