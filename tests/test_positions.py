"""Row positions and look-ahead labels against a brute-force per-group computation."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from feedcast.operators import positions


def _data(seed=7):
    rnd = random.Random(seed)
    rows = []
    for key in ["hot", "a", "b", None]:
        n = 400 if key == "hot" else rnd.randint(0, 30)
        ts = sorted(rnd.sample(range(0, 20000), n))
        for t in ts:
            value = None if rnd.random() < 0.1 else rnd.randint(0, 50)
            for _ in range(1 if rnd.random() < 0.8 else rnd.randint(2, 5)):  # copies of a reading
                rows.append((key, t, value))
    return rows


def _brute_lead(rows, n):
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        groups[r[0]].append(r)
    out = []
    for rs in groups.values():
        for i, r in enumerate(rs):
            out.append((*r, rs[i + n][2] if i + n < len(rs) else None))
    return sorted(out, key=repr)


def test_lead_by_rows_matches_brute_force(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, t bigint, v int")
    for n in (1, 4, 37):
        got = positions.lead_by_rows(df, ["k"], [F.col("t")], F.col("t"), "v", n, "target", bucket_seconds=600)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_lead(rows, n)


def test_every_nth_matches_brute_force(spark):
    rows = _data(11)
    df = spark.createDataFrame(rows, "k string, t bigint, v int")
    got = positions.every_nth(df, ["k"], [F.col("t"), F.col("v").asc_nulls_first()], F.col("t"), 5,
                              bucket_seconds=900)
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    want = []
    for rs in groups.values():
        rs = sorted(rs, key=lambda r: (r[1], -1 if r[2] is None else r[2]))
        want += [(*r, i) for i, r in enumerate(rs) if i % 5 == 0]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_group_with_fewer_rows_than_offset_gets_no_label(spark):
    df = spark.createDataFrame([("x", t, t) for t in range(5)], "k string, t bigint, v bigint")
    got = positions.lead_by_rows(df, ["k"], [F.col("t")], F.col("t"), "v", 5, "target")
    assert all(r.target is None for r in got.collect())


def test_asof_latest_matches_brute_force(spark):
    from feedcast.operators.asof import asof_latest

    rnd = random.Random(3)
    right = [(k, t, float(rnd.randint(0, 9))) for k in ("hot", "a") for t in sorted(rnd.sample(range(0, 5000), 300 if k == "hot" else 20))]
    right += right[:10]  # copies of readings
    left = [(k, t) for k in ("hot", "a", "none") for t in rnd.sample(range(0, 5200), 60)]
    left += [("a", right[-11][1]), ("a", right[-11][1] + 100)]  # exactly on a reading / on the tolerance edge
    tol = 100
    got = asof_latest(spark.createDataFrame(left, "k string, t bigint").dropDuplicates(),
                      spark.createDataFrame(right, "k string, rt bigint, v double"),
                      ["k"], "t", "rt", "v", tol, "actual")
    want = set()
    for k, t in set(left):
        cands = [(rt, v) for kk, rt, v in right if kk == k and t - tol <= rt <= t]
        want.add((k, t, max(cands)[1] if cands else None))
    assert {tuple(r) for r in got.collect()} == want


def test_lead_by_rows_property(spark):
    from hypothesis import given, settings, strategies as st

    rows_strategy = st.lists(
        st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 3000), st.one_of(st.none(), st.integers(0, 9)),
                  st.integers(1, 3)),
        min_size=0, max_size=40)

    @settings(max_examples=8, deadline=None)
    @given(rows_strategy, st.integers(1, 6))
    def check(raw, n):
        # One value per (key, time), repeated 1-3 times: copies of a reading are identical.
        seen = {}
        for k, t, v, copies in raw:
            seen.setdefault((k, t), (v, copies))
        rows = [(k, t, v) for (k, t), (v, copies) in seen.items() for _ in range(copies)]
        df = spark.createDataFrame(rows, "k string, t bigint, v int")
        got = positions.lead_by_rows(df, ["k"], [F.col("t")], F.col("t"), "v", n, "target", bucket_seconds=500)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_lead(rows, n)

    check()
