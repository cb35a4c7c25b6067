"""The custom operators against brute-force Python on random small inputs."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from castlake.operators.batching import number_within
from castlake.operators.ranking import top_n_with_tail

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.sampled_from(["a", "b", "c", "d", "e", "tail"]),
              st.one_of(st.none(), st.integers(0, 6)), st.one_of(st.none(), st.integers(0, 3))),
    min_size=1, max_size=40)


def _brute_top_n(rows, n, label):
    groups = defaultdict(list)
    for g, item, pv, uv in rows:
        groups[g].append((item, pv, uv))
    out = {}
    for g, members in groups.items():
        for item, pv, uv in members:
            better = sum(1 for _, p, _ in members
                         if pv is not None and (p is None or p > pv))
            rank = 1 if pv is None else better + 1
            key = (g, item if rank <= n else label)
            cur = out.get(key, (None, None))
            out[key] = (cur[0] if pv is None else (cur[0] or 0) + pv,
                        cur[1] if uv is None else (cur[1] or 0) + uv)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, n=st.integers(1, 4))
def test_top_n_with_tail_equals_brute_force(spark, rows, n):
    df = spark.createDataFrame(rows, "grp string, item string, pv long, uv long")
    got = {(r["grp"], r["item"]): (r["pv"], r["uv"])
           for r in top_n_with_tail(df, ["grp"], "item", n, "tail").collect()}
    assert got == _brute_top_n(rows, n, "tail")


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.text(min_size=0, max_size=3)),
                     min_size=1, max_size=60, unique=True),
       slices=st.integers(1, 9))
def test_number_within_is_a_dense_numbering(spark, keys, slices):
    df = spark.createDataFrame(keys, "g string, k string")
    got = defaultdict(list)
    for r in number_within(df, ["g"], "k", "n", slices=slices).collect():
        got[r["g"]].append(r["n"])
    sizes = defaultdict(int)
    for g, _ in keys:
        sizes[g] += 1
    assert {g: sorted(v) for g, v in got.items()} == {g: list(range(c)) for g, c in sizes.items()}
