import math

import pytest

from itemrec.operators import similarity as sim
from tests.helpers import as_lists, ratings_df

# Two users rating four movies; 0.0 is a real rating.
SMALL = [(100, 10, 5.0), (100, 11, 5.0), (100, 20, 0.0), (101, 10, 5.0), (101, 11, 5.0), (101, 21, 0.0)]

# Norms over all raters differ from norms over common raters; item 6 has a
# zero norm and must not take part.
NORMS = [
    (1, 1, 5), (1, 2, 4), (1, 3, 1), (1, 4, 2),
    (2, 1, 4), (2, 2, 5), (2, 3, 3),
    (3, 1, 1), (3, 3, 5), (3, 4, 4), (3, 5, 2),
    (4, 1, 3), (4, 6, 3),
]


def test_two_users_model(spark):
    model = as_lists(sim.train_neighbor_lists(ratings_df(spark, SMALL), model_size=10))
    assert set(model) == {10, 11}
    assert model[10][0][0] == 11 and model[10][0][1] == pytest.approx(1.0, abs=1e-3)
    assert model[11][0][0] == 10 and len(model[11]) == 1


def test_negative_similarities_kept_in_all_pairs(spark):
    pairs = {(r[0], r[1]): r[2] for r in sim.adjusted_cosine(ratings_df(spark, SMALL)).collect()}
    assert pairs[(10, 20)] == pytest.approx(-0.707106781)
    assert pairs[(21, 11)] == pytest.approx(-0.707106781)
    assert (20, 21) not in pairs


def test_norms_cover_all_raters(spark):
    pairs = {(r[0], r[1]): r[2] for r in sim.adjusted_cosine(ratings_df(spark, NORMS)).collect()}
    expected = {
        (1, 2): 0.5, (1, 5): 0.707106781, (3, 4): 0.942809042, (1, 3): -0.942809042,
        (1, 4): -1.0, (2, 3): -0.707106781, (4, 5): -0.707106781, (2, 4): -0.5, (3, 5): -0.666666667,
    }
    for (a, b), value in expected.items():
        assert pairs[(a, b)] == pytest.approx(value, abs=1e-9)
        assert pairs[(b, a)] == pairs[(a, b)]
    assert not any(6 in key for key in pairs)


def test_model_size_one_is_asymmetric(spark):
    model = as_lists(sim.train_neighbor_lists(ratings_df(spark, NORMS), model_size=1))
    assert {i: lst[0][0] for i, lst in model.items()} == {1: 5, 2: 1, 3: 4, 4: 3, 5: 1}


def test_rounding_residue_is_not_signal(spark):
    lone = ratings_df(spark, [(7, 1, 0.1), (7, 2, 0.1), (7, 3, 0.1)])
    assert sim.adjusted_cosine(lone).count() == 0


def _brute_force(rows):
    users = {}
    for u, i, r in rows:
        users.setdefault(u, {})[i] = r
    x = {}
    for u, items in users.items():
        mean = sum(items.values()) / len(items)
        for i, r in items.items():
            x[(u, i)] = r - mean
    items = {i for _, i, _ in rows}
    norm = {i: math.sqrt(sum(v * v for (u, j), v in x.items() if j == i)) for i in items}
    out = {}
    for a in items:
        for b in items:
            if a == b or norm[a] < 1e-12 or norm[b] < 1e-12:
                continue
            common = [u for u in users if a in users[u] and b in users[u]]
            if common:
                dot = sum(x[(u, a)] * x[(u, b)] for u in common)
                out[(a, b)] = round(dot / (norm[a] * norm[b]), 9)
    return out


@pytest.mark.parametrize("block_rows", [1, 2, 3, 1024])
def test_blocked_pairs_match_brute_force(spark, block_rows):
    # A heavy user (1) rating everything, split into blocks, plus light users.
    rows = [(1, i, (i * 7) % 5 + 0.5) for i in range(1, 12)]
    rows += [(2, 1, 4.0), (2, 3, 2.0), (2, 5, 5.0), (3, 2, 1.0), (3, 3, 4.5), (4, 11, 3.0)]
    got = {(r[0], r[1]): r[2] for r in sim.adjusted_cosine(ratings_df(spark, rows), block_rows).collect()}
    want = _brute_force(rows)
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-9)


def test_co_rated_pairs_counts(spark):
    pairs = {(r[0], r[1]): (r[2], r[3]) for r in sim.co_rated_pairs(ratings_df(spark, NORMS), 2).collect()}
    assert pairs[(1, 3)][1] == 3
    assert pairs[(1, 6)] == (pytest.approx(0.0), 1)
    assert all(a < b for a, b in pairs)


def test_shift_invariance(spark):
    shifted = [(u, i, r + (2.5 if u == 3 else 0.0)) for u, i, r in NORMS]
    a = {(r[0], r[1]): r[2] for r in sim.adjusted_cosine(ratings_df(spark, NORMS)).collect()}
    b = {(r[0], r[1]): r[2] for r in sim.adjusted_cosine(ratings_df(spark, shifted)).collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key], abs=1e-8)


def test_lists_sorted_and_bounded(spark):
    rows = [(u, i, float((u * i) % 5)) for u in range(1, 30) for i in range(1, 15) if (u + i) % 3]
    model = as_lists(sim.train_neighbor_lists(ratings_df(spark, rows), model_size=4))
    for lst in model.values():
        assert 1 <= len(lst) <= 4
        assert all(0 < s <= 1 for _, s in lst)
        assert lst == sorted(lst, key=lambda e: (e[1], e[0]), reverse=True)
