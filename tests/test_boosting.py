"""Boosted trees against direct computation and planted signals."""

import numpy as np
import pytest

from scorewright.operators import boosting, classify, search
from scorewright.operators.boosting import BINS, Growth, Held, Rows, bin_limits, binned, boosted_trees, chance


def table(n=400, seed=1):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n), rng.integers(0, 5, n), np.ones(n), rng.normal(size=n)])
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 2)).astype(float)
    return x, np.where(rng.random(n) < 0.1, 1 - y, y)


def grown(x, y, **how):
    limits = bin_limits(x)
    return boosted_trees(Held(Rows(binned(x, limits), y, np.arange(len(y)), np.zeros(len(y)))), limits, Growth(**how))


def frame(spark, x, y, partitions):
    rows = [(i, int(t), i % 5, *map(float, r)) for i, (t, r) in enumerate(zip(y, x))]
    columns = [f"_f{j}" for j in range(x.shape[1])]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long, fold long, " + ", ".join(f"{c} double" for c in columns))
    return classify.assemble(df.repartition(partitions), columns)


def leaves(trees, x, k):
    return trees.leaf(x)[:, k]


def test_first_split_is_the_best_of_all():
    x, y = table(50)
    tree = grown(x, y, rounds=1, leaves=2, leaf_rows=5, l2=1.0)
    p = y.mean()

    def worth(inside):
        return (p - y[inside]).sum() ** 2 / (inside.sum() * p * (1 - p) + 1)

    gains = {}
    for j in range(x.shape[1]):
        for t in np.unique(x[:, j])[:-1]:
            lower = x[:, j] <= t
            if min(lower.sum(), (~lower).sum()) >= 5:
                gains[worth(lower) + worth(~lower)] = lower
    best = gains[max(gains)]
    split = leaves(tree, x, 0)
    assert len(set(split)) == 2
    assert (split == split[0]).tolist() == (best == best[0]).tolist()
    value = lambda inside: -0.1 * (p - y[inside]).sum() / (inside.sum() * p * (1 - p) + 1)
    margin = np.log(p / (1 - p)) + np.where(best, value(best), value(~best))
    assert tree.margin(x) == pytest.approx(margin, abs=1e-6)


def test_trees_keep_their_limits():
    x, y = table()
    trees = grown(x, y, rounds=20, leaves=7, leaf_rows=15, row_share=1.0)
    sizes = [np.unique(leaves(trees, x, k), return_counts=True)[1] for k in range(20)]
    assert max(len(s) for s in sizes) == 7 and min(s.min() for s in sizes) >= 15
    assert max(len(np.unique(leaves(grown(x, y, rounds=3, depth=2), x, k))) for k in range(3)) == 4


def test_a_budget_takes_the_most_useful_leaves_first():
    """Growing one leaf further never changes the splits before it."""
    x, y = table()
    parts = [leaves(grown(x, y, rounds=1, leaves=n), x, 0) for n in range(2, 12)]
    for small, large in zip(parts, parts[1:]):
        assert len(set(zip(small, large))) == len(set(large)) == len(set(small)) + 1


def test_penalties_shrink_the_trees():
    x, y = table()
    plain, heavy = grown(x, y, rounds=5, leaves=8), grown(x, y, rounds=5, leaves=8, l2=1000.0)
    assert np.ptp(heavy.margin(x)) < np.ptp(plain.margin(x)) / 3
    assert np.ptp(grown(x, y, rounds=5, leaves=8, l1=1e6).margin(x)) == 0
    assert np.ptp(grown(x, y, rounds=5, leaves=8, least_gain=1e6).margin(x)) == 0


def test_bins_keep_the_order_of_values():
    x, _ = table(5000)
    limits = bin_limits(x)
    bins = binned(x, limits)
    assert bins.max() < BINS and limits.shape == (4, BINS - 1)
    for j in range(4):
        order = np.argsort(x[:, j])
        assert (np.diff(bins[order, j].astype(int)) >= 0).all()
        assert (x[:, j] <= np.append(limits[j], np.inf)[bins[:, j]]).all()


def test_shares_of_rows_depend_on_row_and_round():
    draw = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    a, b = boosting.drawn(draw, 0.3, 1), boosting.drawn(draw, 0.3, 2)
    assert abs(a.mean() - 0.3) < 0.02 and abs((a & b).mean() - 0.09) < 0.02
    assert (boosting.drawn(draw[::-1], 0.3, 1)[::-1] == a).all()


@pytest.mark.parametrize("how", [{}, {"subsample": 0.7, "colsample_bytree": 0.5}])
def test_partitions_do_not_change_the_trees(spark, monkeypatch, how):
    x, y = table()
    setting = {"n_estimators": 12, "num_leaves": 6, **how}
    one = classify.fit("leaf_budget", setting, frame(spark, x, y, 3))
    monkeypatch.setattr(classify, "PARTITION_VALUES", 500)
    many = classify.fit("leaf_budget", setting, frame(spark, x, y, 4))
    assert many.fitted().margin(x) == pytest.approx(one.fitted().margin(x), abs=1e-9)


def test_stored_boosters_score_alike(spark, tmp_path):
    x, y = table()
    rows = frame(spark, x, y, 2)
    model = classify.fit("boosted", {"n_estimators": 10, "max_depth": 3}, rows)
    found = {r.SK_ID_CURR: r.probability for r in classify.predict(model, rows).collect()}
    assert [found[i] for i in range(len(x))] == pytest.approx(chance(model.fitted().margin(x)).tolist())
    columns = [f"_f{j}" for j in range(4)]
    classify.save_with_schema(model, columns, rows.select(columns).schema, str(tmp_path / "m"))
    again = classify.load_and_predict(spark, str(tmp_path / "m"), rows.select("SK_ID_CURR", "TARGET", *columns))
    assert {r.SK_ID_CURR: r.probability for r in again.collect()} == found


def test_searches_share_boosters_and_find_the_signal(spark):
    """An exclusive or, which no linear model finds."""
    x, y = table(600)
    data = frame(spark, x, y, 2).cache()
    settings = [{"n_estimators": n, "max_depth": 3, "learning_rate": 0.3} for n in (1, 30)]
    short, long = search.cross_validate("boosted", settings, data)
    (alone,) = search.cross_validate("boosted", settings[:1], data)
    assert short["mean_auc"] == pytest.approx(alone["mean_auc"]) and long["mean_auc"] > 0.85


def test_odd_tables(spark):
    x, y = table(40)
    assert np.ptp(grown(np.ones((40, 2)), y, rounds=3).margin(np.ones((40, 2)))) == 0
    assert np.isfinite(grown(x, np.zeros(40), rounds=3).margin(x)).all()
    with pytest.raises(ValueError, match="no rows"):
        classify.fit("boosted", {}, frame(spark, x, y, 1).where("false"))
