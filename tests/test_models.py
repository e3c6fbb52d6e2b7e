"""Small matrices with known answers, and searches on a planted signal."""

import random

import pytest

from scorewright.operators import search
from scorewright.operators.frame import FeatureFrame
from scorewright.operators.impute import apply_fills, fit_median_fills
from scorewright.plans.bureau import bureau_frame
from scorewright.plans.matrix import remaining_missing, split_parts
from scorewright.plans.scoring import threshold_sweep
from scorewright.sources.tables import read_table


def test_thresholds_are_exact_doubles(spark, sf0001):
    assert sorted(r.threshold for r in threshold_sweep(spark, sf0001).select("threshold").collect()) == [i / 99 for i in range(100)]


def test_status_levels_may_differ_in_case_only(spark, sf0001):
    bureau = read_table(spark, sf0001, "bureau").limit(1)
    credit = bureau.first().SK_ID_BUREAU
    months = spark.createDataFrame([(credit, -i, s) for i, s in enumerate(["C", "c", "1.5", None])], "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    rows = {r.feature: r.value for r in bureau_frame(bureau, months, numeric=False, segments=False, shares=False).long("bureau").collect()}
    assert rows == {f"BURO_STATUS_{s}_MEAN_MEAN": 0.25 for s in ("C", "c", "1.5", "nan")}


@pytest.fixture(scope="module")
def matrix(spark):
    rows = [(i, int(i % 4 == 0), float(i), None if i % 2 else 1.0, None) for i in range(400)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, _f0 long, _f1 double, _f2 double, _f3 double")
    return FeatureFrame(df, "SK_ID_CURR", [("_f0", "TARGET"), ("_f1", "n"), ("_f2", "gaps"), ("_f3", "empty")])


def test_parts_are_disjoint_and_filled_from_training_rows(matrix):
    tr, te = split_parts(matrix)
    a, b = ({r.SK_ID_CURR: r for r in f.wide().collect()} for f in (tr, te))
    assert not a.keys() & b.keys() and len(a) + len(b) == 400 and len(a) == 280
    assert tr.names == te.names == ["TARGET", "n", "gaps"]
    assert {r.gaps for r in [*a.values(), *b.values()]} == {1.0}
    assert sum(r.TARGET for r in a.values()) == 70


def test_audit_counts_cells_left_unfilled(matrix):
    fills = fit_median_fills(matrix, ["n", "gaps"])
    assert remaining_missing(apply_fills(matrix.keep(["n", "gaps"]), fills)).first().cells == 0
    assert remaining_missing(matrix.keep(["n", "gaps"])).first().cells == 200


def test_cross_validation_ranks_a_planted_signal(spark):
    from scorewright.operators.classify import assemble

    rnd = random.Random(1)
    rows = [(i, i % 2, i // 2 % 5, i % 2 + rnd.gauss(0, 0.5), rnd.random()) for i in range(600)]
    data = assemble(spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long, fold long, _f0 double, _f1 double"), ["_f0"]).cache()
    noise = assemble(spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long, fold long, _f0 double, _f1 double"), ["_f1"]).cache()
    params = {"C": 1.0, "class_weight": None, "fit_intercept": True}
    (good,), (bad,) = search.cross_validate("logistic", [params], data), search.cross_validate("logistic", [params], noise)
    assert good["mean_auc"] > 0.85 and abs(bad["mean_auc"] - 0.5) < 0.1
    assert [n for _, n, _ in good["folds"]] == [120] * 5


def test_oversampled_training_rows_interpolate_all_features(spark):
    from scorewright.operators.classify import assemble
    from scorewright.plans.modeling import oversample

    rows = [(i, int(i < 10), float(i), 2.0 * i) for i in range(40)]
    data = assemble(spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long, _f0 double, _f1 double"), ["_f0", "_f1"])
    made = [r for r in oversample(data, [0]).collect() if r.SK_ID_CURR is None]
    assert len(made) == 20 and all(r.TARGET == 1 and 0 <= r.features[0] <= 9 for r in made)
    assert all(r.features[1] == pytest.approx(2 * r.features[0]) for r in made)


def test_boosting_grids_hold_every_distinct_setting():
    from scorewright.plans.modeling import boosted_candidates

    assert [len(boosted_candidates(f)) for f in ("boosted", "leaf_budget")] == [432, 144]


def test_gaps_and_infinities_are_filled_by_the_chosen_method(spark, sf0001):
    from pyspark.sql import functions as F

    from scorewright.operators.impute import filled, fit_fills
    from scorewright.plans.fills import impute_by_method

    inf = float("inf")
    cells = spark.createDataFrame([("a", v) for v in (1.0, 1.0, 2.0, 8.0, None, inf, float("nan"))] + [("empty", None)], "feature string, value double")
    fills = fit_fills(cells, "feature", "value")
    assert [tuple(r) for r in fills.collect()] == [("a", 3.0, 1.5, 1.0)]
    known = cells.join(fills, "feature")
    results = lambda **how: sorted(r[0] for r in known.select(filled("value", **how)).collect())
    assert results() == [1.0, 1.0, 1.5, 1.5, 1.5, 2.0, 8.0]
    assert results(infinite="none", missing="mean") == [1.0, 1.0, 2.0, 3.0, 3.0, 8.0, inf]
    assert results(infinite="mode", missing="mean") == [1.0, 1.0, 1.0, 2.0, 3.0, 3.0, 8.0]
    values = impute_by_method(spark, sf0001)
    bad = [F.col(c).isNull() | F.isnan(c) | (F.abs(F.col(c)) == inf) for c in ("mean_value", "median_value", "mode_value")]
    assert values.count() > 0 and values.where(bad[0] | bad[1] | bad[2]).isEmpty()
