"""Hand-worked cases for the operators, on small rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from scorewright.functions.names import clean_name, stored_order
from scorewright.functions.scalar import positive_part, ratio
from scorewright.operators import evaluate as ev
from scorewright.operators.aggregate import category_shares, spec_statistics
from scorewright.operators.encode import codes_of, factorize, fit_many
from scorewright.operators.frame import FeatureFrame
from scorewright.operators.impute import apply_fills, exact_medians, fit_median_fills, smallest_modes
from scorewright.operators.join import DuplicateKeyError, validated_left_join
from scorewright.operators.sample import largest_remainder, stratified_folds, stratified_split, undersample

INF = float("inf")


def test_ratio_follows_ieee(spark):
    df = spark.createDataFrame([(6.0, 3.0), (1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got == [2.0, INF, -INF, None, None]


def test_positive_part_zeroes_negatives_and_nulls(spark):
    df = spark.createDataFrame([(5,), (-3,), (None,)], "x long")
    assert [r[0] for r in df.select(positive_part("x")).collect()] == [5, 0, 0]


def test_group_statistics(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, None), (2, None)], "k long, x double")
    named = spec_statistics(df, {"x": ["min", "max", "mean", "sum", "var", "size", "nunique"]}, "P_")
    out = {r["k"]: r for r in FeatureFrame.from_aggregate(df, "k", named).wide().collect()}
    assert [out[1][f"P_x_{s}"] for s in ["MIN", "MAX", "MEAN", "SUM", "VAR", "SIZE", "NUNIQUE"]] == [1.0, 3.0, 2.0, 4.0, 2.0, 3, 2]
    assert out[2]["P_x_SUM"] == 0.0 and out[2]["P_x_SIZE"] == 1
    assert out[2]["P_x_MIN"] is None and out[2]["P_x_MEAN"] is None and out[2]["P_x_VAR"] is None


def test_segment_sum_is_null_only_without_segment_rows(spark):
    df = spark.createDataFrame([(1, "Active", None)], "k long, s string, x double")
    named = spec_statistics(df, {"x": ["sum"]}, "A_", where=F.col("s") == "Active")
    named += spec_statistics(df, {"x": ["sum"]}, "C_", where=F.col("s") == "Closed")
    row = FeatureFrame.from_aggregate(df, "k", named).wide().collect()[0]
    assert row["A_x_SUM"] == 0.0 and row["C_x_SUM"] is None


def test_shares_count_nulls_as_a_level(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (1, None)], "k long, c string")
    row = FeatureFrame.from_aggregate(df, "k", category_shares({"c": ["a", "b"]}, "P_")).wide().collect()[0]
    assert (row["P_c_a_MEAN"], row["P_c_b_MEAN"], row["P_c_nan_MEAN"]) == (0.5, 0.25, 0.25)


def test_first_appearance_codes(spark):
    df = spark.createDataFrame([(0, "M"), (2, "F"), (3, None), (4, "M")], "index long, g string")
    codes = codes_of(fit_many([("t", df, ["g"], "index")])["t"])["g"]
    assert [r[0] for r in df.orderBy("index").select(factorize("g", codes)).collect()] == [0, 1, -1, 0]


def test_median_fill_uses_finite_train_values_only(spark):
    train = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, INF, None])], "k long, x double")
    test = spark.createDataFrame([(10, None), (11, 100.0)], "k long, x double")
    frame = FeatureFrame.from_columns("k", [F.col("k")], [("x", F.col("x"))], train)
    fills = fit_median_fills(frame, ["x"])
    assert fills == {"x": 2.5}
    tframe = FeatureFrame.from_columns("k", [F.col("k")], [("x", F.col("x"))], test)
    got = sorted(r[1] for r in apply_fills(tframe, fills).wide().collect())
    assert got == [2.5, 100.0]


def test_exact_median_with_bracketing_matches_sort(spark):
    values = [((i * 7919) % 1000) / 7.0 for i in range(2001)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    got = exact_medians(df, "g", "v", accuracy=500).collect()[0]["median"]
    assert got == sorted(values)[1000]
    even = spark.createDataFrame([("g", v) for v in values[:2000]], "g string, v double")
    s = sorted(values[:2000])
    assert exact_medians(even, "g", "v", accuracy=500).collect()[0]["median"] == (s[999] + s[1000]) / 2


def test_smallest_mode(spark):
    df = spark.createDataFrame([("g", v) for v in [2.0, 2.0, 1.0, 1.0, 3.0]], "g string, v double")
    assert smallest_modes(df, "g", "v").collect()[0]["mode"] == 1.0


def test_validated_join_rejects_repeated_keys(spark):
    left = spark.createDataFrame([(1,), (2,)], "k long")
    right = spark.createDataFrame([(1, 1.0), (1, 2.0)], "k long, x double")
    with pytest.raises(DuplicateKeyError):
        validated_left_join(left, right, "k")


def test_name_rules():
    assert [clean_name(n) for n in ["T_a / b", "T_x: y", "T_(p+q)"]] == ["T_a__b", "T_x_y", "T_pq"]
    assert stored_order(["b", "TARGET", "A", "index", "SK_ID_CURR"]) == ["SK_ID_CURR", "index", "TARGET", "A", "b"]


def _classes(spark, neg=90, pos=10):
    rows = [(i, 0) for i in range(neg)] + [(neg + i, 1) for i in range(pos)]
    return spark.createDataFrame(rows, "k long, y long")


def test_split_sizes_and_stability(spark):
    df = _classes(spark)
    parts = stratified_split(df, "y", "k")
    counts = {(r["y"], r["part"]): r["count"] for r in parts.groupBy("y", "part").count().collect()}
    assert counts == {(0, "train"): 63, (1, "train"): 7, (0, "test"): 27, (1, "test"): 3}
    again = stratified_split(df.repartition(7), "y", "k")
    assert sorted(parts.collect()) == sorted(again.collect())


def test_largest_remainder_reaches_total():
    assert largest_remainder({0: 90, 1: 10}, 30) == {0: 27, 1: 3}
    assert sum(largest_remainder({0: 5, 1: 3, 2: 3}, 4).values()) == 4


def test_folds_and_undersampling(spark):
    df = _classes(spark)
    folds = stratified_folds(df, "y", "k")
    sizes = {}
    for r in folds.groupBy("y", "fold").count().collect():
        sizes.setdefault(r["y"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and sum(v) == n for v, n in [(sizes[0], 90), (sizes[1], 10)])
    kept = {r["y"]: r["count"] for r in undersample(df, "y", "k").groupBy("y").count().collect()}
    assert kept == {0: 10, 1: 10}


@pytest.fixture
def scored(spark):
    return spark.createDataFrame(
        [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.6), (1, 0.8)], "TARGET long, score double"
    )


def test_confusion_and_metrics(scored):
    c = ev.confusion_counts(ev.threshold_cut(scored, "score", 0.5)).collect()[0]
    assert (c.tn, c.fp, c.fn, c.tp) == (2, 1, 1, 1)
    tp, fp, fn, tn = (F.lit(float(x)) for x in (1, 1, 1, 2))
    row = scored.limit(1).select(
        ev.cost(fp, fn).alias("cost"), ev.precision(tp, fp).alias("p"), ev.recall(tp, fn).alias("r"),
        ev.fbeta(tp, fp, fn).alias("f"), ev.accuracy(tp, tn, F.lit(5.0)).alias("a"),
    ).collect()[0]
    assert (row.cost, row.p, row.r, row.f, row.a) == (11.0, 0.5, 0.5, 0.5, 0.6)


def test_auc_counts_ties_half(scored):
    row = ev.roc_auc(scored).collect()[0]
    assert (row.auc, row.n_pos, row.n_neg) == (0.75, 2, 3)
    assert abs(ev.binned_roc_auc(scored).collect()[0].auc - 0.75) <= 0.005


def test_sweep_and_best_threshold(scored):
    curve = {round(r.threshold * 99): r for r in ev.threshold_sweep(scored).collect()}
    assert len(curve) == 100
    top = curve[99]
    assert (top.precision, top.recall, top.fbeta_score, top.cost) == (1.0, 0.0, 0.0, 1.0)
    recalls = [curve[i].recall for i in range(100)]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))
    best = ev.best_threshold(ev.threshold_sweep(scored)).collect()[0]
    assert best.threshold == 10 / 99
    assert math.isclose(best.fbeta_score, 11 / 12) and math.isclose(best.cost, 0.1)
