"""Models fitted side by side against models fitted one by one."""

import numpy as np
import pytest

from scorewright.operators import classify


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 4)) * [1, 50, 0.1, 0] + [0, 300, 0, 7]
    y = rng.random(600) < 1 / (1 + np.exp(-(x[:, 0] + (x[:, 1] - 300) / 40 - 1)))
    rows = [(i, int(t), i % 2, *map(float, r)) for i, (t, r) in enumerate(zip(y, x))]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long, fold long, a double, b double, c double, d double")
    return classify.assemble(df.repartition(20), ["a", "b", "c", "d"]).persist()


def test_sequential_search_takes_the_most_promising_of_the_pool_each_time(spark, monkeypatch):
    """Scoring ahead changes nothing: each candidate follows from the scores before it."""
    from scorewright.operators import search

    space, calls = {"x": ("uniform", 0.0, 1.0), "kind": ("choice", ["a", "b"])}, []

    def scores(family, candidates, *args, **kwargs):
        calls.append(len(candidates))
        return [{"params": c, "mean_auc": 0.9 - (c["x"] - 0.3) ** 2 - 0.1 * (c["kind"] == "b")} for c in candidates]

    monkeypatch.setattr(search, "cross_validate", scores)
    monkeypatch.setattr(search, "prepare_folds", lambda *a: None)
    monkeypatch.setattr(search, "release_folds", lambda *a: None)
    ahead = search.bayes_search("logistic", space, None, 30)
    assert sum(calls) >= 30 and len(calls) < 15
    monkeypatch.setattr(search, "AHEAD", (1, 1))
    assert search.bayes_search("logistic", space, None, 30) == ahead
    assert max(t["mean_auc"] for t in ahead) > 0.899 and len({str(t["params"]) for t in ahead}) == 30


def test_small_training_sets_take_few_tasks(spark, data):
    from scorewright.operators.search import logistic_folds

    spark.sparkContext.setJobGroup("folds", "training sets of a small table")
    try:
        rows, sizes = logistic_folds(data.coalesce(4), 5)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("folds") for s in status.getJobInfo(job).stageIds]
    assert rows.count() and all(sizes)
    # A shuffle has 8 partitions here; five training sets would have 40.
    assert 0 < max(s.numTasks for s in stages if s) <= 20
