import numpy as np
import pytest

from scorewright.operators import classify, search


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 5))
    rows = [(i, int(r[0] + r[1] ** 2 + rng.normal() > 1), i % 2, *map(float, r)) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long, fold long, a double, b double, c double, d double, e double")
    return classify.assemble(df.coalesce(1), list("abcde")).persist()


def test_candidates_of_one_forest_are_scored_apart(data):
    candidates = [{"n_estimators": n, "max_depth": d, "bootstrap": True, "min_samples_leaf": 1} for n in (1, 20) for d in (1, None)]
    trials = search.cross_validate("forest", candidates, data, folds=2)
    aucs = [t["mean_auc"] for t in trials]
    assert len(set(aucs)) == 4 and aucs[3] == max(aucs) > 0.75
    assert [t["folds"][0][1] for t in trials] == [200] * 4
