import math

import numpy as np
import pytest

from scorewright.operators.drift import distribution_shift
from scorewright.plans import matrix
from scorewright.plans.application import application_frame


def test_shift_equals_a_direct_comparison(spark):
    rng = np.random.default_rng(5)
    parts = {
        "moved": (rng.normal(size=500), rng.normal(0.4, 1.2, 300)), "steps": (rng.integers(0, 4, 400) * 1.0, rng.integers(0, 3, 50) * 1.0),
        "flag": (np.r_[np.ones(30), np.zeros(70)], np.r_[np.ones(5), np.zeros(5)]), "same": (np.arange(9.0), np.tile(np.arange(9.0), 3)), "apart": (np.zeros(4), np.ones(7)),
    }
    table = lambda side: spark.createDataFrame([(n, float(v)) for n, p in parts.items() for v in p[side]] + [("moved", None)], "feature string, value double")
    for ranges in (100, 3):
        got = {r.feature: r for r in distribution_shift(table(0), table(1), ranges).collect()}
        for name, (a, b) in parts.items():
            want = max(abs((a <= v).mean() - (b <= v).mean()) for v in np.r_[a, b])
            assert got[name].ks == pytest.approx(want, abs=1e-9)
            assert (got[name].before_mean, got[name].after_mean) == (pytest.approx(a.mean()), pytest.approx(b.mean()))
    assert got["same"].ks == 0 and got["apart"].ks == 1 and got["flag"].ks == pytest.approx(0.2)


def test_new_applicants_carry_the_labelled_tables_codes(spark, monkeypatch):
    # Made-up applicants: the new table starts with the other gender and has a value unseen before.
    app = "index long, SK_ID_CURR long, CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string, DAYS_EMPLOYED long, DAYS_BIRTH long, AMT_INCOME_TOTAL double, AMT_CREDIT double, CNT_FAM_MEMBERS double, AMT_ANNUITY double"
    person = lambda i, gender: (i, i, gender, "Y", "N", -1, -9000, 1.0, 1.0, 1.0, 1.0)
    inputs = {"application_train": spark.createDataFrame([person(0, "F"), person(1, "M")], app), "application_test": spark.createDataFrame([person(0, "M"), person(1, "F"), person(2, "X")], app)}
    monkeypatch.setattr(matrix, "child_frames", lambda *a: [])
    monkeypatch.setattr(matrix, "CHILD_TABLES", [])
    codes = lambda **how: [r.CODE_GENDER for r in matrix.feature_frames(inputs, **how)["test"].keep(["CODE_GENDER"]).wide().orderBy("SK_ID_CURR").collect()]
    assert codes() == [0, 1, 2] and codes(labelled_codes=True) == [1, 0, -1]
    assert "CODE_GENDER" in application_frame(inputs["application_train"]).names
