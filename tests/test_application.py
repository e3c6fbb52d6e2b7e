"""Applicant-table jobs against the stored file order read directly."""

import os

import pyarrow.parquet as pq

from scorewright.plans.application import applicant_row_index, application_core_features


def test_row_index_is_file_order(spark, sf001):
    got = {(r["table"], r["SK_ID_CURR"]): r["index"] for r in applicant_row_index(spark, sf001).collect()}
    for table, name in [("train", "application_train"), ("test", "application_test")]:
        ids = pq.read_table(os.path.join(sf001, f"{name}.parquet"), columns=["SK_ID_CURR"]).column(0).to_pylist()
        assert all(got[(table, k)] == i for i, k in enumerate(ids))


def test_core_features_codes_follow_first_appearance(spark, odd):
    pdf = pq.read_table(os.path.join(odd, "application_train.parquet")).to_pandas()
    pdf["index"] = range(len(pdf))
    kept = pdf[pdf["CODE_GENDER"] != "XNA"]
    got = {r["SK_ID_CURR"]: r for r in application_core_features(spark, odd).collect()}
    assert len(got) == len(kept)
    for col in ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]:
        order = list(dict.fromkeys(v for v in kept[col] if v is not None))
        for _, row in kept.iterrows():
            want = -1 if row[col] is None else order.index(row[col])
            assert got[row["SK_ID_CURR"]][col] == want
    for _, row in kept.iterrows():
        g = got[row["SK_ID_CURR"]]
        assert g["index"] == row["index"]
        assert g["DAYS_EMPLOYED"] == (None if row["DAYS_EMPLOYED"] == 365243 else row["DAYS_EMPLOYED"])
