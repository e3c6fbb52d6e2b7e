from scorewright.operators.encode import fit_many, string_columns
from scorewright.plans.credit_card import card_frame


def test_statuses_that_differ_only_in_case_share_a_level(spark):
    # Made-up statements: one status in three spellings, a missing one and one spelled like it.
    statuses = ["Active", "ACTIVE", "active", None, "nan", "Signed "]
    cc = spark.createDataFrame([(1, 7, s) for s in statuses], "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_STATUS string")
    fitted = fit_many([("cards", cc, string_columns(cc), None)])["cards"]
    for frame in (card_frame(cc), card_frame(cc, fitted=fitted)):
        row = {r.feature: r.value for r in frame.long().collect()}
        means = {n: v for n, v in row.items() if n.endswith("_MEAN")}
        assert means == {"CC_NAME_CONTRACT_STATUS_ACTIVE_MEAN": 0.5, "CC_NAME_CONTRACT_STATUS_NAN_MEAN": 2 / 6, "CC_NAME_CONTRACT_STATUS_SIGNED _MEAN": 1 / 6}
        assert row["CC_NAME_CONTRACT_STATUS_ACTIVE_SUM"] == 3 and row["CC_COUNT"] == 6
        assert all(n == n.upper() for n in row)
