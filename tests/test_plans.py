"""Plan shape: native expressions only, one shuffle per child aggregation, pushed-down filters."""

from scorewright.plans.bureau import bureau_frame
from scorewright.plans.common import load
from scorewright.plans.installments import installment_frame
from scorewright.plans.previous import approved_previous


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_instalment_features_shuffle_once_without_python(spark, sf001):
    plan = _plan(installment_frame(load(spark, sf001, "installments_payments")).df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The distinct count adds one exchange on (applicant, version); everything else is partially aggregated.
    assert plan.count("Exchange hashpartitioning") <= 2


def test_bureau_features_aggregate_months_before_applicants(spark, sf001):
    frame = bureau_frame(load(spark, sf001, "bureau"), load(spark, sf001, "bureau_balance"))
    plan = _plan(frame.df)
    assert "PythonUDF" not in plan
    assert plan.count("HashAggregate") >= 4  # partial and final, per credit and per applicant


def test_segment_filter_reaches_the_scan(spark, sf001):
    plan = _plan(approved_previous(spark, sf001))
    assert "PushedFilters: [IsNotNull(NAME_CONTRACT_STATUS), EqualTo(NAME_CONTRACT_STATUS,Approved)]" in plan
    assert "ReadSchema: struct<SK_ID_PREV:bigint,SK_ID_CURR:bigint,NAME_CONTRACT_STATUS:string>" in plan
