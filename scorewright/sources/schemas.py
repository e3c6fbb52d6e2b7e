"""Declared schemas of the eight credit tables.

Tables are always read under these schemas, never inferred, so a change in
the delivered files surfaces as an error instead of a silent type change.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

L, D, S = LongType(), DoubleType(), StringType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


_APPLICATION_FIELDS = [
    ("SK_ID_CURR", L), ("TARGET", L), ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S),
    ("FLAG_OWN_CAR", S), ("FLAG_OWN_REALTY", S), ("CNT_CHILDREN", L),
    ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D), ("AMT_ANNUITY", D), ("AMT_GOODS_PRICE", D),
    ("NAME_TYPE_SUITE", S), ("NAME_INCOME_TYPE", S), ("NAME_EDUCATION_TYPE", S),
    ("NAME_FAMILY_STATUS", S), ("NAME_HOUSING_TYPE", S), ("REGION_POPULATION_RELATIVE", D),
    ("DAYS_BIRTH", L), ("DAYS_EMPLOYED", L), ("DAYS_REGISTRATION", L), ("DAYS_ID_PUBLISH", L),
    ("OWN_CAR_AGE", D), ("OCCUPATION_TYPE", S), ("CNT_FAM_MEMBERS", D),
    ("REGION_RATING_CLIENT", L), ("WEEKDAY_APPR_PROCESS_START", S),
    ("HOUR_APPR_PROCESS_START", L), ("ORGANIZATION_TYPE", S), ("EXT_SOURCE_1", D),
    ("EXT_SOURCE_2", D), ("EXT_SOURCE_3", D), ("COMMONAREA_MODE", D), ("FLAG_DOCUMENT_3", L),
    ("AMT_REQ_CREDIT_BUREAU_YEAR", D),
]

APPLICATION_TRAIN = _schema(*_APPLICATION_FIELDS)
APPLICATION_TEST = _schema(*[f for f in _APPLICATION_FIELDS if f[0] != "TARGET"])

BUREAU = _schema(
    ("SK_ID_CURR", L), ("SK_ID_BUREAU", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
    ("DAYS_CREDIT", L), ("CREDIT_DAY_OVERDUE", L), ("DAYS_CREDIT_ENDDATE", L),
    ("DAYS_ENDDATE_FACT", L), ("AMT_CREDIT_MAX_OVERDUE", D), ("CNT_CREDIT_PROLONG", L),
    ("AMT_CREDIT_SUM", D), ("AMT_CREDIT_SUM_DEBT", D), ("AMT_CREDIT_SUM_LIMIT", D),
    ("AMT_CREDIT_SUM_OVERDUE", D), ("CREDIT_TYPE", S), ("DAYS_CREDIT_UPDATE", L),
    ("AMT_ANNUITY", D),
)

BUREAU_BALANCE = _schema(("SK_ID_BUREAU", L), ("MONTHS_BALANCE", L), ("STATUS", S))

PREVIOUS_APPLICATION = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S), ("AMT_ANNUITY", D),
    ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("AMT_DOWN_PAYMENT", D), ("AMT_GOODS_PRICE", D),
    ("WEEKDAY_APPR_PROCESS_START", S), ("HOUR_APPR_PROCESS_START", L),
    ("FLAG_LAST_APPL_PER_CONTRACT", S), ("NFLAG_LAST_APPL_IN_DAY", L),
    ("RATE_DOWN_PAYMENT", D), ("RATE_INTEREST_PRIMARY", D), ("NAME_CASH_LOAN_PURPOSE", S),
    ("NAME_CONTRACT_STATUS", S), ("DAYS_DECISION", L), ("NAME_PAYMENT_TYPE", S),
    ("CODE_REJECT_REASON", S), ("NAME_CLIENT_TYPE", S), ("NAME_GOODS_CATEGORY", S),
    ("NAME_PORTFOLIO", S), ("NAME_PRODUCT_TYPE", S), ("CHANNEL_TYPE", S),
    ("SELLERPLACE_AREA", L), ("NAME_SELLER_INDUSTRY", S), ("CNT_PAYMENT", L),
    ("NAME_YIELD_GROUP", S), ("PRODUCT_COMBINATION", S), ("DAYS_FIRST_DRAWING", L),
    ("DAYS_FIRST_DUE", L), ("DAYS_LAST_DUE_1ST_VERSION", L), ("DAYS_LAST_DUE", L),
    ("DAYS_TERMINATION", L), ("NFLAG_INSURED_ON_APPROVAL", L),
)

POS_CASH_BALANCE = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("CNT_INSTALMENT", D),
    ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
)

INSTALLMENTS_PAYMENTS = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", L),
    ("NUM_INSTALMENT_NUMBER", L), ("DAYS_INSTALMENT", L), ("DAYS_ENTRY_PAYMENT", L),
    ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
)

CREDIT_CARD_BALANCE = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("AMT_BALANCE", D),
    ("AMT_CREDIT_LIMIT_ACTUAL", D), ("AMT_DRAWINGS_ATM_CURRENT", D), ("AMT_DRAWINGS_CURRENT", D),
    ("AMT_DRAWINGS_POS_CURRENT", D), ("AMT_INST_MIN_REGULARITY", D), ("AMT_PAYMENT_CURRENT", D),
    ("AMT_PAYMENT_TOTAL_CURRENT", D), ("AMT_TOTAL_RECEIVABLE", D), ("CNT_DRAWINGS_CURRENT", L),
    ("CNT_INSTALMENT_MATURE_CUM", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
)

SCHEMAS: dict[str, StructType] = {
    "application_train": APPLICATION_TRAIN,
    "application_test": APPLICATION_TEST,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATION,
    "pos_cash_balance": POS_CASH_BALANCE,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "credit_card_balance": CREDIT_CARD_BALANCE,
}

TABLES = tuple(SCHEMAS)
