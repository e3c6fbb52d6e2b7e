"""Credit-risk recipes built from the generic operators.

Each child-table module exposes a builder that turns DataFrames into a
``FeatureFrame`` keyed by ``SK_ID_CURR``, plus jobs that take
``(spark, folder)``, read the tables stored in that folder and return a
DataFrame.
"""
