"""scorewright: credit default-risk feature engineering and scoring on Spark.

The library folds an applicant table and its child tables (external credit
history, earlier applications and their monthly balances and payments) into
one wide numeric row per applicant, prepares training sets (imputation,
stratified splits, class rebalancing), tunes MLlib classifiers and picks a
decision threshold under unequal error costs.

Layout:

* ``sources``   - declared schemas, table readers, CSV ingest and table sinks
* ``functions`` - column-level helpers (IEEE ratios, indicators, name cleaning)
* ``operators`` - generic DataFrame operators (aggregation, encoding, joins,
  imputation, sampling, evaluation, classifiers and search)
* ``plans``     - the credit-risk recipes built from the operators, and the
  jobs that run them over a folder of input tables
* ``streaming`` - incremental instalment features over arriving files
"""

__version__ = "0.1.0"
