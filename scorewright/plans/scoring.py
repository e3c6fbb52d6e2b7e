"""Evaluation jobs on the ready-made stand-in score (1 - EXT_SOURCE_2).

They exercise the evaluation operators on data that grows with the
applicant table; the model jobs apply the same operators to classifier
probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import evaluate as ev
from scorewright.operators.sample import stratified_folds, stratified_split
from scorewright.plans.application import drop_placeholder_gender
from scorewright.plans.common import KEY, LABEL, load, stand_in_scores


def _cut(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    return ev.threshold_cut(stand_in_scores(spark, folder), "score", threshold)


def threshold_cut(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Hard predictions of the stand-in score at ``threshold`` (score >= t)."""
    return _cut(spark, folder, threshold).select(KEY, LABEL, "score", "predicted")


def confusion_counts(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp of the stand-in score cut at ``threshold``."""
    return ev.confusion_counts(_cut(spark, folder, threshold))


def business_cost(spark: SparkSession, folder: str, threshold: float = 0.5, fp_cost: int = 1, fn_cost: int = 10) -> DataFrame:
    """False positives, false negatives and their weighted cost."""
    c = ev.confusion_counts(_cut(spark, folder, threshold))
    return c.select("fp", "fn", ev.cost(F.col("fp"), F.col("fn"), fp_cost, fn_cost).cast("long").alias("cost"))


def fbeta_score(spark: SparkSession, folder: str, threshold: float = 0.5, beta_squared: float = 10.0) -> DataFrame:
    """Recall-weighted F-score at ``threshold``."""
    c = ev.confusion_counts(_cut(spark, folder, threshold))
    return c.select(ev.fbeta(F.col("tp"), F.col("fp"), F.col("fn"), beta_squared).alias("fbeta"))


def precision_recall(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Precision and recall at ``threshold``, 1 where undefined."""
    c = ev.confusion_counts(_cut(spark, folder, threshold))
    tp, fp, fn = (F.col(x).cast("double") for x in ("tp", "fp", "fn"))
    return c.select(ev.precision(tp, fp).alias("precision"), ev.recall(tp, fn).alias("recall"))


def accuracy(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Share of correct hard predictions and the row count."""
    c = ev.confusion_counts(_cut(spark, folder, threshold))
    n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return c.select(ev.accuracy(F.col("tp"), F.col("tn"), n).cast("double").alias("accuracy"), n.alias("n"))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the stand-in score."""
    return ev.roc_auc(stand_in_scores(spark, folder))


def binned_roc_auc(spark: SparkSession, folder: str, bins: int = 1000) -> DataFrame:
    """ROC AUC of the stand-in score on a curve of about ``bins`` points."""
    return ev.binned_roc_auc(stand_in_scores(spark, folder), bins=bins)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the stand-in score at 100 thresholds i / 99."""
    return ev.threshold_sweep(stand_in_scores(spark, folder))


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The sweep threshold with the highest F-beta score."""
    return ev.best_threshold(ev.threshold_sweep(stand_in_scores(spark, folder)))


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Train, held-out and fold AUC and accuracy of the stand-in score.

    Parts come from the stratified split of the labelled applicants, folds
    from the stratified folds of the train part.
    """
    app = drop_placeholder_gender(load(spark, folder, "application_train")).select(KEY, LABEL, "EXT_SOURCE_2")
    parts = stratified_split(app, LABEL, KEY)
    train = stratified_folds(parts.where(F.col("part") == "train"), LABEL, KEY)
    scored_train = train.where(F.col("EXT_SOURCE_2").isNotNull()).withColumn("score", 1.0 - F.col("EXT_SOURCE_2"))
    scored_test = (
        parts.where((F.col("part") == "test") & F.col("EXT_SOURCE_2").isNotNull())
        .withColumn("score", 1.0 - F.col("EXT_SOURCE_2"))
    )

    # Every row appears once per group it is evaluated in: its part, and for
    # train rows also its fold.
    groups = scored_train.select(F.lit("train").alias("g"), LABEL, "score").unionByName(
        scored_test.select(F.lit("test").alias("g"), LABEL, "score")
    ).unionByName(scored_train.select(F.concat(F.lit("fold"), F.col("fold")).alias("g"), LABEL, "score"))
    aucs = ev.roc_auc(groups, by="g").select("g", "auc")
    hits = groups.groupBy("g").agg(F.avg(((F.col("score") > 0.5).cast("long") == F.col(LABEL)).cast("double")).alias("acc"))
    per_group = aucs.join(hits, "g", "full")

    def pick(metric: str, group: str):
        return F.max(F.when(F.col("g") == group, F.col(metric)))

    fold_mean = sum(pick("auc", f"fold{k}") for k in range(5)) / F.lit(5.0)
    return per_group.agg(
        pick("auc", "train").alias("auc_train"),
        pick("auc", "test").alias("auc_test"),
        fold_mean.alias("auc_test_cv"),
        pick("acc", "train").alias("accuracy_train"),
        pick("acc", "test").alias("accuracy_test"),
    )


# Reference queries (standard SQL over the input tables).

_SCORES = """
scores AS (SELECT SK_ID_CURR, TARGET, 1.0 - EXT_SOURCE_2 AS score FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL),
cut AS (SELECT *, CAST(score >= 0.5 AS BIGINT) AS predicted FROM scores),
cm AS (SELECT CAST(count(*) FILTER (WHERE TARGET <> 1 AND predicted = 0) AS BIGINT) AS tn,
              CAST(count(*) FILTER (WHERE TARGET <> 1 AND predicted = 1) AS BIGINT) AS fp,
              CAST(count(*) FILTER (WHERE TARGET = 1 AND predicted = 0) AS BIGINT) AS fn,
              CAST(count(*) FILTER (WHERE TARGET = 1 AND predicted = 1) AS BIGINT) AS tp FROM cut)"""


def _f(expr: str, name: str) -> str:
    return f"CAST({expr} AS DOUBLE) AS {name}"


THRESHOLD_CUT_SQL = f"WITH {_SCORES} SELECT SK_ID_CURR, TARGET, {_f('score', 'score')}, predicted FROM cut"
CONFUSION_COUNTS_SQL = f"WITH {_SCORES} SELECT tn, fp, fn, tp FROM cm"
BUSINESS_COST_SQL = f"WITH {_SCORES} SELECT fp, fn, CAST(fp + 10 * fn AS BIGINT) AS cost FROM cm"
FBETA_SCORE_SQL = (
    f"WITH {_SCORES} SELECT {_f('CASE WHEN 11.0 * tp + 10.0 * fn + fp > 0 THEN 11.0 * tp / (11.0 * tp + 10.0 * fn + fp) ELSE 0.0 END', 'fbeta')} FROM cm"
)
PRECISION_RECALL_SQL = (
    f"WITH {_SCORES} SELECT {_f('CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 1.0 END', 'precision')}, "
    f"{_f('CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 1.0 END', 'recall')} FROM cm"
)
ACCURACY_SQL = (
    f"WITH {_SCORES} SELECT {_f('CAST(tp + tn AS DOUBLE) / (tp + tn + fp + fn)', 'accuracy')}, "
    f"CAST(tp + tn + fp + fn AS BIGINT) AS n FROM cm"
)
# Exact AUC by rank sum: every positive scores 1 per lower negative, 1/2 per tie.
ROC_AUC_SQL = f"""
WITH {_SCORES},
per_score AS (SELECT score, count(*) FILTER (WHERE TARGET = 1) AS p, count(*) FILTER (WHERE TARGET = 0) AS n
              FROM scores GROUP BY score),
ranked AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
           FROM per_score),
t AS (SELECT sum(p * (below + 0.5 * n)) AS u, sum(p) AS np, sum(n) AS nn FROM ranked)
SELECT {_f('CASE WHEN np > 0 AND nn > 0 THEN u / (CAST(np AS DOUBLE) * nn) END', 'auc')},
       CAST(coalesce(np, 0) AS BIGINT) AS n_pos, CAST(coalesce(nn, 0) AS BIGINT) AS n_neg FROM t
"""
THRESHOLD_SWEEP_SQL = f"""
WITH {_SCORES},
th AS (SELECT i, CAST(i AS DOUBLE) / 99.0 AS threshold FROM range(100) t(i)),
c AS (
  SELECT th.threshold,
         CAST(count(*) FILTER (WHERE s.TARGET = 1 AND s.score >= th.threshold) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE s.TARGET <> 1 AND s.score >= th.threshold) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE s.TARGET = 1 AND s.score < th.threshold) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE s.TARGET <> 1 AND s.score < th.threshold) AS DOUBLE) AS tn
  FROM th LEFT JOIN scores s ON true GROUP BY th.threshold
),
m AS (SELECT *, fp + 10 * fn AS raw_cost FROM c)
SELECT {_f('threshold', 'threshold')},
       {_f('CASE WHEN 11 * tp + 10 * fn + fp > 0 THEN 11 * tp / (11 * tp + 10 * fn + fp) ELSE 0.0 END', 'fbeta_score')},
       {_f('CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1.0 END', 'precision')},
       {_f('CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 1.0 END', 'recall')},
       {_f('CASE WHEN max(raw_cost) OVER () > 0 THEN raw_cost / max(raw_cost) OVER () ELSE 0.0 END', 'cost')},
       {_f('(tp + tn) / (tp + tn + fp + fn)', 'accuracy')}
FROM m
"""
BEST_THRESHOLD_SQL = f"SELECT * FROM ({THRESHOLD_SWEEP_SQL}) AS s ORDER BY fbeta_score DESC, threshold ASC LIMIT 1"
