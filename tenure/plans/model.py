"""Churn model jobs: features, guard, scaling, split, fit, evaluation and scoring.

All model jobs share one preparation: the feature table of the scope and
its seeded stratified split, each written once as a reliable checkpoint
(they feed the class counts, the guard, the scaler, the levels, the fit and
the scoring, and a lost executor must not send all of them back to the raw
tables), a population scaler fitted on all rows, and the place of each row's
segment values among the observed ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.operators import features as feat
from tenure.operators import model as ops
from tenure.operators.scope import Scoped, apply_scope
from tenure.plans.scoping import SCOPE_CTES
from tenure.schema import Scope, Tables
from tenure.sources.csv_files import read_csv_table, write_csv
from tenure.sources.parquet import read_tables
from tenure.sources.workspace import cut_lineage, new_run_dir

_FEATURES = (
    "WITH "
    + SCOPE_CTES
    + """,
rfm AS (
  SELECT customer_id, CAST((SELECT as_of FROM r) - max(order_date) AS INTEGER) AS recency,
         count(*) AS frequency, coalesce(sum(gmv), 0) AS monetary, avg(discount_pct) AS avg_discount
  FROM so GROUP BY customer_id
),
sf AS (
  SELECT customer_id,
         count(*) FILTER (WHERE session_date >= (SELECT as_of FROM r) - 30) AS sessions_30,
         coalesce(sum(minutes), 0) AS minutes_30
  FROM ss GROUP BY customer_id
),
ft AS (
  SELECT sc.customer_id,
         CASE WHEN coalesce(rfm.recency, 9999) > 60 THEN 1 ELSE 0 END AS churn_label,
         sc.city_tier, sc.acq_channel, sc.age,
         CAST(coalesce(rfm.recency, 9999) AS INTEGER) AS recency,
         CAST(coalesce(rfm.frequency, 0) AS BIGINT) AS frequency,
         CAST(coalesce(rfm.monetary, 0) AS DECIMAL(22,2)) AS monetary,
         CAST(coalesce(rfm.avg_discount, 0) AS DOUBLE) AS avg_discount,
         CAST(coalesce(sf.sessions_30, 0) AS BIGINT) AS sessions_30,
         CAST(coalesce(sf.minutes_30, 0) AS DECIMAL(18,2)) AS minutes_30
  FROM sc LEFT JOIN rfm USING (customer_id) LEFT JOIN sf USING (customer_id)
)
"""
)

FEATURE_TABLE_SQL = _FEATURES + "SELECT * FROM ft"

TRAINING_GUARD_SQL = (
    _FEATURES
    + """
SELECT count(*) AS n_rows, count(DISTINCT churn_label) AS n_classes,
       (SELECT count(*) FROM so) > 0 AS has_orders,
       (SELECT count(*) FROM so) > 0 AND count(DISTINCT churn_label) = 2 AND count(*) >= 50 AS trainable
FROM ft
"""
)

_Z = ", ".join(
    f"CASE WHEN stddev_pop(x_{c}) OVER () > 0 THEN (x_{c} - avg(x_{c}) OVER ()) / stddev_pop(x_{c}) OVER () "
    f"ELSE 0.0 END AS z_{c}"
    for c in feat.NUMERIC_FEATURES
)

STANDARDIZE_SQL = (
    _FEATURES
    + ", imp AS (SELECT customer_id, churn_label, "
    + "coalesce(CAST(age AS DOUBLE), (SELECT avg(age) FROM ft)) AS x_age, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS x_{c}" for c in feat.NUMERIC_FEATURES[1:])
    + " FROM ft) SELECT customer_id, churn_label, "
    + _Z
    + " FROM imp"
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("churn_label", T.IntegerType()),
        T.StructField("churn_score", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class Prepared:
    """The shared preparation of one scope."""

    scoped: Scoped
    features: DataFrame  # feature_table rows with is_test, lineage cut
    design: DataFrame  # features plus z columns and the index of each segment value
    feature_columns: tuple[str, ...]  # numeric design columns, in feature order
    categories: tuple[tuple[str, int], ...]  # index columns and their numbers of levels
    feature_names: tuple[str, ...]  # reported names, in feature order
    trainable: bool


def prepare(
    spark: SparkSession,
    data_dir: str,
    scope: Scope | None = None,
    exclude: tuple[str, ...] = (),
    tables: Tables | None = None,
) -> Prepared:
    """Feature table, split, scaler and indicators of a scope.

    ``exclude`` names features to leave out of the model, such as
    ``("z_recency",)``: the label is recency over 60 days, so a model
    without recency shows how much the other features carry. ``tables``
    replaces the Parquet tables of ``data_dir`` when given.
    """
    scoped = apply_scope(tables or read_tables(spark, data_dir), scope)
    features = cut_lineage(feat.feature_table(scoped))
    split = cut_lineage(feat.stratified_split(features))
    guard = feat.training_guard(split, scoped).first()
    imputed = feat.impute_age(split)
    scaled = feat.standardize(imputed, feat.fit_scaler(imputed))
    z = tuple(c for c in (f"z_{c}" for c in feat.NUMERIC_FEATURES) if c not in exclude)
    levels = {c: [v for v in feat.category_levels(split, c)[1:] if f"{c}_{v}" not in exclude] for c in feat.CATEGORICAL_FEATURES}
    levels = {c: values for c, values in levels.items() if values}
    return Prepared(
        scoped,
        split,
        feat.index_levels(scaled, levels) if levels else scaled,
        z,
        tuple((f"{c}_index", len(values)) for c, values in levels.items()),
        z + tuple(f"{c}_{v}" for c, values in levels.items() for v in values),
        bool(guard["trainable"]),
    )


def fit_model(p: Prepared) -> ops.ChurnModel:
    train = p.design.where(~F.col("is_test"))
    return ops.fit_churn_model(train, p.feature_columns, p.feature_names, categories=p.categories)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model row per scoped customer row."""
    return feat.feature_table(apply_scope(read_tables(spark, data_dir)))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with tier and channel replaced by indicators."""
    encoded, _, _ = feat.one_hot(feature_table(spark, data_dir))
    return encoded


def training_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the churn model may be trained on the default scope."""
    scoped = apply_scope(read_tables(spark, data_dir))
    return feat.training_guard(feat.feature_table(scoped), scoped)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the seven numeric features."""
    features = feature_table(spark, data_dir)
    imputed = feat.impute_age(features)
    scaled = feat.standardize(imputed, feat.fit_scaler(imputed))
    return scaled.select("customer_id", "churn_label", *[f"z_{c}" for c in feat.NUMERIC_FEATURES])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded, class-proportional holdout of a quarter of the feature rows."""
    return feat.stratified_split(feature_table(spark, data_dir)).select("customer_id", "churn_label", "is_test")


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def fit_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted weights, one row per feature plus the intercept; no rows when untrainable.

    The split is written next to the weights, so the fit can be checked.
    """
    p = prepare(spark, data_dir)
    if not p.trainable:
        return _empty(spark, "feature string, coef double")
    model = fit_model(p)
    run_dir = new_run_dir(spark, "fit_churn_model")
    p.features.write.parquet(f"{run_dir}/split")
    coefficients = model.coefficients(spark)
    coefficients.coalesce(1).write.parquet(f"{run_dir}/coefficients")
    return spark.read.parquet(f"{run_dir}/coefficients")


def holdout_predictions(p: Prepared, model: ops.ChurnModel) -> DataFrame:
    return ops.predict(model, p.design.where(F.col("is_test")))


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and predicted class of each held-out customer."""
    p = prepare(spark, data_dir)
    if not p.trainable:
        return _empty(spark, "customer_id bigint, churn_label int, proba double, pred int")
    return holdout_predictions(p, fit_model(p)).select("customer_id", "churn_label", "proba", "pred")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out customers whose predicted class equals their label."""
    p = prepare(spark, data_dir)
    if not p.trainable:
        return _empty(spark, "accuracy double, n_test bigint")
    return ops.accuracy(holdout_predictions(p, fit_model(p)))


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC on the held-out customers."""
    p = prepare(spark, data_dir)
    if not p.trainable:
        return _empty(spark, "roc_auc double")
    return spark.createDataFrame([(ops.roc_auc(holdout_predictions(p, fit_model(p))),)], "roc_auc double")


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve weights of largest magnitude."""
    p = prepare(spark, data_dir)
    if not p.trainable:
        return _empty(spark, "rank int, feature string, coef double")
    return ops.top_coefficients(fit_model(p), spark)


def scored_rows(p: Prepared, model: ops.ChurnModel) -> DataFrame:
    return p.design.withColumn("churn_score", model.probability())


def export_scores(p: Prepared, model: ops.ChurnModel, path: str) -> DataFrame:
    """Write ``customer_id, churn_label, churn_score`` of every feature row as UTF-8 CSV."""
    spark = p.design.sparkSession
    write_csv(scored_rows(p, model).select("customer_id", "churn_label", "churn_score"), path)
    return read_csv_table(spark, path, SCORE_SCHEMA)


def churn_score_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every scoped customer, exported as CSV to a fresh shared folder."""
    p = prepare(spark, data_dir)
    if not p.trainable:
        return spark.createDataFrame([], SCORE_SCHEMA)
    return export_scores(p, fit_model(p), f"{new_run_dir(spark, 'churn_score_export')}/churn_scores.csv")


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 200 customers scoring at least 0.70, highest first."""
    p = prepare(spark, data_dir)
    if not p.trainable:
        return _empty(
            spark,
            "rank int, customer_id bigint, churn_score double, recency int, frequency bigint, "
            "monetary decimal(22,2), sessions_30 bigint",
        )
    return ops.at_risk_customers(scored_rows(p, fit_model(p)))
