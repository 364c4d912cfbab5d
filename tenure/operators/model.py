"""The churn model: binary logistic regression on the prepared features.

The fit minimizes half the squared norm of the weights plus the summed
log-loss over the training rows, with a free, unpenalized intercept. Spark's
LogisticRegression minimizes the mean log-loss plus ``regParam / 2`` times
the squared norm, so ``regParam = 1 / n_train`` gives the same minimizer.
Features are already standardized, so Spark's own standardization is off.

Scores are computed from the fitted weights as a plain column expression,
so scoring stays inside generated code and needs no model object on the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenure.schema import AT_RISK_LIMIT, AT_RISK_SCORE, CLASS_THRESHOLD, MAX_ITER, TOP_WEIGHTS


def named(column: str) -> Column:
    """The column of exactly this name, which may hold dots and back-ticks."""
    return F.col("`" + column.replace("`", "``") + "`")


@dataclass(frozen=True)
class ChurnModel:
    """Fitted weights, in feature order, and the intercept.

    ``columns`` are the design columns that the first weights apply to. The others
    belong to the levels of ``categories``, each a column with the place of a
    row's level and the number of levels; a row beyond them has none.
    ``features`` are the reported feature names.
    """

    columns: tuple[str, ...]
    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    categories: tuple[tuple[str, int], ...] = ()

    def margin(self) -> Column:
        expr = F.lit(self.intercept)
        for name, w in zip(self.columns, self.weights):
            expr = expr + F.lit(w) * named(name).cast("double")
        at = len(self.columns)
        for name, size in self.categories:
            of_levels = F.lit([*self.weights[at : at + size], 0.0])
            expr = expr + F.element_at(of_levels, named(name).cast("int") + 1)
            at += size
        return expr

    def probability(self) -> Column:
        """Class-1 probability: the logistic of the margin."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def coefficients(self, spark) -> DataFrame:
        """``feature, coef``: one row per feature in order, then ``intercept``."""
        rows = list(zip(self.features, self.weights)) + [("intercept", self.intercept)]
        return spark.createDataFrame(rows, "feature string, coef double")


def fit_churn_model(
    train: DataFrame,
    features: Sequence[str],
    names: Sequence[str] | None = None,
    label: str = "churn_label",
    max_iter: int = MAX_ITER,
    tol: float = 1e-10,
    categories: Sequence[tuple[str, int]] = (),
) -> ChurnModel:
    """Fit the L2 logistic regression (C = 1) on the training rows of ``features`` columns.

    ``categories`` adds 0/1 indicators for the levels of index columns, each given
    with its number of levels. They enter as one sparse vector.
    """
    n_train = train.count()
    inputs = [f"_x{i}" for i in range(len(features))]
    indices, vectors = [c for c, _ in categories], [f"_v{i}" for i in range(len(categories))]
    rows = train.select(
        *[named(c).cast("double").alias(x) for c, x in zip(features, inputs)],
        # The encoder takes the number of levels, and one for the rest, from here.
        *[F.col(c).alias(c, metadata={"ml_attr": {"type": "nominal", "num_vals": n + 1}}) for c, n in categories],
        F.col(label).cast("double").alias("_label"),
    )
    if categories:
        rows = OneHotEncoder(inputCols=indices, outputCols=vectors).fit(rows).transform(rows)
    assembled = VectorAssembler(inputCols=inputs + vectors, outputCol="_features").transform(rows)
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        regParam=1.0 / n_train,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    fitted = lr.fit(assembled)
    return ChurnModel(
        tuple(features),
        tuple(names or features),
        tuple(float(w) for w in fitted.coefficients),
        float(fitted.intercept),
        tuple(categories),
    )


def predict(model: ChurnModel, rows: DataFrame, threshold: float = CLASS_THRESHOLD) -> DataFrame:
    """Add ``proba`` (class-1 probability) and ``pred`` (1 at or above the threshold)."""
    return rows.withColumn("proba", model.probability()).withColumn(
        "pred", (F.col("proba") >= threshold).cast("int")
    )


def accuracy(predicted: DataFrame, label: str = "churn_label") -> DataFrame:
    """One row: ``accuracy`` (share of correct predictions) and ``n_test``."""
    return predicted.agg(
        F.avg((F.col("pred") == F.col(label)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n_test"),
    )


def roc_auc(predicted: DataFrame, label: str = "churn_label") -> float | None:
    """Exact ROC AUC of ``proba``; ties count one half; None with one class.

    Spark's evaluator with ``numBins=0`` sorts the distinct scores across
    the cluster and integrates the full curve, without binning.
    """
    classes = predicted.agg(F.count_distinct(label)).first()[0]
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="proba", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return float(
        evaluator.evaluate(predicted.select("proba", F.col(label).cast("double").alias("_label")))
    )


def top_coefficients(model: ChurnModel, spark, k: int = TOP_WEIGHTS) -> DataFrame:
    """``rank, feature, coef``: the k weights of largest magnitude, ties by name."""
    ranked = sorted(zip(model.features, model.weights), key=lambda fw: (-abs(fw[1]), fw[0]))[:k]
    return spark.createDataFrame(
        [(i + 1, f, w) for i, (f, w) in enumerate(ranked)], "rank int, feature string, coef double"
    )


def at_risk_customers(
    scored: DataFrame, threshold: float = AT_RISK_SCORE, k: int = AT_RISK_LIMIT
) -> DataFrame:
    """Customers scoring at least the threshold, highest first, at most ``k``.

    A distributed top-k (``orderBy`` + ``limit``) picks the rows; the rank is
    then numbered over those ``k`` rows only.
    """
    order = [F.col("churn_score").desc(), F.col("customer_id").asc()]
    top = scored.where(F.col("churn_score") >= threshold).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "churn_score",
        "recency",
        "frequency",
        "monetary",
        "sessions_30",
    )
