"""Model features: one row per scoped customer, indicators, scaling and the split.

Features, in order: age, recency, frequency, monetary, avg_discount,
sessions_30 and minutes_30, standardized; then 0/1 indicators for each
observed city tier and acquisition channel except the first in code-point
order. The label is ``churn_label``, which derives from recency (recency
over 60 days is churn), so the model sees its own label through a feature
and high scores are expected rather than evidence of predictive power.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenure.operators.churn import is_churned
from tenure.operators.scope import Scoped
from tenure.operators.value import rfm_features, session_features
from tenure.schema import MIN_TRAIN_ROWS, NEVER_ORDERED_DAYS, SPLIT_SEED, TEST_SHARE

NUMERIC_FEATURES = ("age", "recency", "frequency", "monetary", "avg_discount", "sessions_30", "minutes_30")
CATEGORICAL_FEATURES = ("city_tier", "acq_channel")


def feature_table(scoped: Scoped) -> DataFrame:
    """One row per scoped customer row: label, segment, age, RFM and session features.

    RFM and session features are one row per customer and are left-joined;
    a customer without a row gets recency 9999 and zeros. The label is the
    churn label of the scope: recency above 60 days, non-buyers included.
    Customer attributes that the input lacks are left out.
    """
    rfm = rfm_features(scoped)
    sessions = session_features(scoped)
    attributes = [c for c in ("city_tier", "acq_channel", "age") if c in scoped.customers.columns]
    rows = (
        scoped.customers.select("customer_id", *attributes)
        .join(rfm, "customer_id", "left")
        .join(sessions, "customer_id", "left")
    )
    recency = F.coalesce(F.col("recency"), F.lit(NEVER_ORDERED_DAYS)).cast("int")
    return rows.select(
        "customer_id",
        is_churned(recency).alias("churn_label"),
        *attributes,
        recency.alias("recency"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast("decimal(22,2)").alias("monetary"),
        F.coalesce(F.col("avg_discount"), F.lit(0.0)).cast("double").alias("avg_discount"),
        F.coalesce(F.col("sessions_30"), F.lit(0)).cast("bigint").alias("sessions_30"),
        F.coalesce(F.col("minutes_30"), F.lit(0)).cast("decimal(18,2)").alias("minutes_30"),
    )


def category_levels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of ``column`` in code-point order.

    They name the weights of the model, which has one for each of them.
    """
    values = (
        df.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .orderBy(F.col(column).cast("binary"))
        .collect()
    )
    return [r[0] for r in values]


def one_hot(
    df: DataFrame,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
    levels: dict[str, list[str]] | None = None,
) -> tuple[DataFrame, list[str], list[str]]:
    """Replace each column by 0/1 indicators of its levels, dropping the first level.

    Levels are those observed (or given), in code-point order; the first is
    the reference and gets no column. NULL sets every indicator to 0. The
    feature name of an indicator is ``<col>_<level>``; Spark resolves
    column names without regard to case, so when two names differ only in
    case the later column gets a ``#n`` suffix. Returns the frame, the
    column names and the feature names, in order.
    """
    levels = levels or {c: category_levels(df, c) for c in columns}
    indicators, names, labels, taken = [], [], [], set()
    for c in columns:
        for level in levels[c][1:]:
            label = f"{c}_{level}"
            name, n = label, 1
            while name.lower() in taken:
                n += 1
                name = f"{label}#{n}"
            taken.add(name.lower())
            indicators.append(F.col(c).eqNullSafe(F.lit(level)).cast("int").alias(name))
            names.append(name)
            labels.append(label)
    return df.select(*[c for c in df.columns if c not in columns], *indicators), names, labels


def index_levels(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Adds ``<column>_index`` for each column of ``levels``: the place of its value there, else their number.

    One column takes the place of an indicator per level, however many there are.
    """
    for column, values in levels.items():
        df = StringIndexerModel.from_labels(values, column, f"{column}_index", handleInvalid="keep").transform(df)
    return df


def training_guard(features: DataFrame, scoped: Scoped, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """One row: ``n_rows, n_classes, has_orders, trainable``."""
    has_orders = scoped.orders.select(F.lit(1)).limit(1).agg(F.count(F.lit(1)) > 0).scalar()
    summary = features.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("churn_label").alias("n_classes"),
    ).withColumn("has_orders", has_orders)
    return summary.withColumn(
        "trainable",
        F.col("has_orders") & (F.col("n_classes") == 2) & (F.col("n_rows") >= min_rows),
    )


def fit_scaler(features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """Population mean and deviation of each column over all rows (NULL age imputed).

    One aggregate; only the 2 x len(columns) statistics reach the driver.
    """
    row = features.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"std_{c}") for c in columns],
    ).first()
    stats = {}
    for c in columns:
        mean = row[f"mean_{c}"]
        std = row[f"std_{c}"]
        stats[c] = (mean if mean is not None else 0.0, std if std is not None else 0.0)
    return stats


def impute_age(features: DataFrame) -> DataFrame:
    """A NULL age replaced by the mean of the non-null ages."""
    mean_age = features.agg(F.avg(F.col("age").cast("double"))).scalar()
    return features.withColumn("age", F.coalesce(F.col("age").cast("double"), mean_age))


def standardize(
    features: DataFrame,
    stats: dict[str, tuple[float, float]],
    columns: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Add ``z_<col>`` = (value - mean) / population deviation, 0 for a constant column."""
    out = features
    for c in columns:
        mean, std = stats[c]
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
        out = out.withColumn(f"z_{c}", z)
    return out


def _quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Held-out rows per class: ceil(test_size * n) shared by largest remainder."""
    n = sum(class_counts.values())
    k = math.ceil(test_size * n)
    exact = {c: k * m / n for c, m in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = k - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    features: DataFrame,
    test_size: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
    rows_per_bucket: int = 1_000_000,
    copies_per_task: int = 1_000_000,
) -> DataFrame:
    """Add ``is_test``: exactly ceil(test_size * n) rows, shared by class in proportion.

    Each row gets a seeded 64-bit hash of its values, and each class holds
    out its quota of rows with the smallest hashes (ties broken by the row
    values), so the choice does not depend on partitioning or run.

    Exact copies of a row are indistinguishable, so they are first counted
    as one row with a multiplicity (map-side, before any shuffle). Distinct
    rows are cut into (class, bucket) groups by the top bits of the hash,
    enough buckets for about ``rows_per_bucket`` rows each; the small table
    of group sizes gives each group its offset within the class, and a
    running count inside the group gives each distinct row the number of
    rows before it. Copies are then written back out in chunks of at most
    ``copies_per_task``, spread over tasks, the first ones held out as the
    quota allows. No task ranks or expands more than those bounds, however
    many copies one row has.
    """
    value_cols = list(features.columns)
    class_counts = {r[0]: r[1] for r in features.groupBy("churn_label").count().collect()}
    quotas = _quotas(class_counts, test_size) if class_counts else {}
    n = sum(class_counts.values())
    bits = max(10, math.ceil(math.log2(max(n / rows_per_bucket, 1.0))))
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col("churn_label").eqNullSafe(F.lit(c)), F.lit(q)).otherwise(quota)

    distinct = features.groupBy(*value_cols).agg(F.count(F.lit(1)).alias("_m"))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in value_cols])
    hashed = distinct.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - bits))
    # At most 2 ** bits rows per class: bounded by construction, so broadcast.
    offsets = (
        hashed.groupBy("churn_label", "_bucket")
        .agg(F.sum("_m").alias("_n"))
        .select(
            "churn_label",
            "_bucket",
            (F.sum("_n").over(Window.partitionBy("churn_label").orderBy("_bucket")) - F.col("_n")).alias("_offset"),
        )
    )
    earlier = Window.partitionBy("churn_label", "_bucket").orderBy("_h", *value_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = (
        hashed.join(F.broadcast(offsets), ["churn_label", "_bucket"], "left")
        .withColumn("_start", F.col("_offset") + F.coalesce(F.sum("_m").over(earlier), F.lit(0)))
        .withColumn("_tests", F.greatest(F.lit(0), F.least(F.col("_m"), quota - F.col("_start"))))
    )
    chunks = ranked.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((F.col("_m") - 1) / copies_per_task).cast("long")))
    ).repartition("_h", "_chunk")
    first = F.col("_chunk") * copies_per_task
    last = F.least(F.col("_m"), first + copies_per_task) - 1
    return chunks.withColumn("_i", F.explode(F.sequence(first, last))).select(
        *value_cols, (F.col("_i") < F.col("_tests")).alias("is_test")
    )
