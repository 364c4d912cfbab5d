"""Features, split and churn model: SQL statements, an exact solver and recomputed metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tenure.operators import features as feat
from tenure.operators import model as ops
from tenure.plans import model
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (model.feature_table, model.FEATURE_TABLE_SQL),
        (model.training_guard, model.TRAINING_GUARD_SQL),
        (model.standardize, model.STANDARDIZE_SQL),
    ],
    ids=["feature_table", "training_guard", "standardize"],
)
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_split_sizes_and_stability(spark, sf_dir):
    features = model.feature_table(spark, sf_dir)
    split = feat.stratified_split(features)
    rows = split.select("churn_label", "is_test").collect()
    n = len(rows)
    held = [r for r in rows if r.is_test]
    assert len(held) == math.ceil(0.25 * n)
    for label in (0, 1):
        n_c = sum(1 for r in rows if r.churn_label == label)
        t_c = sum(1 for r in held if r.churn_label == label)
        assert abs(t_c - 0.25 * n * n_c / n) <= 1
    again = feat.stratified_split(features.repartition(13))
    assert spark_rows(split) == spark_rows(again)


def test_quotas_share_remainder_by_largest_fraction():
    assert feat._quotas({0: 3, 1: 7}, 0.25) == {0: 1, 1: 2}
    assert sum(feat._quotas({0: 5, 1: 5, 2: 1}, 0.25).values()) == 3


def _objective(X, y, w, b):
    z = X @ w + b
    return 0.5 * w @ w + np.sum(np.logaddexp(0, z) - y * z)


def _newton(X, y, iters=100):
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(A @ theta)))
        grad = A.T @ (p - y) + reg @ theta
        hess = A.T @ (A * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta[:-1], theta[-1]


def design_matrix(p, rows):
    """The features of ``rows`` in order, every indicator from the stored segment values."""
    data = rows.select(*p.feature_columns, "city_tier", "acq_channel", "customer_id", "churn_label").toPandas()
    X = [data[c].astype(float) for c in p.feature_columns]
    for name in p.feature_names[len(X):]:
        column = "city_tier" if name.startswith("city_tier_") else "acq_channel"
        X.append((data[column] == name[len(column) + 1:]).astype(float))
    return np.stack(X, axis=1), data


@pytest.fixture(scope="module")
def prepared(spark, sf_dir):
    p = model.prepare(spark, sf_dir)
    assert p.trainable
    return p


def test_fit_reaches_the_minimum(spark, prepared):
    fitted = model.fit_model(prepared)
    X, train = design_matrix(prepared, prepared.design.where("NOT is_test"))
    y = train["churn_label"].astype(float).to_numpy()
    w_exact, b_exact = _newton(X, y)
    best = _objective(X, y, w_exact, b_exact)
    got = _objective(X, y, np.array(fitted.weights), fitted.intercept)
    assert got - best <= 1e-6 * abs(best)
    assert np.max(np.abs(np.array(fitted.weights) - w_exact)) < 1e-3


def test_metrics_recomputed(spark, prepared):
    fitted = model.fit_model(prepared)
    held = model.holdout_predictions(prepared, fitted).select("churn_label", "proba", "pred").toPandas()
    acc = ops.accuracy(model.holdout_predictions(prepared, fitted)).first()
    assert acc.n_test == len(held)
    assert math.isclose(acc.accuracy, float((held.pred == held.churn_label).mean()))
    pos = held.proba[held.churn_label == 1].to_numpy()
    neg = held.proba[held.churn_label == 0].to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert math.isclose(ops.roc_auc(model.holdout_predictions(prepared, fitted)), wins / (len(pos) * len(neg)), rel_tol=1e-9)


def test_top_coefficients_and_at_risk(spark, prepared):
    fitted = model.fit_model(prepared)
    top = ops.top_coefficients(fitted, spark).collect()
    mags = sorted((abs(w) for w in fitted.weights), reverse=True)[:12]
    assert [abs(r.coef) for r in top] == mags
    scored = model.scored_rows(prepared, fitted)
    risk = ops.at_risk_customers(scored).collect()
    expected = (
        scored.where("churn_score >= 0.7").orderBy("churn_score", ascending=False).limit(200).count()
    )
    assert len(risk) == expected
    assert all(r.churn_score >= 0.7 for r in risk)
    assert [r.rank for r in risk] == list(range(1, len(risk) + 1))
    assert all(a.churn_score >= b.churn_score for a, b in zip(risk, risk[1:]))


def test_one_hot_brute_force(spark, sf_dir):
    rows = model.feature_table(spark, sf_dir)
    encoded, columns, labels = feat.one_hot(rows)
    raw = rows.select("customer_id", "city_tier", "acq_channel").collect()
    tiers = sorted({r.city_tier for r in raw if r.city_tier is not None}, key=lambda v: v.encode())
    channels = sorted({r.acq_channel for r in raw if r.acq_channel is not None}, key=lambda v: v.encode())
    assert labels == [f"city_tier_{v}" for v in tiers[1:]] + [f"acq_channel_{v}" for v in channels[1:]]
    assert "city_tier" not in encoded.columns and "acq_channel" not in encoded.columns
    levels = [("city_tier", v) for v in tiers[1:]] + [("acq_channel", v) for v in channels[1:]]
    got = encoded.select(*[encoded[f"`{c}`"] for c in columns]).collect()
    for r, g in zip(rows.select("city_tier", "acq_channel").collect(), got):
        assert list(g) == [int(r[col] == v) for col, v in levels]


def test_levels_may_hold_any_character(spark):
    # Made-up channels with a back-tick, a dot and an empty one.
    rows = [(v, i % 2) for i, v in enumerate(["", "a`b", "a.b", None, "c"] * 8)]
    encoded, columns, labels = feat.one_hot(spark.createDataFrame(rows, "channel string, churn_label int"), ["channel"])
    fitted = ops.fit_churn_model(encoded, columns, labels, max_iter=5)
    assert ops.predict(fitted, encoded).where("proba BETWEEN 0 AND 1").count() == 40


def test_estimated_buyers_are_close(spark, sf_dir):
    from tenure.plans import kpis

    est = kpis.approx_active_customers(spark, sf_dir).first()[0]
    exact = kpis.active_customers(spark, sf_dir).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_score_export_round_trip(spark, prepared):
    fitted = model.fit_model(prepared)
    path = f"{model.new_run_dir(spark, 'score_export_test')}/scores.csv"
    exported = model.export_scores(prepared, fitted, path)
    X, design = design_matrix(prepared, prepared.design)
    expected = 1 / (1 + np.exp(-(X @ np.array(fitted.weights) + fitted.intercept)))
    got = exported.toPandas()
    assert len(got) == len(design)
    wanted = design[["customer_id", "churn_label"]].assign(churn_score=expected)
    got, wanted = (x.sort_values(["customer_id", "churn_label", "churn_score"]).to_numpy(float) for x in (got, wanted))
    assert np.allclose(got, wanted, rtol=0, atol=1e-12)
    predicted = model.holdout_predictions(prepared, fitted).select("proba", "pred").collect()
    assert all(r.pred == int(r.proba >= 0.5) for r in predicted)


def test_model_without_recency(spark, sf_dir):
    p = model.prepare(spark, sf_dir, exclude=("z_recency",))
    assert "z_recency" not in p.feature_names and "z_age" in p.feature_names
    fitted = model.fit_model(p)
    assert len(fitted.weights) == len(p.feature_names)


def test_thousands_of_channels_fit_and_score(spark):
    # Made-up customers of 10,000 channels; those of every third one have all left.
    rows = [(f"channel {i % 10_000:05d}", int(i % 10_000 % 3 == 0)) for i in range(30_000)]
    df = spark.createDataFrame([*rows, (None, 0)], "channel string, churn_label int")
    levels = feat.category_levels(df, "channel")[1:]
    indexed = feat.index_levels(df, {"channel": levels})
    fitted = ops.fit_churn_model(indexed, [], levels, max_iter=20, categories=[("channel_index", len(levels))])
    assert len(fitted.weights) == 9_999
    scored = ops.predict(fitted, indexed).groupBy("churn_label").agg({"proba": "avg", "*": "count"}).collect()
    by_label = {r["churn_label"]: r["avg(proba)"] for r in scored}
    assert by_label[1] > by_label[0] + 0.2
