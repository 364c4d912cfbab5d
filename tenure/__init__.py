"""Customer lifecycle analytics on Spark.

From customers, purchases and web sessions: scoped KPIs, churn labels,
cohort retention, RFM and engagement features, lifetime value and a churn
model, plus the loading, validation and warehouse jobs around them.
"""
