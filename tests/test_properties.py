"""Properties that hold on any data: bounds, identities and independence of partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenure.functions.dates import iso_date
from tenure.functions.text import plain_bigint, strip_ws
from tenure.operators import churn, cohorts, kpi, value
from tenure.operators.scope import apply_scope
from tenure.schema import Tables
from tenure.sources.parquet import read_tables
from tests.compare import spark_rows

# Unicode White_Space characters.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def test_retention_bounds_and_index_zero(spark, sf_dir):
    ret = cohorts.cohort_retention(apply_scope(read_tables(spark, sf_dir))).collect()
    assert ret
    assert all(0.0 <= r.retention_rate <= 1.0 for r in ret)
    assert all(r.retention_rate == 1.0 for r in ret if r.cohort_idx == 0)


def test_monetary_sums_to_gmv(spark, sf_dir):
    scoped = apply_scope(read_tables(spark, sf_dir))
    total = value.rfm_features(scoped).agg(F.sum("monetary")).first()[0]
    assert total == kpi.gmv_total(scoped).first()[0]


def test_snapshot_equals_rebuild_and_is_stable(spark, sf_dir):
    t = read_tables(spark, sf_dir)
    snap = churn.churn_snapshot(t.customers, t.purchases)
    assert spark_rows(snap) == spark_rows(churn.backfill_churn_rebuild(t.customers, t.purchases))
    assert spark_rows(churn.churn_snapshot(snap, t.purchases)) == spark_rows(snap)


def test_partitioning_changes_nothing(spark, sf_dir):
    t = read_tables(spark, sf_dir)
    shuffled = Tables(t.customers.repartition(7), t.purchases.repartition(5), t.web_sessions.repartition(3))
    for op in (kpi.kpi_summary, cohorts.cohort_active_users, value.session_features):
        assert spark_rows(op(apply_scope(t))) == spark_rows(op(apply_scope(shuffled)))


def _reference_strip(s):
    return None if s is None else s.strip(WHITE_SPACE)


def _reference_date(s):
    if s is None:
        return None
    s = s.strip(WHITE_SPACE)
    head, sep, tail = s.partition(" ")
    if len(head) != 10 or head[4] != "-" or head[7] != "-" or not (head[:4] + head[5:7] + head[8:]).isascii():
        return None
    if not (head[:4] + head[5:7] + head[8:]).isdigit():
        return None
    if sep:
        parts = tail.split(":")
        if not (2 <= len(parts) <= 3 and all(p.isascii() and p.isdigit() for p in parts[:2])):
            return None
        if not (1 <= len(parts[0]) <= 2 and len(parts[1]) == 2):
            return None
        if len(parts) == 3:
            sec, _, frac = parts[2].partition(".")
            if not (len(sec) == 2 and sec.isascii() and sec.isdigit()):
                return None
            if "." in parts[2] and not (frac and frac.isascii() and frac.isdigit()):
                return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


texts = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789-:. /aZ") + list(WHITE_SPACE[:12])), max_size=24),
    st.builds(
        lambda pad1, d, time, pad2: f"{pad1}{d}{time}{pad2}",
        st.sampled_from(["", " ", "\t", "\xa0", "\u3000"]),
        st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(str),
        st.sampled_from(["", " 10:11", " 9:05:07", " 23:59:59.5", "T10:00", " x"]),
        st.sampled_from(["", " ", "\n", "\u2007"]),
    ),
    st.sampled_from(["2024-02-30", "2023-02-29", "2024-13-01", "02/01/2024", "", "  ", "N/A"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_text_functions_match_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strip_ws("s").alias("t"), iso_date("s").alias("d"), plain_bigint(strip_ws("s")).alias("i")).collect()
    for v, r in zip(values, got):
        assert r.t == _reference_strip(v)
        assert r.d == _reference_date(v), v
        stripped = _reference_strip(v)
        want = int(stripped) if stripped and stripped.isascii() and stripped.isdigit() and int(stripped) < 2**63 else None
        assert r.i == want


def test_dense_positions_are_exact_ranks(spark):
    from tenure.operators.scope import dense_positions

    values = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("g"),
        F.format_string("%05d", (F.col("id") * 7919) % 5000).alias("v"),
    ).repartition(7)
    for parts in (1, 3, 50):
        got = dense_positions(values, "g", "v", parts).collect()
        expected = {}
        for g in "ab":
            for i, v in enumerate(sorted(r.v for r in got if r.g == g)):
                expected[(g, v)] = i + 1
        assert len(got) == 5000
        assert all(expected[(r.g, r.v)] == r.position for r in got)


def test_split_choice_does_not_depend_on_bucket_count(spark, sf_dir):
    from tenure.operators.features import feature_table, stratified_split

    rows = feature_table(apply_scope(read_tables(spark, sf_dir)))
    coarse = stratified_split(rows, rows_per_bucket=10**9)
    fine = stratified_split(rows, rows_per_bucket=2)
    assert spark_rows(coarse) == spark_rows(fine)


def test_split_with_a_huge_group_of_copies(spark):
    from tenure.operators.features import stratified_split

    # Made-up feature rows: one row copied 3000 times next to 2000 distinct rows.
    copies = spark.range(3000).select(F.lit(7).cast("bigint").alias("customer_id"), F.lit(1).alias("churn_label"))
    others = spark.range(2000).select(
        (F.col("id") + 100).alias("customer_id"), (F.col("id") % 4 == 0).cast("int").alias("churn_label")
    )
    rows = copies.unionByName(others)
    split = stratified_split(rows, copies_per_task=64, rows_per_bucket=50)
    got = split.groupBy("churn_label", "is_test").count().collect()
    counts = {(r.churn_label, r.is_test): r[2] for r in got}
    n1, n0 = 3000 + 500, 1500
    assert sum(counts.values()) == 5000
    assert counts.get((1, True), 0) + counts.get((0, True), 0) == 1250
    assert abs(counts.get((1, True), 0) - 1250 * n1 / 5000) <= 1
    assert spark_rows(split) == spark_rows(stratified_split(rows.repartition(3), copies_per_task=1000))
