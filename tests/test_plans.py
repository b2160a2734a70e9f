"""Physical plan checks: built-ins only, no cartesian products, pushed filters, map-side combine."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from medledger.operators.history import scd2_merge_parts
from medledger.plans import entities as E
from medledger.plans import jobs, silver
from medledger.sources.ingest import changed_since
from medledger.sources.tables import RawTables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")

LAZY_JOBS = ["star_join", "payment_fact", "patient_transactions", "provider_performance", "claim_payments",
             "monthly_revenue", "receivables_aging", "department_revenue", "payor_denial_rates",
             "claim_reconciliation", "unclaimed_transactions", "approx_distinct_patients",
             "claim_amount_quantiles", "history_as_of", "change_report", "late_arrivals",
             "cross_site_id_collisions", "quarantine_report", "quarantine_rows", "orphan_fact_keys",
             "duplicate_dimension_keys", "duplicate_rows_report", "provider_npi_match",
             "claim_status_transitions", "encounter_transaction_gaps", "payor_first_pass_yield",
             "schema_validate", "load_watermarks", "active_load_plan"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not [f for f in FORBIDDEN if f in text]


def test_replay_combines_before_shuffle(spark, sf001):
    text = plan(jobs.silver_transactions_df(RawTables(spark, sf001)))
    m = re.search(r"Exchange hashpartitioning\(transactionid_key#\d+, as_of#\d+", text)
    assert m, "the per-load dedupe shuffles on (key, load)"
    below = text[m.end():]
    # directly beneath that exchange (before any further exchange) sits the map-side partial max
    partial, next_exchange = below.find("partial_max"), below.find("Exchange")
    assert partial >= 0 and (next_exchange < 0 or partial < next_exchange)


def test_one_load_merge_is_one_join(spark, sf001):
    rows = E.conform_transactions(RawTables(spark, sf001).emr_transactions)
    t0 = dt.datetime(2024, 1, 1, 2)
    current = scd2_merge_parts(None, rows.filter(F.col("as_of") == t0).drop("as_of"), E.TRANSACTIONS_SPEC, t0)
    out = scd2_merge_parts(current.filter("is_current"), rows.drop("as_of"), E.TRANSACTIONS_SPEC,
                           dt.datetime(2024, 2, 1, 2))
    text = plan(out)
    # the keyed merge is a single full outer join; the NULL-key anti join is the only other join
    assert text.count("FullOuter") == 1


def test_incremental_cutoff_reaches_the_scan(spark, sf001):
    df = changed_since(RawTables(spark, sf001).emr_transactions, "ModifiedDate", "2024-03-01 02:00:00")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "modifieddate" in text.split("PushedFilters")[1].split("]")[0]


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(jobs.cross_site_id_collisions(spark, sf001))
    assert set(re.findall(r"ReadSchema: struct<([^>]*)>", text)) == {"patientid:string", "id:string"}


def test_current_tables_need_no_history(spark, sf001):
    """Revenue takes one shuffle on the transaction key, one on its own groups, and no window."""
    text = plan(jobs.monthly_revenue(spark, sf001))
    assert "Window" not in text
    assert text.count("hashpartitioning(transactionid_key") == 1 and text.count("hashpartitioning") == 2


def test_claim_join_reuses_fact_partitioning(spark, sf001):
    """Without broadcasts the payment join reads the fact as its own aggregate left it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.payment_fact(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join = text.find("SortMergeJoin")
    newest = text.find("SortAggregate", join)
    assert join >= 0 and newest > join
    assert "Exchange" not in text[join:newest], "the fact side of the claim join must not be re-shuffled"


def test_saved_tables_join_without_a_shuffle(spark, sf001):
    """The fact and its claims, stored in buckets of one key, are summed and joined in place."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.payments_from_saved_tables(spark, sf001, buckets=4))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "Exchange" not in text


def test_versions_are_found_without_shuffling_whole_rows(spark, sf001):
    """What lies by key to be compared from load to load are hashes of the rows."""
    text = plan(jobs.silver_transactions_df(RawTables(spark, sf001)))
    below = re.split(r"Exchange hashpartitioning\(transactionid_key#\d+, \d+\)[^\n]*\n", text)[1:]
    assert below and all("xxhash64" in part.split("\n")[0] for part in below)


def test_months_of_a_history_take_no_shuffle(spark, sf001):
    """Versions are shuffled once by their key, and their months are found where they lie."""
    rows = E.conform_transactions(RawTables(spark, sf001).emr_transactions)
    text = plan(silver.history_by_month(rows, E.TRANSACTIONS_SPEC))
    assert len(re.findall(r"Exchange hashpartitioning\(transactionid_key#\d+, \d+\)", text)) == 1


def test_repaired_transactions_are_found_once(spark, sf001):
    """The result is read from where it was written, not worked out again."""
    assert "Exchange" not in plan(jobs.quarantine_repair(spark, sf001))


def test_rows_that_a_load_leaves_alone_are_not_shuffled(spark, sf001):
    """They are told apart by the load's keys, which go to every task; the merge gives the same rows either way."""
    rows = E.conform_transactions(RawTables(spark, sf001).emr_transactions)
    t0, t1, spec = dt.datetime(2024, 1, 1, 2), dt.datetime(2024, 2, 1, 2), E.TRANSACTIONS_SPEC
    first, second = (rows.filter(F.col("as_of") == t).drop("as_of").withColumn(silver.FIRST_MONTH, F.lit("2024-01")) for t in (t0, t1))
    part = scd2_merge_parts(None, first, spec, t0, carried=(silver.FIRST_MONTH,)).checkpoint()
    hashes = silver.key_hashes(second, spec)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        some, every = (silver.merge_into_part(part, second, spec, t1, h) for h in (hashes, None))
        assert "BroadcastHashJoin" in plan(some) and "BroadcastHashJoin" not in plan(every)
        assert some.exceptAll(every).isEmpty() and every.exceptAll(some).isEmpty()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
