"""Approximate aggregates checked against exact brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from medledger.operators.quality import current_valid
from medledger.plans import jobs
from medledger.sources.tables import RawTables


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_patients_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    approx = {r[0]: r[1] for r in jobs.approx_distinct_patients(spark, root).collect()}
    fact = jobs.fact_df(RawTables(spark, root))
    exact = {r[0]: r[1] for r in fact.groupBy("fk_providerid").agg(F.count_distinct("fk_patientid")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_tolerance(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.payorid: r for r in jobs.claim_amount_quantiles(spark, root).collect()}
    claims = current_valid(jobs.silver_claims_df(RawTables(spark, root))).filter(F.col("claimamount").isNotNull())
    values: dict = {}
    for r in claims.select("payorid", "claimamount").collect():
        values.setdefault(r[0], []).append(r[1])
    assert got.keys() == values.keys()
    for payor, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[payor].n == n
        tol = max(1.0, 0.01 * n)
        for q, v in ((0.5, got[payor].p50), (0.9, got[payor].p90), (0.99, got[payor].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol + 1e-9, (payor, q, v)
            assert not math.isnan(v)
