"""The star schema of any set of hospitals, each known to the pipeline by its configuration alone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from medledger.plans import entities as E
from medledger.plans import gold, silver
from medledger.sources.state import VersionedTable


def publish_hospitals(folder: str, patients, transactions: DataFrame, providers: DataFrame, departments: DataFrame, as_of) -> dict:
    """Write silver and gold under ``folder`` for the hospitals in ``patients``; returns the gold tables.

    ``patients`` are pairs (:class:`~medledger.plans.entities.Hospital`, its patient extract); the other
    tables hold the rows of all these hospitals.
    """
    patients, spark = list(patients), transactions.sparkSession

    def table(name: str) -> VersionedTable:
        return VersionedTable(spark, f"{folder}/{name}")

    prefixes = [(h.datasource, h.provider_prefix) for h, _ in patients]
    people = silver.write_history(table("silver/patients"), E.conform_patient_extracts(patients), E.PATIENTS_SPEC)
    moves = silver.silver_transactions(transactions, table("silver/transactions"))
    staff = gold.publish(table("silver/providers"), silver.silver_providers(providers))
    wards = gold.publish(table("silver/departments"), silver.silver_departments(departments))
    return {
        "patients": gold.publish(table("gold/dim_patients"), gold.dim_patients(people)),
        "providers": gold.publish(table("gold/dim_providers"), gold.dim_providers(staff)),
        "departments": gold.publish(table("gold/dim_departments"), gold.dim_departments(wards)),
        "fact": gold.publish(table("gold/fact_transactions"), gold.fact_transactions(moves, as_of, prefixes)),
    }
