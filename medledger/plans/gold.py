"""Gold: the star schema published from silver.

Each function reads one silver table and returns the table to publish;
:func:`publish` replaces the stored table in one switch. All are filters
and projections, so they pipeline inside the scan with no shuffle (except
the two ``distinct`` dimensions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.functions.exprs import PROVIDER_PREFIXES, site_prefixed, source_key
from medledger.operators.quality import current_valid
from medledger.sources.state import VersionedTable

PATIENT_DIM_COLUMNS = ("patient_key", "src_patientid", "firstname", "lastname", "middlename", "ssn",
                       "phonenumber", "gender", "dob", "address", "datasource")

FACT_COLUMNS = ("transactionid_key", "src_transactionid", "encounterid", "fk_patientid",
                "fk_providerid", "fk_deptid", "icdcode", "procedurecode", "visittype", "servicedate",
                "paiddate", "amount", "paidamount", "amounttype", "claimid", "datasource", "refreshed_at")


def _refreshed(as_of):
    return F.lit(as_of).cast("timestamp").alias("refreshed_at")


def dim_patients(silver: DataFrame) -> DataFrame:
    """Current, valid patient versions (personal data is published as it is)."""
    return current_valid(silver).select(*PATIENT_DIM_COLUMNS)


def dim_providers(silver: DataFrame) -> DataFrame:
    """Valid providers with site-qualified department keys; specialization dropped."""
    return current_valid(silver, current=None).select(
        F.col("provider_id").alias("providerid"),
        F.col("first_name").alias("firstname"),
        F.col("last_name").alias("lastname"),
        source_key("dept_id").alias("deptid"),
        "npi",
        "datasource",
    )


def dim_departments(silver: DataFrame) -> DataFrame:
    """Distinct valid departments."""
    return current_valid(silver, current=None).select("dept_id", "src_dept_id", "name", "datasource").distinct()


def dim_cpt_codes(silver: DataFrame, as_of) -> DataFrame:
    """Current, valid procedure codes of any status."""
    return current_valid(silver).select("cpt_codes", "procedure_code_category",
                                        "procedure_code_descriptions", "code_status", _refreshed(as_of))


def dim_icd_codes(silver: DataFrame, as_of) -> DataFrame:
    """Distinct current diagnosis codes."""
    return (current_valid(silver, current="is_current_flag", quarantine=None)
            .select("icd_code", "icd_code_type", "code_description").distinct()
            .select("*", _refreshed(as_of)))


def dim_npi(silver: DataFrame, as_of) -> DataFrame:
    """Current registry rows."""
    return current_valid(silver, current="is_current_flag", quarantine=None).select(
        "npi_id", "first_name", "last_name", "position", "organisation_name", "last_updated", _refreshed(as_of))


def fact_transactions(silver: DataFrame, as_of, provider_prefixes=PROVIDER_PREFIXES) -> DataFrame:
    """Current, valid transactions with derived patient, provider and department keys.

    ``provider_prefixes`` are pairs (site, prefix of its provider ids).
    The keys are not checked against the dimensions; see the mart's
    orphan and duplicate-key reports for that.
    """
    return current_valid(silver).select(
        "transactionid_key", "src_transactionid", "encounterid",
        source_key("patientid").alias("fk_patientid"),
        site_prefixed("providerid", prefixes=provider_prefixes).alias("fk_providerid"),
        source_key("deptid").alias("fk_deptid"),
        "icdcode",
        F.col("procedurecode").cast("string").alias("procedurecode"),
        "visittype", "servicedate", "paiddate", "amount", "paidamount", "amounttype", "claimid",
        "datasource", _refreshed(as_of),
    )


def publish(store: VersionedTable, table: DataFrame, as_of=None) -> DataFrame:
    """Truncate-and-reload as one atomic switch: readers see the old or the new table."""
    store.commit(table, as_of=as_of)
    return store.read()
