"""Silver entities: how each source conforms to the common model.

Each ``conform_*`` function maps raw rows to the silver value columns and
adds ``as_of``, the time of the load the row belongs to. The matching
``*_SPEC`` says how the entity keeps its history. Adding a hospital means
adding a column mapping here, not new pipeline code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.functions.exprs import parse_amount, parse_iso_date, site_from_path, source_key
from medledger.operators.history import HistorySpec
from medledger.operators.quality import quarantine_flag
from medledger.sources.tables import union_by_name

LOAD = "as_of"

# --------------------------------------------------------------------------
# patients
# --------------------------------------------------------------------------

# Site B's extract names some columns differently: its name -> common name.
PATIENT_SITE_B_NAMES = {
    "id": "patientid",
    "f_name": "firstname",
    "l_name": "lastname",
    "m_name": "middlename",
    "updated_date": "modifieddate",
}

PATIENT_COLUMNS = (
    "patient_key", "src_patientid", "firstname", "lastname", "middlename", "ssn",
    "phonenumber", "gender", "dob", "address", "src_modifieddate", "datasource", "is_quarantined",
)

PATIENTS_SPEC = HistorySpec(
    key="patient_key",
    columns=PATIENT_COLUMNS,
    order_by=("src_modifieddate",),
    inserted="inserted_date",
    modified="modified_date",
    current="is_current",
)


def rename_columns(df: DataFrame, names: dict) -> DataFrame:
    """Rename columns by a mapping in one projection."""
    return df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])


@dataclass(frozen=True)
class Hospital:
    """What the pipeline must know of a hospital: its site name, the prefix of its provider ids in the
    fact, and how its patient extract names columns (its name -> common name)."""

    datasource: str
    provider_prefix: str
    patient_names: dict = field(default_factory=dict)


HOSPITALS = (Hospital("hos-a", "H1-"), Hospital("hos-b", "H2-", PATIENT_SITE_B_NAMES))


def conform_patients(site_a: DataFrame, site_b: DataFrame) -> DataFrame:
    """Both sites' patient extracts in the common model, keyed and flagged."""
    return conform_patient_extracts(zip(HOSPITALS, (site_a, site_b)))


def conform_patient_extracts(extracts) -> DataFrame:
    """The patient extracts of any hospitals, as pairs (:class:`Hospital`, rows), in the common model."""
    return conform_patient_rows(union_by_name([rename_columns(rows, h.patient_names) for h, rows in extracts]))


def conform_patient_rows(rows: DataFrame) -> DataFrame:
    """Patient rows already in the common column names, keyed and flagged."""
    return rows.select(
        source_key("patientid").alias("patient_key"),
        F.col("patientid").alias("src_patientid"),
        "firstname", "lastname", "middlename", "ssn", "phonenumber", "gender", "dob", "address",
        F.col("modifieddate").alias("src_modifieddate"),
        "datasource",
        quarantine_flag(["patientid", "dob", "firstname"]).alias("is_quarantined"),
        F.col("loaded_at").alias(LOAD),
    )


# --------------------------------------------------------------------------
# encounters
# --------------------------------------------------------------------------

ENCOUNTER_COLUMNS = (
    "encounter_key", "src_encounterid", "patientid", "encounterdate", "encountertype",
    "providerid", "departmentid", "procedurecode", "src_inserteddate", "src_modifieddate",
    "datasource", "is_quarantined",
)

ENCOUNTERS_SPEC = HistorySpec(key="encounter_key", columns=ENCOUNTER_COLUMNS,
                              order_by=("src_modifieddate",))


def conform_encounters(rows: DataFrame) -> DataFrame:
    return rows.select(
        source_key("encounterid").alias("encounter_key"),
        F.col("encounterid").alias("src_encounterid"),
        "patientid", "encounterdate", "encountertype", "providerid", "departmentid",
        F.col("procedurecode").cast("string").alias("procedurecode"),
        F.col("inserteddate").alias("src_inserteddate"),
        F.col("modifieddate").alias("src_modifieddate"),
        "datasource",
        quarantine_flag(["encounterid", "patientid"]).alias("is_quarantined"),
        F.col("loaded_at").alias(LOAD),
    )


# --------------------------------------------------------------------------
# transactions
# --------------------------------------------------------------------------

TRANSACTION_COLUMNS = (
    "transactionid_key", "src_transactionid", "encounterid", "patientid", "providerid", "deptid",
    "visitdate", "servicedate", "paiddate", "visittype", "amount", "amounttype", "paidamount",
    "claimid", "payorid", "procedurecode", "icdcode", "lineofbusiness", "medicaidid", "medicareid",
    "src_insertdate", "src_modifieddate", "datasource", "is_quarantined",
)

TRANSACTIONS_SPEC = HistorySpec(key="transactionid_key", columns=TRANSACTION_COLUMNS,
                                order_by=("src_modifieddate",))


def conform_transactions(rows: DataFrame, integer_codes: bool = False) -> DataFrame:
    """Transactions keyed by site; the procedure code is text unless ``integer_codes``."""
    code = F.col("procedurecode")
    code = code.cast("int") if integer_codes else code.cast("string")
    return rows.select(
        source_key("transactionid").alias("transactionid_key"),
        F.col("transactionid").alias("src_transactionid"),
        "encounterid", "patientid", "providerid", "deptid", "visitdate", "servicedate",
        "paiddate", "visittype", "amount", "amounttype", "paidamount", "claimid", "payorid",
        code.alias("procedurecode"),
        "icdcode", "lineofbusiness", "medicaidid", "medicareid",
        F.col("insertdate").alias("src_insertdate"),
        F.col("modifieddate").alias("src_modifieddate"),
        "datasource",
        quarantine_flag(["transactionid", "encounterid", "patientid", "visitdate"]).alias("is_quarantined"),
        F.col("loaded_at").alias(LOAD),
    )


# --------------------------------------------------------------------------
# claims
# --------------------------------------------------------------------------

CLAIM_TEXT_COLUMNS = (
    "claimid", "transactionid", "patientid", "encounterid", "providerid", "deptid", "servicedate",
    "claimdate", "payorid", "claimamount", "paidamount", "claimstatus", "payortype", "deductible",
    "coinsurance", "copay", "insertdate", "modifieddate",
)

CLAIM_COLUMNS = (
    "claimid_key", "src_claimid", "transactionid", "patientid", "encounterid", "providerid",
    "deptid", "service_date", "claimdate", "payorid", "claimamount", "paidamount", "claimstatus",
    "payortype", "deductible", "coinsurance", "copay", "src_insertdate", "src_modifieddate",
    "datasource", "is_quarantined",
)

CLAIMS_SPEC = HistorySpec(key="claimid_key", columns=CLAIM_COLUMNS, order_by=("src_modifieddate",))

# Monthly claim files end in _YYYY_MM.csv.
MONTH_IN_NAME = "^_[0-9]{4}_[0-9]{2}[.]csv$"


def file_month(path_col="file_path") -> Column:
    """First day of the month named by a ``..._YYYY_MM.csv`` file; NULL for other names."""
    p = F.col(path_col) if isinstance(path_col, str) else path_col
    end = F.right(p, F.lit(12))
    return F.when(end.rlike(MONTH_IN_NAME), F.make_date(F.substring(end, 2, 4).cast("int"), F.substring(end, 7, 2).cast("int"), F.lit(1)))


def claim_load_time(path_col="file_path") -> Column:
    """A claim month is loaded on the next month's first day at 02:00 UTC."""
    nxt = F.add_months(file_month(path_col), 1)
    return F.to_timestamp(nxt) + F.expr("INTERVAL 2 HOURS")


def conform_claims(rows: DataFrame, with_load: bool = True) -> DataFrame:
    """Typed, keyed and flagged claim lines.

    ``rows`` are claim lines as text with either ``datasource`` (bronze) or
    ``file_path`` (landing). Dates parse only as ``YYYY-MM-DD`` and amounts
    only as plain numbers; anything else becomes NULL.
    """
    if "datasource" not in rows.columns:
        rows = rows.withColumn("datasource", site_from_path("file_path"))
    service = parse_iso_date("servicedate")
    out = [
        source_key("claimid").alias("claimid_key"),
        F.col("claimid").alias("src_claimid"),
        "transactionid", "patientid", "encounterid", "providerid", "deptid",
        service.alias("service_date"),
        parse_iso_date("claimdate").alias("claimdate"),
        "payorid",
        parse_amount("claimamount").alias("claimamount"),
        parse_amount("paidamount").alias("paidamount"),
        "claimstatus", "payortype",
        parse_amount("deductible").alias("deductible"),
        parse_amount("coinsurance").alias("coinsurance"),
        parse_amount("copay").alias("copay"),
        parse_iso_date("insertdate").alias("src_insertdate"),
        parse_iso_date("modifieddate").alias("src_modifieddate"),
        "datasource",
        quarantine_flag([F.col("claimid"), F.col("transactionid"), F.col("patientid"), service])
        .alias("is_quarantined"),
    ]
    if with_load:
        out.append(claim_load_time("file_path").alias(LOAD))
    return rows.select(*out)


# --------------------------------------------------------------------------
# procedure codes
# --------------------------------------------------------------------------

CPT_COLUMNS = ("cpt_codes", "procedure_code_category", "procedure_code_descriptions",
               "code_status", "is_quarantined")

CPT_SPEC = HistorySpec(key="cpt_codes", columns=CPT_COLUMNS)


def cpt_load_time(path_col="file_path") -> Column:
    """A code file named ``..._YYYY_MM.csv`` is loaded on that month's first day, 00:00 UTC."""
    return F.to_timestamp(file_month(path_col))


def conform_cpt(rows: DataFrame) -> DataFrame:
    return rows.select(
        "cpt_codes", "procedure_code_category", "procedure_code_descriptions", "code_status",
        quarantine_flag(["cpt_codes", "procedure_code_descriptions"]).alias("is_quarantined"),
        cpt_load_time("file_path").alias(LOAD),
    )


# --------------------------------------------------------------------------
# provider registry
# --------------------------------------------------------------------------

NPI_COLUMNS = ("npi_id", "first_name", "last_name", "position", "organisation_name", "last_updated")

NPI_SPEC = HistorySpec(
    key="npi_id", columns=NPI_COLUMNS, order_by=("last_updated",),
    inserted="inserted_date", modified="updated_date", current="is_current_flag", stamp_type="date",
)
