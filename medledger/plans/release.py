"""A release of the transaction fact for research that identifies no patient."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_PATIENTS = 11  # in a group of equal year, age band and sex
AGE_BANDS = ((18, "0-17"), (45, "18-44"), (65, "45-64"), (90, "65-89"))  # below the age: the band
RELEASED = ("research_id", "service_year", "age_band", "sex", "icdcode", "procedurecode", "amount", "paidamount")


def with_pseudonyms(patients: DataFrame, secret: bytes) -> DataFrame:
    """``patients`` (one row per ``patient_key``) with a keyed hash of the key as ``research_id``.

    The secret travels inside the function that tasks run, not as a value in the query, so neither plans nor
    event logs show it, and without it no id can be computed from patient data.
    """
    def name(batches):
        for batch in batches:
            ids = [hmac.new(secret, key.encode(), hashlib.sha256).hexdigest()[:32] for key in batch.column("patient_key").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.string())], names=[*batch.schema.names, "research_id"])

    return patients.mapInArrow(name, T.StructType([*patients.schema.fields, T.StructField("research_id", T.StringType())]))


def age_band(age: Column) -> Column:
    band = F.when(age.isNull(), None)
    for below, name in AGE_BANDS:
        band = band.when(age < below, name)
    return band.otherwise("90+")


def release_transactions(fact: DataFrame, patients: DataFrame, secret: bytes) -> DataFrame:
    """Fact rows of known patients under pseudonyms, with years and age bands instead of dates.

    Rows of groups (year, age band, sex) with fewer than ``LEAST_PATIENTS`` patients are withheld.
    """
    letter = F.upper(F.substring(F.ltrim("gender"), 1, 1))
    people = patients.where(F.col("patient_key").isNotNull()).select("patient_key", F.year("dob").alias("birth_year"), F.when(letter.isin("M", "F"), letter).otherwise("other").alias("sex"))
    people = with_pseudonyms(people, secret)
    year = F.year("servicedate")
    rows = (fact.join(people, F.col("fk_patientid") == F.col("patient_key"))
            .withColumns({"service_year": year, "age_band": age_band(year - F.col("birth_year"))}).select(*RELEASED))
    group = ("service_year", "age_band", "sex")
    large = rows.groupBy(*group).agg(F.count_distinct("research_id").alias("n")).where(F.col("n") >= LEAST_PATIENTS).select(*[F.col(c).alias(f"large_{c}") for c in group])
    same = [F.col(c).eqNullSafe(F.col(f"large_{c}")) for c in group]
    return rows.join(large, same[0] & same[1] & same[2], "left_semi")
