"""Append columns that a Python function computes from whole Arrow batches."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

import medledger


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per Spark application, so that it need not be installed there."""
    name = f"medledger-{spark.sparkContext.applicationId}.zip"
    if any(file.endswith(name) for file in spark.sparkContext.listFiles):
        return
    package = Path(medledger.__file__).parent
    if package.is_dir():
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="medledger-"), name[:-4]), "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)


def with_batch_columns(
    df: DataFrame,
    inputs: list[str],
    fields: str,
    make: Callable[[], Callable[..., list]],
    drop_inputs: bool = False,
) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields``, computed batch by batch.

    ``make()`` runs once per task and returns the function that turns the input columns
    (Arrow arrays) into one list or array per field. A column of ``df`` that has the name of a new
    field, in any case, is replaced. ``drop_inputs`` leaves the inputs out of the result, so that
    long texts do not travel back from Python.
    """
    new = T._parse_datatype_string(fields)
    taken = {f.name.lower() for f in new.fields}
    kept = [c for c in df.columns if c.lower() not in taken and not (drop_inputs and c in inputs)]
    # inputs travel under names of their own, since a new field may replace an input column
    source = df.select(*[df[f"`{c}`"] for c in kept], *[df[f"`{c}`"].alias(f"__input_{i}") for i, c in enumerate(inputs)])
    schema = T.StructType([*source.schema.fields[: len(kept)], *new.fields])
    names = [f.name for f in schema.fields]
    count = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        types = [to_arrow_type(f.dataType) for f in new.fields]
        for batch in batches:
            columns = compute(*batch.columns[count:])
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:count], *arrays], names=names)

    share_package(df.sparkSession)
    return source.mapInArrow(run, schema)
