"""Tables of made-up rows; the session comes from the tests' common settings."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

import rows


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(rows.documents(), rows.DOCUMENT_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def vectors(spark):
    return spark.createDataFrame(rows.vectors(), rows.VECTOR_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
