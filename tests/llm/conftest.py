"""Fixtures for the corpus operators."""

import pytest
from pyspark.core.rdd import RDD
from pyspark.sql.udf import UserDefinedFunction

from tests.builders import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, as operators write many small tables with a file per partition."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def without_python_workers(monkeypatch):
    """Fail the test if a Python UDF or an RDD is created."""

    def fail_on_init(*args, **kwargs):
        raise AssertionError("this operator must use built-in functions only")

    monkeypatch.setattr(UserDefinedFunction, "__init__", fail_on_init)
    monkeypatch.setattr(RDD, "__init__", fail_on_init)
