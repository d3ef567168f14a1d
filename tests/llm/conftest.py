import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session", autouse=True)
def library_on_workers(spark):
    """Python workers import the library from this folder."""
    spark.sparkContext.environment["PYTHONPATH"] = ROOT
