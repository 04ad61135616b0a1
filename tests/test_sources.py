"""Other dump shapes: JSON lines round trip, combining dumps, and the declared-schema check."""

import os

import pytest
from pyspark.sql import functions as F

from ludica.jobs import JOBS
from ludica.sources.inputs import GAME_DOCS, SchemaMismatch, read_checked, read_input


def test_declared_schema_is_enforced(spark, sf001, scratch):
    path = os.path.join(scratch, "bad.parquet")
    read_input(spark, sf001, "game_docs").withColumn("year", F.col("year").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_checked(spark, path, GAME_DOCS)


def test_every_job_is_described():
    assert all(name.isidentifier() and job.__doc__ for name, job in JOBS.items())
