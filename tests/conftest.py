import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ludica-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ludica-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_dir(), "odd")


# Copies of a game (or histogram) that tie on every ordering key the jobs use but differ in content
# have no defined winner. The odd tables hold a few such ties on purpose; for comparisons with SQL this
# copy keeps one row of each tie, so both engines pick the same current copy.
_TIE_FREE = {
    "game_docs": "QUALIFY row_number() OVER (PARTITION BY bggId, exportedAt, numRatings ORDER BY name) = 1",
    "game_docs_old": "QUALIFY row_number() OVER (PARTITION BY bggId, exportedAt, usersRated ORDER BY name) = 1",
    "game_docs_new": "QUALIFY row_number() OVER (PARTITION BY bggId, exportedAt, numRatings ORDER BY name) = 1",
    "rating_histograms": "QUALIFY row_number() OVER (PARTITION BY gameId, exportedAt, "
    "list_sum(map_values(distribution)) ORDER BY cardinality(distribution)) = 1",
}


@pytest.fixture(scope="session")
def odd_clear(odd_dir):
    out = tempfile.mkdtemp(prefix="ludica-odd-")
    con = duckdb.connect()
    for f in os.listdir(odd_dir):
        name = f.removesuffix(".parquet")
        src = os.path.join(odd_dir, f)
        if name in _TIE_FREE:
            con.execute(
                f"COPY (SELECT * FROM read_parquet('{src}') {_TIE_FREE[name]}) TO '{out}/{f}' (FORMAT parquet)"
            )
        else:
            shutil.copy(src, os.path.join(out, f))
    return out


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ludica-case-")
