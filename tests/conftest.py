import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tractionlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tractionlab-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def month(m: int, day: int = 15) -> dt.date:
    return dt.date(2020, m, day)


# Every lifecycle status: each number is one event (user, month, amount).
LEDGER = {
    "a": {1: [4, 6], 2: [15], 3: [5], 5: [8]},
    "b": {1: [20], 3: [12], 4: [12], 5: [6]},
    "c": {2: [30], 3: [40], 4: [25]},
    "d": {3: [7], 4: [9], 5: [18]},
    "e": {2: [5], 4: [3], 5: [3]},
    "f": {4: [14]},
    "g": {5: [21]},
}

# February has no new user and March has no events.
GAP = {
    "x": {1: [10], 2: [20], 5: [5]},
    "y": {4: [7], 5: [7]},
    "z": {5: [1]},
}


def ledger_rows(table):
    rows = []
    for user, months in table.items():
        for m, amounts in months.items():
            for i, amount in enumerate(amounts):
                rows.append((user, month(m, 3 + i), amount))
    return rows


@pytest.fixture(scope="session")
def ledger(spark):
    return spark.createDataFrame(ledger_rows(LEDGER), "user_id string, date date, amount bigint")


@pytest.fixture(scope="session")
def gap(spark):
    return spark.createDataFrame(ledger_rows(GAP), "user_id string, date date, amount bigint")
