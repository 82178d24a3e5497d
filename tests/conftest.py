import shutil
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import SqlResults, sample_data_dir, write_inputs
from zonelevy.functions import clipping, validity
from zonelevy.plans.season import season_roll
from zonelevy.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def town(spark, tmp_path_factory):
    """Input table directory containing the smallest sample dataset plus the edge-case rows."""
    return write_inputs(
        tmp_path_factory.mktemp("town"), sample_data_dir("sf0.001"), **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def expected(town):
    """Reference SQL results for the ``town`` dataset."""
    return SqlResults(town)


@pytest.fixture(scope="session")
def finished_season(spark, town, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("season")
    season_roll(spark, town, str(output_dir))
    return output_dir


@pytest.fixture
def output(finished_season, tmp_path):
    """Per-test copy of the ``season_roll`` output directory for the ``town`` dataset."""
    return str(shutil.copytree(finished_season, tmp_path / "output"))


@pytest.fixture
def cluster(spark):
    """Spark session configured to plan small tables like large tables on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16KB")
    return session


@pytest.fixture
def handled(tmp_path, monkeypatch):
    """Return a function that counts the shapes ``validated`` and ``cut`` in Python, which tasks log to a file."""
    log_path = str(tmp_path / "handled")
    original_inspect = validity.inspect_shapes

    def make_spy(*actions):
        def inspect_and_log(shapes, all_valid=False):
            with open(log_path, "a") as file:
                file.write(
                    " ".join([*actions, *["validated"] * (not all_valid), ""])
                    * len(shapes)
                )
            return original_inspect(shapes, all_valid)

        return inspect_and_log

    monkeypatch.setattr(validity, "inspect_shapes", make_spy())
    monkeypatch.setattr(clipping, "inspect_shapes", make_spy("cut"))
    return lambda: Counter((tmp_path / "handled").read_text().split())
