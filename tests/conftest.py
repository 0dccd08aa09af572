"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import get_physical_plan
from tests.programme import write_edge_case_dataset, write_source_tables
from vouchline.operators.slicing import MIN_SLICE_ROWS_KEY
from vouchline.session import build_session, run_concurrently


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: its overhead is not worth it on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        # Slice even small groups so that the tests exercise the hot-key code path.
        MIN_SLICE_ROWS_KEY: "2",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stage_plans(spark, monkeypatch):
    """Capture the physical plan of every write and checkpoint, which the query's final plan shows only as a scan."""
    plans = []

    def spy_on(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "checkpoint", lambda df: df)
    for file_format in ("parquet", "csv"):
        spy_on(DataFrameWriter, file_format, lambda writer: writer._df)
    return plans


@pytest.fixture
def on_each(spark):
    """Run a check on several data directories concurrently. This is much faster, as small Spark jobs mostly wait."""

    def run(data_dirs, check):
        def run_check(data_dir):
            try:
                check(data_dir)
            except Exception as error:
                error.add_note(f"on the data in {data_dir}")
                raise

        run_concurrently(spark, run_check, data_dirs)

    return run


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("empty"))
