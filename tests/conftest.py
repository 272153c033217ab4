"""Shared fixtures for the Spark session and test data folders."""

import io
import os
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shoptrail.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    """A session whose time zone enters DST within the data's range; no result may depend on it."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "4m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Four weeks of sample traffic, enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case tables with ties, boundary values, duplicates, hot keys and invalid data."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def busy_dir(tmp_path, monkeypatch) -> str:
    """120 synthetic requests, with `ROWS_PER_TASK` lowered so that they need 13 tasks."""
    monkeypatch.setattr("shoptrail.session.ROWS_PER_TASK", 10, raising=False)
    urls = ["/search?keyword=hat", "/item/7.html", "/item/8.html", "/pay/7"]
    return made_up.write_tables(
        tmp_path,
        access_events=[
            made_up.make_event(str(n // 4), n, urls[n % 4]) for n in range(120)
        ],
        goods_prices=[(1, "7", "100", made_up.at(0))],
        user_profiles=[(1, "1", "男", made_up.at(0))],
        location_docs=[
            (1, made_up.IPS[0], made_up.make_location_response("深圳市"), made_up.at(0))
        ],
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the plan of every table the test writes, using the config active at write time."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            with redirect_stdout(io.StringIO()) as stdout:
                writer._df.explain()
            plans.append(stdout.getvalue())
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans
