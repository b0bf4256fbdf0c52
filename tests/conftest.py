from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from hirelens.session import build_session
from tests import awkward
from tests.support import get_physical_plan, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "hirelens tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def no_cross_joins(spark):
    """Fail any test that collects or checkpoints a plan with a Cartesian or nested loop join."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            result = action(df, *args, **kwargs)
            assert not re.search(
                "CartesianProduct|NestedLoopJoin", get_physical_plan(df)
            )
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect"):
            patch.setattr(
                dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
            )
        yield


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write, checkpoint and collect; fail on cross joins."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def with_plan_capture(action, get_df):
        def wrapper(target, *args, **kwargs):
            plan = get_physical_plan(get_df(target))
            assert not re.search("CartesianProduct|NestedLoopJoin", plan)
            captured_plans.append(plan)
            return action(target, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda w: w._df),
    )
    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_cls,
            name,
            with_plan_capture(getattr(dataframe_cls, name), lambda df: df),
        )
    return captured_plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated tables with 16,000 external postings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory of generated tables with 1,600 external postings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables in which nearly every value is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
