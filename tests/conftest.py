import os
from pathlib import Path

import pytest

from mapflow.operators import ordering, partitioning
from mapflow.session import build_session
from mapflow.sources.warehouse import Area, Warehouse
from tests.support import overwrite_table, settings


@pytest.fixture(scope="session")
def spark():
    local_config = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "6g",
        # Fail on codegen compilation errors instead of falling back to slow interpreted execution.
        "spark.sql.codegen.fallback": "false",
        # Disable the optimizing JIT compiler, whose overhead outweighs its benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("mapflow-tests", local_config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-data code paths on small inputs: no broadcasts, salted hot keys, many blocks."""
    monkeypatch.setattr(partitioning, "SMALL_BYTES", -1)
    monkeypatch.setattr(partitioning, "MIN_HOT_ROWS", 4)
    monkeypatch.setattr(ordering, "BLOCK_BITS", 6)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def shop(warehouse):
    """Return a warehouse with the same two customers in staging and production."""
    overwrite_table(
        warehouse,
        "stg_customers",
        "row_no bigint, name string",
        [(1, "Ann"), (2, "Bo")],
    )
    overwrite_table(
        warehouse,
        "customers",
        "customer_id bigint, name string",
        [(1, "Ann"), (2, "Bo")],
        Area.PRODUCTION,
    )
    return warehouse
