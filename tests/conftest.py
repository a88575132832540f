import contextlib
import os

import pytest

from cardwarden.models.store import ModelStore
from cardwarden.session import build_session
from cardwarden.sources.warehouse import Warehouse
from tests.support import append_dataset_file, session_settings

SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start outside the repository so Python workers can't import the package, as on a cluster without it installed.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.abspath(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.fixture
def as_on_large_tables(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing so small inputs exercise the large-table code paths."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr("cardwarden.operators.keys.MAX_BROADCAST_KEY_BYTES", -1)
    with session_settings(spark, settings):
        yield


@pytest.fixture
def large_amounts(store, tmp_path):
    """Register a forest that flags amounts above 100 and return its run ID."""
    tree = {"model_run_id": "large-amounts", "tree_no": 0, "n_rows": 1}
    root = {
        **tree,
        "node_no": 1,
        "feature": "amount",
        "threshold": 100.0,
        "fraud_share": 0.5,
    }
    leaves = [
        {**tree, "node_no": 2, "fraud_share": 0.0},
        {**tree, "node_no": 3, "fraud_share": 1.0},
    ]
    append_dataset_file(tmp_path / "saved", "forest_nodes", [root, *leaves])
    store.register_forest(
        "large-amounts", str(tmp_path / "saved" / "forest_nodes.parquet")
    )
    return "large-amounts"
