from __future__ import annotations

import pytest

from tests.awkward_shop import build_edge_case_extracts
from tests.support import configured, get_data_dir, create_local_session, write_extracts
from tillhouse.operators import joins
from tillhouse.sources.warehouse import Warehouse


class _Folders(dict):
    """Resolves the sample data directory lazily, only when a test requests it."""

    def __missing__(self, name: str) -> str:
        return get_data_dir({"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Map dataset names to extract directories: the shared sample data, a small edge-case dataset, and empty tables."""
    return _Folders(
        awkward=write_extracts(
            tmp_path_factory.mktemp("awkward"), **build_edge_case_extracts()
        ),
        empty=write_extracts(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Disable partition coalescing and broadcast joins so small inputs use the same code paths as large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with configured(spark, settings):
        yield
