"""Fixtures that run every query on unmodified sample data, and on edge-case data in a session with reduced limits."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support.awkward_data import write_edge_case_data
from tests.support.folders import DataFolder

_MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, DataFolder]:
    paths = {case: tmp_path_factory.mktemp(case) for case in ("awkward", "empty")}
    write_edge_case_data(paths["awkward"])
    write_edge_case_data(paths["empty"], size=0)
    paths["sample"] = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    return {case: DataFolder(path) for case, path in paths.items()}


@pytest.fixture(params=["sample", "awkward"])
def case(request) -> str:
    return request.param


@pytest.fixture
def data(folders, case) -> DataFolder:
    return folders[case]


@pytest.fixture(scope="session")
def running(request, folders, spark, cramped):
    """Run the queries of all selected tests concurrently, because one small query leaves most cores idle."""
    sessions = {"sample": spark, "awkward": cramped, "empty": spark}

    def run_query(query, case) -> pa.Table:
        return query(sessions[case], folders[case].path).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {
        key: pool.submit(run_query, *key)
        for key in dict.fromkeys(
            (params["query"], params["case"]) for params in test_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, query, case) -> pa.Table:
    """Return the result of running the test's `query` parameter on `data`."""
    return running[query, case].result()
