"""Test every catalog query on sample, dirty and empty tables, against reference SQL if available."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.odd_market import generate_dirty_market_data
from tests.rows import write_tables
from tickloom.queries.catalog import QUERIES

SQL_STATEMENTS = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}

# These queries approximate, train models or generate text, so they are not compared with SQL.
# Each maps to an invariant that every row must satisfy. Other test modules check their accuracy.
NON_SQL_QUERY_CHECKS = {
    "anomaly_notifications": "status = 'pending' AND contains(body ->> 'text', symbol)",
    "anomaly_risk_model": "risk BETWEEN 0 AND 1",
    "approx_distinct_trades": "distinct_trades BETWEEN least(records, 1) AND records * 1.1",
    "approx_ingest_lag": "p50_ms <= p95_ms AND p95_ms <= p99_ms AND p99_ms <= max_lag_ms",
    "approx_range_thresholds": "p50_range_pct <= p95_range_pct AND p95_range_pct <= p99_range_pct",
    "diagnosis_prose_reports": "starts_with(report, 'Likely ' || replace(verdict, '_', ' '))",
    "market_regime_clusters": "regime BETWEEN 0 AND 3",
    "stream_dedupe_bounded": "passed BETWEEN 1 AND arrivals",
    "unusual_bar_scores": "score >= 0 AND unusual = (score > 5)",
    "volatility_forecast": "forecast_pct >= 0",
}


@pytest.fixture(scope="module", params=["supplied", "odd", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "supplied":
        return str(data_root / "sf0.01")
    tables = generate_dirty_market_data() if request.param == "odd" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently to save time and yield their futures by name."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in module_tests)

    def run_query(name: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in NON_SQL_QUERY_CHECKS]
)
def test_query_matches_reference_sql(name, data_dir, results):
    assert_same_rows(results[name].result(), run_sql(SQL_STATEMENTS[name], data_dir))


@pytest.mark.parametrize("name", sorted(NON_SQL_QUERY_CHECKS))
def test_query_without_sql_satisfies_invariants(name, data_dir, data_root, results):
    result = results[name].result()
    for column in result.columns:
        if pa.types.is_floating(column.type):
            assert np.isfinite(column.drop_null()).all()
    assert len(result) or not data_dir.startswith(str(data_root))
    assert (
        duckdb.from_arrow(result)
        .filter(f"({NON_SQL_QUERY_CHECKS[name]}) IS NOT true")
        .fetchall()
        == []
    )
