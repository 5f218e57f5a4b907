"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; tests that read those tables are
skipped when it is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from vitrina.session import build_session, ensure_checkpoint_dir

MUSEUM_TABLES = (
    "museo", "sala_exposicion", "coleccion_permanente", "horario",
    "tipo_ticket_historico", "hist_cierre", "ticket", "obra", "artista",
    "art_obra", "historico_obra_movimiento", "evento", "orders", "customer",
    "estructura", "historico_empleado", "solicitud_empleado", "mantenimiento",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("vitrina-tests", master="local[*]", conf=conf)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="vitrina-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_dir(request, data_root) -> str:
    """Each oracle test runs on the regular tables and on the small copy with
    nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {request.param}")
    return path


@pytest.fixture(scope="session")
def duck_cache():
    return {}


@pytest.fixture
def duck(table_dir, duck_cache):
    import duckdb

    if table_dir not in duck_cache:
        con = duckdb.connect()
        for name in MUSEUM_TABLES:
            path = os.path.join(table_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        duck_cache[table_dir] = con
    return duck_cache[table_dir]
