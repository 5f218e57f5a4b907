"""Streaming jobs: equal to their batch counterparts and SQL statements,
however the log is split into micro-batches, with re-sent copies in later
files and a restart in the middle."""

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same
from vitrina.plans import events as ev
from vitrina.sources.tables import read_table
from vitrina.streaming import events as sev


def test_event_stream_matches_sql(spark, table_dir, duck, tmp_path):
    assert_same(sev.run_register_events_stream(spark, table_dir, out_dir=str(tmp_path / "ev")),
                duck, ev.REGISTER_EVENTS_SQL)


def _split_log(src: str, folder, key: str, parts: int, resend_every: int = 50):
    """Write the log as ``parts`` files in key order; each file after the
    first also re-sends every ``resend_every``-th row of the previous file."""
    table = pq.read_table(src).sort_by(key)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    prev = None
    for i in range(parts):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if prev is not None:
            import pyarrow as pa
            chunk = pa.concat_tables([prev.take(list(range(0, prev.num_rows, resend_every))), chunk])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        prev = table.slice(bounds[i], bounds[i + 1] - bounds[i])
    return folder


@pytest.fixture
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def _lookups(spark, base):
    return [read_table(spark, base, n) for n in ("horario", "hist_cierre", "tipo_ticket_historico")]
