"""The Spark flatten and snapshot jobs against the brute-force model, over
whole tables of the smaller data folders."""

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from entrysnap.plans import snapshot_jobs
from entrysnap.plans.common import DEFAULT_AS_OF, LOOKBACK_MS, to_ms
from entrysnap.spec import EntitySpec
import model


def _records(folder):
    t = pq.read_table(f"{folder}/entry_topic.parquet").to_pylist()
    for r in t:
        r["ingest_ms"] = int(r["timestamp"].timestamp() * 1000)
    return t


def _spec(folder):
    return EntitySpec.from_rows(pq.read_table(f"{folder}/spec_fields.parquet").to_pylist())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_snapshot_matches_model(spark, scale):
    folder = data_dir(scale)
    spec = _spec(folder)
    bound = to_ms(DEFAULT_AS_OF) - LOOKBACK_MS
    recs = [r for r in _records(folder) if r["ingest_ms"] > bound]
    rows, _ = model.flatten(recs, spec)
    want = model.snapshot(rows, spec)
    got = {r[spec.key]: r.asDict() for r in snapshot_jobs.build_snapshot(spark, folder).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key] == row, key


def test_legacy_layout_matches_model(spark):
    folder = data_dir("sf0.001")
    spec = _spec(folder)
    bound = to_ms(DEFAULT_AS_OF) - LOOKBACK_MS
    rows, _ = model.flatten([r for r in _records(folder) if r["ingest_ms"] > bound], spec)
    want = model.snapshot(rows, spec, legacy=True)
    got = {r[spec.key]: r.asDict() for r in snapshot_jobs.build_snapshot(spark, folder, legacy=True).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_snapshot_from_the_log_matches_model(spark, scale):
    folder = data_dir(scale)
    spec = _spec(folder)

    def number(cell):
        return int.from_bytes(cell[:8], "big", signed=True) if cell is not None and len(cell) >= 8 else 0

    cells = [{"topic": "", "partition": 0, "offset": number(c["row_key"]), "ingest_ms": number(c["ts"]), "value": c["rec"]}
             for c in pq.read_table(f"{folder}/log_cells.parquet").to_pylist()]
    rows, _ = model.flatten([c for c in cells if c["ingest_ms"] > to_ms(DEFAULT_AS_OF) - LOOKBACK_MS], spec)
    want = model.snapshot(rows, spec)
    for _ in range(2):
        snapshot_jobs.write_snapshot(spark, folder, target=f"t_people_{scale.replace('.', '_')}")
    got = {r[spec.key]: r.asDict() for r in spark.table(f"t_people_{scale.replace('.', '_')}").collect()}
    assert want and got == want
