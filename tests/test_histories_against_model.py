"""Value histories, object lifecycles and entity histories against plain
loops over the brute-force model's change rows."""

import pytest

from conftest import data_dir
from entrysnap.plans import snapshot_jobs
from entrysnap.plans.common import DEFAULT_AS_OF, LOOKBACK_MS, to_ms
import model
from test_against_model import _records, _spec


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scalar_value_history(spark, scale):
    folder = data_dir(scale)
    spec = _spec(folder)
    rows, _ = model.flatten(_records(folder), spec)
    want = set()
    for c in spec.scalars:
        per = {}
        for r in sorted(rows, key=lambda r: r["ord"]):
            if r[spec.key] != "" and r[c] != "":
                per.setdefault(r[spec.key], []).append(r)
        for key, rs in per.items():
            starts = [r for i, r in enumerate(rs) if i == 0 or rs[i - 1][c] != r[c]]
            for i, r in enumerate(starts):
                nxt = starts[i + 1]["ingest_ms"] if i + 1 < len(starts) else None
                want.add((key, c, r["ingest_ms"], nxt, r[c], r["ts"]))
    got = {tuple(r) for r in snapshot_jobs.scalar_value_history(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_object_lifecycle(spark, scale):
    folder = data_dir(scale)
    spec = _spec(folder)
    rows, _ = model.flatten(_records(folder), spec)
    groups = {}
    for r in rows:
        if r[spec.key] == "" or r["object_type"] is None:
            continue
        o = spec.object_type(r["object_type"])
        oid = r["object_values"][o.fields.index(o.id_field)]
        if oid == "":
            continue
        deleted = bool(o.delete_flag) and r["object_values"][o.fields.index(o.delete_flag)] == "true"
        groups.setdefault((r[spec.key], o.name, oid), []).append((r["ord"], r["ingest_ms"], deleted))
    want = set()
    for k, vs in groups.items():
        dels = [v[0] for v in vs if v[2]]
        newest = max(v[0] for v in vs)
        want.add((*k, min(v[1] for v in vs), max(v[1] for v in vs), len(vs), len(dels),
                  not dels or newest > max(dels), bool(dels) and newest > min(dels)))
    got = {tuple(r) for r in snapshot_jobs.object_lifecycle(spark, folder).collect()}
    assert got == want


def test_collect_history(spark):
    folder = data_dir("sf0.01")
    spec = _spec(folder)
    bound = to_ms(DEFAULT_AS_OF) - LOOKBACK_MS
    rows, _ = model.flatten([r for r in _records(folder) if r["ingest_ms"] > bound], spec)
    per = {}
    for r in sorted(rows, key=lambda r: r["ord"]):
        if r[spec.key] != "":
            per.setdefault(r[spec.key], []).append(r)
    want = {k: (len(rs), rs[0]["ingest_ms"] if rs else None, max(r["ingest_ms"] for r in rs), [r["ts"] for r in rs])
            for k, rs in per.items()}
    got = {r.LoginName: (r.n_rows, r.first_ms, r.last_ms, list(r.versions))
           for r in snapshot_jobs.collect_history(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_entity_activity_top_k(spark, scale):
    folder = data_dir(scale)
    spec = _spec(folder)
    rows, _ = model.flatten(_records(folder), spec)
    per = {}
    for r in rows:
        if r[spec.key] != "":
            c = per.setdefault(r[spec.key], [0, set()])
            c[0] += 1
            c[1].add((r["topic"], r["partition"], r["offset"]))
    ranked = sorted(per.items(), key=lambda kv: (-kv[1][0], kv[0].encode("utf-8")))[:100]
    want = [(i + 1, k, v[0], len(v[1])) for i, (k, v) in enumerate(ranked)]
    got = [tuple(r) for r in snapshot_jobs.entity_activity_top_k(spark, folder).orderBy("rank").collect()]
    assert got == want
