"""Golden profiles, sender conflicts, value sources, delivery drift and merged objects
against plain loops over the brute-force model's change rows."""

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from entrysnap.plans import reconciliation_jobs as jobs
from entrysnap.plans.common import DEFAULT_AS_OF, LOOKBACK_MS, to_ms
import model
from test_against_model import _records, _spec

SCALES = ["sf0.01", "odd"]
AS_OF = to_ms(DEFAULT_AS_OF)


def change_rows(folder, spec, delivered=None):
    records = [r for r in _records(folder) if AS_OF - LOOKBACK_MS < r["ingest_ms"] <= AS_OF
               and (delivered is None or (r["topic"], r["partition"], r["offset"]) in delivered)]
    return sorted((r for r in model.flatten(records, spec)[0] if r[spec.key] != ""), key=lambda r: r["ord"])


def persons(snapshot):
    """The smallest login of each login's person, by merging sets until none overlap."""
    groups = []
    for login, row in snapshot.items():
        numbers = {("s", row["Snils"].replace("-", "").replace(" ", "")), ("i", row["Inn"])} - {("s", ""), ("i", "")}
        logins = {login}
        apart = []
        for g in groups:
            if g[1] & numbers:
                logins, numbers = logins | g[0], numbers | g[1]
            else:
                apart.append(g)
        groups = [*apart, (logins, numbers)]
    return {login: sorted(g[0], key=str.encode) for g in groups for login in g[0]}


@pytest.mark.parametrize("scale", SCALES)
def test_golden_profiles(spark, scale):
    folder = data_dir(scale)
    spec = _spec(folder)
    rows = change_rows(folder, spec)
    same = persons(model.snapshot(rows, spec))
    want = model.snapshot([r | {spec.key: same[r[spec.key]][0]} for r in rows], spec)
    got = {r[spec.key]: r.asDict() for r in jobs.golden_profiles(spark, folder).collect()}
    assert set(got) == set(want)
    listed = [*spec.header, *spec.item_fields]
    for login, row in want.items():
        assert got[login].pop("logins") == same[login]
        assert got[login].pop("header") == [row.pop(c) for c in spec.merged_columns if c in listed]
        assert got[login] == row
    if scale == "sf0.01":
        assert any(len(logins) > 1 for logins in same.values())


@pytest.mark.parametrize("scale", SCALES)
def test_sender_conflicts(spark, scale):
    folder = data_dir(scale)
    spec = _spec(folder)
    said = {}
    for r in change_rows(folder, spec):
        for c in spec.scalars:
            if c != spec.key and r[c] != "":
                said.setdefault((r[spec.key], c), {})[r["From"]] = (r["ord"], r[c])
    want = {(*k, sender, value, place[0], place == max(p for p, _ in by.values()))
            for k, by in said.items() if len({v for _, v in by.values()}) > 1 for sender, (place, value) in by.items()}
    got = [tuple(r) for r in jobs.sender_conflicts(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("scale", SCALES)
def test_profile_sources(spark, scale):
    folder = data_dir(scale)
    spec = _spec(folder)
    rows = change_rows(folder, spec)
    snapshot = model.snapshot(rows, spec)
    want = set()
    sources = {}
    for r in rows:
        place = (r["topic"], r["partition"], r["offset"], r["item_pos"], r["From"], r["ingest_ms"], r["ingest_ms"] + LOOKBACK_MS)
        for c in spec.scalars:
            if r[c] != "":
                sources[r[spec.key], c, r[c]] = place
        if r["object_type"]:
            sources[r[spec.key], r["object_type"], "".join(v + ";" for v in r["object_values"])] = place
    for login, row in snapshot.items():
        want |= {(login, c, 0, row[c], *sources[login, c, row[c]]) for c in spec.scalars if c != spec.key and row[c] != ""}
        for o in spec.objects:
            records = row[o.name].split("#\n") if row[o.name] else []
            want |= {(login, o.name, i + 1, t, *sources[login, o.name, t]) for i, t in enumerate(records)}
    got = [tuple(r) for r in jobs.profile_sources(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("scale", SCALES)
def test_downstream_drift(spark, scale):
    folder = data_dir(scale)
    spec = _spec(folder)
    attempts = pq.read_table(f"{folder}/delivery_outcomes.parquet").to_pylist()
    delivered = {(a["topic"], a["partition"], a["offset"]) for a in attempts if a["outcome"] == "ok"}
    ours = model.snapshot(change_rows(folder, spec), spec)
    theirs = model.snapshot(change_rows(folder, spec, delivered), spec)
    columns = [*(c for c in spec.scalars if c != spec.key), *spec.object_type_names]
    want = {(login, c, row[c], theirs.get(login, {}).get(c, ""), login in theirs)
            for login, row in ours.items() for c in columns if row[c] != theirs.get(login, {}).get(c, "")}
    got = [tuple(r) for r in jobs.downstream_drift(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("scale", SCALES)
def test_merge_objects(spark, scale):
    folder = data_dir(scale)
    spec = _spec(folder)
    objects = {}
    for r in change_rows(folder, spec):
        if not r["object_type"]:
            continue
        o = spec.object_type(r["object_type"])
        values = dict(zip(o.fields, r["object_values"]))
        identity = (r[spec.key], o.name, values[o.id_field])
        if o.delete_flag and values[o.delete_flag] == "true":
            objects.pop(identity, None)
        elif values[o.id_field]:
            fields, versions, _ = objects.get(identity, ({}, 0, 0))
            objects[identity] = (fields | {f: v for f, v in values.items() if v}, versions + 1, r["ingest_ms"])
    want = {k: ([f"{f}={v[f]}" for f in sorted(v, key=str.encode)], n, ms) for k, (v, n, ms) in objects.items()}
    target = f"t_objects_{scale.replace('.', '_')}"
    rows = jobs.merge_objects(spark, folder, target=target).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(rows) == len(got) and got == want
    for o in spec.objects:
        table = {(r[spec.key], o.name, r[o.id_field]): [f"{f}={r[f]}" for f in sorted(o.fields, key=str.encode) if r[f]]
                 for r in spark.table(f"{target}_{o.name.lower()}").collect()}
        assert table == {k: v[0] for k, v in want.items() if k[1] == o.name}
