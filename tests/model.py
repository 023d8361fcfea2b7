"""A brute-force, single-process model of flattening and merging, written
independently of the Spark code (standard-library XML parser, plain loops).
Tests compare the Spark jobs against it on small inputs."""

from __future__ import annotations

import hashlib
import re
import xml.etree.ElementTree as ET

ROOT_TYPES = {"AddEntryExRequest": "add_ex", "UpdateEntryRequest": "update", "AddEntryRequest": "add"}


def normalize(text: str) -> str:
    text = re.sub(r"^[^\w]+<", "<", text)
    text = re.sub(r"^\s+|\s+$", "", text)
    return re.sub(r'\s+xmlns\s*=\s*"[^"]*"', "", text)


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def parse(text: str):
    """The root element, or None when the text is not a well-formed document
    (text after the root's end is ignored)."""
    if not text.startswith("<"):
        return None
    parser = ET.XMLPullParser(events=("start", "end"))
    try:
        parser.feed(text)
    except ET.ParseError:
        pass
    root, depth = None, 0
    try:
        for ev, el in parser.read_events():
            if ev == "start":
                root = el if root is None else root
                depth += 1
            else:
                depth -= 1
                if depth == 0:
                    return root
    except ET.ParseError:
        return None
    return None


def kids(el, name):
    return [c for c in el if local(c.tag) == name]


def text_of(el) -> str:
    return el.text or ""


def first_text(el, name):
    k = kids(el, name)
    return text_of(k[0]) if k else None


def attrs_of(el):
    """(Name, first Value or None, has Value) of each Attribute child."""
    out = []
    for a in kids(el, "Attribute"):
        names = kids(a, "Name")
        values = kids(a, "Value")
        out.append((text_of(names[0]) if names else None, text_of(values[0]) if values else None, bool(values)))
    return out


def fold(attrs, names):
    res = {n: "" for n in names}
    for n, v, _ in attrs:
        if n in res:
            res[n] = v if v is not None else ""
    return res


def flatten(records, spec):
    """records: dicts with topic, partition, offset, ingest_ms, value (bytes or
    None). Returns (change_rows, rejects) for distinct records."""
    seen = {}
    for r in records:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    rows, rejects = [], {}
    types = {o.name: o for o in spec.objects}
    for ident, r in seen.items():
        v = r["value"]
        if v is None:
            rejects[ident] = "null"
            continue
        text = normalize(v.decode("utf-8", "replace"))
        m = re.match(r"^<(?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*)(?:[\s/>]|$)", text)
        mtype = ROOT_TYPES.get(m.group(1)) if m else None
        root = parse(text)
        if root is None:
            rejects[ident] = "unparseable"
            continue
        if mtype is None:
            rejects[ident] = "unrouted"
            continue
        items = [root] if mtype == "add" else kids(root, "EntryItem")
        if mtype != "add" and not items:
            rejects[ident] = "no_items"
            continue
        if any(not kids(i, "EntryName") for i in items):
            rejects[ident] = "no_entry_name"
            continue
        bad = False
        for i in items:
            for n, _, has in attrs_of(i):
                if n in spec.scalars and not has:
                    bad = True
            for o in kids(i, "Object"):
                on = first_text(o, "Name")
                if on in types:
                    for n, _, has in attrs_of(o):
                        if n in types[on].fields and not has:
                            bad = True
        if bad:
            rejects[ident] = "no_value"
            continue
        si = kids(root, "SystemInfo")
        header = {h: ("" if mtype == "add" or not si else (first_text(si[0], h) or "")) for h in spec.header}
        cop = "" if mtype == "add" else (first_text(root, "ComplexOperId") or "")
        for ipos, i in enumerate(items):
            base = dict(header)
            base.update(ComplexOperId=cop, EntryName=first_text(i, "EntryName") or "", Seq=first_text(i, "Seq") or "")
            base.update(fold(attrs_of(i), spec.scalars))
            objs = kids(i, "Object") or [None]
            for opos, o in enumerate(objs):
                row = dict(base)
                opos = -1 if o is None else opos
                row.update(topic=ident[0], partition=ident[1], offset=ident[2], ingest_ms=r["ingest_ms"],
                           item_pos=ipos, object_pos=opos, object_type=None, object_values=None)
                if o is not None:
                    on = first_text(o, "Name")
                    if on in types:
                        row["object_type"] = on
                        vals = fold(attrs_of(o), types[on].fields)
                        row["object_values"] = [vals[f] for f in types[on].fields]
                key = f"{ident[0]}:{ident[1]}:{ident[2]}:{ipos}:{opos}"
                h = hashlib.md5(key.encode()).hexdigest()
                row["ts"] = f"{r['ingest_ms']}@{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
                row["ord"] = (r["ingest_ms"], ident[0], ident[1], ident[2], ipos, opos)
                rows.append(row)
    return rows, rejects


def snapshot(rows, spec, legacy=False):
    """One dict per non-empty key: latest non-empty scalars and collections."""
    out = {}
    by_key = {}
    for r in rows:
        if r[spec.key] != "":
            by_key.setdefault(r[spec.key], []).append(r)
    for key, rs in by_key.items():
        rs = sorted(rs, key=lambda r: r["ord"])
        rec = {}
        for c in spec.merged_columns:
            vals = [r[c] for r in rs if r[c] != ""]
            rec[c] = vals[-1] if vals else ""
        for o in spec.objects:
            versions = [r for r in rs if r["object_type"] == o.name]
            idx = o.fields.index(o.id_field)
            kept = []
            for r in versions:
                oid = r["object_values"][idx]
                if oid == "":
                    continue
                later_delete = any(
                    d["object_values"][idx] == oid and o.delete_flag
                    and d["object_values"][o.fields.index(o.delete_flag)] == "true" and d["ord"] >= r["ord"]
                    for d in versions)
                if not later_delete:
                    kept.append(r)
            texts = []
            for r in sorted(kept, key=lambda r: r["ord"], reverse=True):
                t = "".join(v + ";" for v in r["object_values"])
                if t not in texts:
                    texts.append(t)
            if legacy:
                rec[o.name] = (texts[0] + "".join(t + "#\n" for t in texts[1:])) if texts else ""
            else:
                rec[o.name] = "#\n".join(texts)
        out[key] = rec
    return out
