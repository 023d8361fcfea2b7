"""The entity spec: which header fields, scalar attributes and object types a
message may carry, and how change rows and snapshot rows are laid out.

The spec is configuration, fixed per run. It is read once on the driver (from a
spec table, a JSON document, or built in code) and then only used to generate
column expressions, so no data ever passes through it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ObjectType:
    """One child-object type: its field names in spec order, id field and
    optional delete flag field."""

    name: str
    fields: tuple[str, ...]
    id_field: str
    delete_flag: str | None = None

    @property
    def first_field(self) -> str:
        return self.fields[0]


@dataclass(frozen=True)
class EntitySpec:
    """Layout of change rows and snapshots.

    Change row: ``version`` + header + item fields + scalars + every object
    type's fields. Snapshot: ``version`` + header + item fields + scalars + one
    collection column per object type.
    """

    header: tuple[str, ...]
    scalars: tuple[str, ...]
    objects: tuple[ObjectType, ...]
    key: str = "LoginName"
    version: str = "ts"
    item_fields: tuple[str, ...] = ("ComplexOperId", "EntryName", "Seq")
    _by_name: dict = field(default_factory=dict, compare=False, repr=False)

    def __post_init__(self):
        if self.key not in self.scalars:
            raise ValueError(f"entity key {self.key!r} must be a scalar column")
        names = [o.name for o in self.objects]
        if len(set(names)) != len(names):
            raise ValueError("object type names must be unique")
        for o in self.objects:
            if o.id_field not in o.fields:
                raise ValueError(f"{o.name}: id field {o.id_field!r} is not one of its fields")
            if o.delete_flag is not None and o.delete_flag not in o.fields:
                raise ValueError(f"{o.name}: delete flag {o.delete_flag!r} is not one of its fields")
        self._by_name.update({o.name: o for o in self.objects})

    # ---- layouts -------------------------------------------------------
    @property
    def merged_columns(self) -> tuple[str, ...]:
        """Columns merged by latest non-empty value: version, header, item, scalars."""
        return (self.version, *self.header, *self.item_fields, *self.scalars)

    @property
    def object_fields(self) -> tuple[str, ...]:
        return tuple(f for o in self.objects for f in o.fields)

    @property
    def change_columns(self) -> tuple[str, ...]:
        return (*self.merged_columns, *self.object_fields)

    @property
    def snapshot_columns(self) -> tuple[str, ...]:
        return (*self.merged_columns, *(o.name for o in self.objects))

    @property
    def object_type_names(self) -> tuple[str, ...]:
        return tuple(o.name for o in self.objects)

    def object_type(self, name: str) -> ObjectType:
        return self._by_name[name]

    # ---- loading -------------------------------------------------------
    @classmethod
    def from_rows(cls, rows) -> "EntitySpec":
        """Build from spec-table rows (dicts or Rows) with column_name,
        change_position, section, object_type, role and snapshot_position."""
        rows = [r.asDict() if hasattr(r, "asDict") else dict(r) for r in rows]

        def pos(i_r):
            i, r = i_r
            # Order by change position, else snapshot position, else table order.
            for k in ("change_position", "snapshot_position"):
                v = r.get(k)
                if v is not None and v == v:
                    return (0, float(v), i)
            return (1, 0.0, i)

        fields = [r for _, r in sorted(enumerate(rows), key=pos) if r["section"] != "collection"]
        by_section: dict[str, list[dict]] = {}
        for r in fields:
            by_section.setdefault(r["section"], []).append(r)
        version = by_section["version"][0]["column_name"] if by_section.get("version") else "ts"
        header = tuple(r["column_name"] for r in by_section.get("header", []))
        item_fields = tuple(r["column_name"] for r in by_section.get("item", []))
        scalars = tuple(r["column_name"] for r in by_section.get("scalar", []))
        keys = [r["column_name"] for r in by_section.get("scalar", []) if r["role"] == "entity_key"]
        order: list[str] = []
        per_type: dict[str, list[dict]] = {}
        object_fields = by_section.get("object", [])
        types = [r.get("object_type") for r in object_fields]
        for i, r in enumerate(object_fields):
            t = types[i]
            if t is None:
                # The fields of a type stand together, so its neighbours tell.
                around = {next((x for x in side if x), None) for side in (types[i::-1], types[i:])}
                if len(around) > 1 or None in around:
                    raise ValueError(f"object field {r['column_name']!r} has no object type")
                t = around.pop()
            if t not in per_type:
                order.append(t)
                per_type[t] = []
            per_type[t].append(r)
        objects = []
        for t in order:
            rs = per_type[t]
            ids = [r["column_name"] for r in rs if r["role"] == "id"]
            if not ids:
                raise ValueError(f"object type {t!r} has no id field")
            flags = [r["column_name"] for r in rs if r["role"] == "delete_flag"]
            objects.append(ObjectType(t, tuple(r["column_name"] for r in rs), ids[0],
                                      flags[0] if flags else None))
        return cls(header=header, scalars=scalars, objects=tuple(objects),
                   key=keys[0] if keys else scalars[0], version=version,
                   item_fields=item_fields or ("ComplexOperId", "EntryName", "Seq"))

    @classmethod
    def from_table(cls, spec_df: DataFrame) -> "EntitySpec":
        """Read a spec table (one row per column; about 150 rows) on the driver."""
        return cls.from_rows(spec_df.collect())

    @classmethod
    def from_json(cls, doc: str | dict) -> "EntitySpec":
        """Build from a JSON document::

            {"key": "LoginName", "header": [...], "scalars": [...],
             "objects": [{"name": ..., "fields": [...], "id": ..., "delete": ...}]}

        or with the keys of older configuration files, where the lists about objects
        run side by side and '' means no delete flag::

            {"systeminfo": [...], "singles": [...], "objectnames": [...],
             "objectkeys": [[...], ...], "mains": [id fields], "dels": [delete flags]}
        """
        d = json.loads(doc) if isinstance(doc, str) else doc
        if "singles" in d:
            per_type = zip(d["objectnames"], d["objectkeys"], d["mains"], d["dels"], strict=True)
            return cls(header=tuple(d["systeminfo"]), scalars=tuple(d["singles"]),
                       objects=tuple(ObjectType(name, tuple(fields), main, delete or None)
                                     for name, fields, main, delete in per_type))
        objects = tuple(ObjectType(o["name"], tuple(o["fields"]), o["id"], o.get("delete"))
                        for o in d.get("objects", []))
        return cls(header=tuple(d.get("header", [])), scalars=tuple(d["scalars"]), objects=objects,
                   key=d.get("key", "LoginName"), version=d.get("version", "ts"),
                   item_fields=tuple(d.get("item_fields", ("ComplexOperId", "EntryName", "Seq"))))

    def to_json(self) -> str:
        return json.dumps({
            "key": self.key, "version": self.version, "header": list(self.header),
            "item_fields": list(self.item_fields), "scalars": list(self.scalars),
            "objects": [{"name": o.name, "fields": list(o.fields), "id": o.id_field,
                         "delete": o.delete_flag} for o in self.objects],
        })
