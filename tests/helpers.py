"""Builders of small, made-up topic records for tests."""

from datetime import datetime, timezone

from entrysnap.spec import EntitySpec, ObjectType

SMALL_SPEC = EntitySpec(
    header=("From", "To", "MessageId"),
    scalars=("LoginName", "Email", "MPPhoneMobile"),
    objects=(ObjectType("VEHICLE", ("VehicleDescription", "VehicleId", "VehicleDelete"), "VehicleId",
                        "VehicleDelete"),),
)

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
                "timestampType int")


def attr(name, *values):
    vals = "".join(f"<Value>{v}</Value>" for v in values)
    return f"<Attribute><Name>{name}</Name>{vals}</Attribute>"


def obj(name, *attrs):
    return f"<Object><Name>{name}</Name>{''.join(attrs)}</Object>"


def update(*items, header="<SystemInfo><From>portal</From><To>hub</To></SystemInfo>"):
    body = "".join(f"<EntryItem><EntryName>user</EntryName>{i}</EntryItem>" for i in items)
    return f'<UpdateEntryRequest xmlns="urn:example:entries">{header}{body}</UpdateEntryRequest>'


def records(spark, payloads, start_ms=1_000, step_ms=1_000, topic="t", partition=0):
    """Topic rows: one per payload, offsets 0.., times start_ms + i * step_ms."""
    rows = []
    for i, p in enumerate(payloads):
        ms = start_ms + i * step_ms
        rows.append((None, None if p is None else p.encode("utf-8"), topic, partition, i,
                     datetime.fromtimestamp(ms / 1000, tz=timezone.utc), 0))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
