"""Jobs for the owners of profile data: one profile per person, conflicts between sending
systems, the source of every value, merged objects, and what receivers have missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.operators import incremental as inc
from entrysnap.operators import reconciliation as rec
from entrysnap.plans.common import DEFAULT_AS_OF, LOOKBACK_MS, Inputs, to_ms
from entrysnap.plans.snapshot_jobs import with_header_list
from entrysnap.sources.checkpoints import ensure_checkpoint_dir
from entrysnap.sources.versioned import replace_table


def golden_profiles(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """One current profile per person from everything known under any of their logins, which
    are linked by a shared Snils or Inn."""
    inp = Inputs.load(spark, folder)
    ensure_checkpoint_dir(spark)
    rows = inp.change_rows(as_of, lookback_ms, until=as_of)
    return with_header_list(rec.golden_profiles(rows, inp.spec, to_ms(as_of), lookback_ms), inp.spec)


def sender_conflicts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Values about which sending systems disagree, and which of them the snapshot has."""
    inp = Inputs.load(spark, folder)
    return rec.sender_conflicts(inp.change_rows(as_of, lookback_ms, until=as_of), inp.spec)


def profile_sources(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """The message and sender behind everything in the snapshot, and when it will expire."""
    inp = Inputs.load(spark, folder)
    return rec.profile_sources(inp.change_rows(as_of, lookback_ms, until=as_of), inp.spec, lookback_ms)


def downstream_drift(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """What receivers believe about persons, where undelivered messages make it differ from
    the snapshot. A record counts as delivered once one attempt has ended 'ok'.

    Messages are parsed once, into the parts of which both snapshots are made."""
    inp = Inputs.load(spark, folder)
    ensure_checkpoint_dir(spark)
    parts = inc.snapshot_parts(inp.change_rows(as_of, lookback_ms, until=as_of), inp.spec).checkpoint()
    ok = inp.table("delivery_outcomes").where("outcome = 'ok'").select("topic", "partition", "offset").distinct()
    arrived = [F.col(f"ord.{c}") == ok[c] for c in ok.columns]
    ours, theirs = (inc.snapshot_from_parts(inc.merge_parts(p, inp.spec, to_ms(as_of), lookback_ms), inp.spec, to_ms(as_of))
                    for p in (parts, parts.join(ok, arrived, "left_semi")))
    return rec.downstream_drift(ours, theirs, inp.spec)


def merge_objects(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lookback_ms: int = LOOKBACK_MS,
                  target: str = "current", location: str | None = None) -> DataFrame:
    """One current record per child object, each field with its newest non-empty value.

    Also replaces one table per object type, such as ``current_vehicle``, with the type's
    fields as columns; their files go below ``location``, by default beside the warehouse's."""
    inp = Inputs.load(spark, folder)
    ensure_checkpoint_dir(spark)
    objects = rec.merge_objects(inp.change_rows(as_of, lookback_ms, until=as_of), inp.spec).checkpoint()
    for o in inp.spec.objects:
        fields = [F.expr(f"values[{i}]").alias(f) for i, f in enumerate(o.fields)]
        table = f"{target}_{o.name.lower()}"
        replace_table(objects.where(F.col("object_type") == o.name).select(inp.spec.key, *fields, "versions", "changed_ms"),
                      table, location and f"{location.rstrip('/')}/{table}")
    return objects.select(inp.spec.key, "object_type", "object_id", rec.filled_fields(inp.spec).alias("fields"),
                          "versions", "changed_ms")
