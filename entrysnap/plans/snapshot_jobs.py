"""Snapshot jobs: the current-state table, its merge steps and the reports
built on profiles and their histories."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.operators import messages as msg
from entrysnap.operators import profiles as prof
from entrysnap.operators import snapshot as snap
from entrysnap.plans.common import DEFAULT_AS_OF, LOOKBACK_MS, Inputs, to_ms
from entrysnap.sources import rawlog
from entrysnap.sources.checkpoints import ensure_checkpoint_dir, saved
from entrysnap.sources.tables import load_spec, read_table
from entrysnap.sources.versioned import replace_table
from entrysnap.spec import EntitySpec

# Default earlier point of the snapshot comparison.
DEFAULT_DIFF_FROM = datetime(2026, 11, 15, tzinfo=timezone.utc)


def _rows(inp: Inputs, lookback) -> DataFrame:
    if lookback == "none":
        return inp.change_rows(None)
    return inp.change_rows(DEFAULT_AS_OF if lookback == "default" else lookback, LOOKBACK_MS)


def _stored_rows(inp: Inputs, as_of, until=None) -> DataFrame:
    """Change rows for jobs that merge them more than once."""
    return saved(snap.merge_columns(inp.change_rows(as_of, LOOKBACK_MS, until), inp.spec), "change-rows")


def snapshot_of(inp: Inputs, as_of=DEFAULT_AS_OF, lookback_ms: int = LOOKBACK_MS, legacy: bool = False,
                until=None) -> DataFrame:
    return snap.build_snapshot(inp.change_rows(as_of, lookback_ms, until), inp.spec, legacy=legacy)


def build_snapshot(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lookback_ms: int = LOOKBACK_MS,
                   legacy: bool = False) -> DataFrame:
    """One current row per person from the last 42 days of change messages."""
    return snapshot_of(Inputs.load(spark, folder), as_of, lookback_ms, legacy)


def latest_non_empty(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                     lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Newest non-empty value per person of every merged scalar column."""
    inp = Inputs.load(spark, folder)
    return snap.latest_non_empty(inp.change_rows(as_of, lookback_ms), inp.spec)


def collect_history(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                    lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Each person's change-row versions, oldest first."""
    inp = Inputs.load(spark, folder)
    return snap.collect_history(inp.change_rows(as_of, lookback_ms), inp.spec)


def _versions(inp: Inputs, lookback="default") -> DataFrame:
    """Object versions, once per change row (replayed copies dropped)."""
    return snap.object_versions(_rows(inp, lookback), inp.spec).dropDuplicates(["version"])


def object_history(spark: SparkSession, folder: str, lookback="default") -> DataFrame:
    """Every object version per person and type, newest first, tombstones
    included; lookback='none' takes all records."""
    inp = Inputs.load(spark, folder)
    return snap.object_history(_versions(inp, lookback), inp.spec)


def _survivors(inp: Inputs) -> DataFrame:
    return snap.apply_tombstones(_versions(inp), inp.spec)


def apply_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Object versions left after deletes remove themselves and older versions."""
    inp = Inputs.load(spark, folder)
    return _survivors(inp).select(inp.spec.key, "object_type", "object_id", "version", "deleted", "record")


def distinct_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving records per person and type, duplicates dropped, newest first."""
    inp = Inputs.load(spark, folder)
    return snap.distinct_objects(_survivors(inp), inp.spec).select(inp.spec.key, "object_type", "position", "record")


def serialize_objects(spark: SparkSession, folder: str, legacy: bool = False) -> DataFrame:
    """Each person's collection of one object type as one delimited text."""
    inp = Inputs.load(spark, folder)
    return snap.serialize_objects(snap.newest_distinct(_survivors(inp), inp.spec), inp.spec, legacy)


def object_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot's collections as rows with their field values as a list."""
    inp = Inputs.load(spark, folder)
    kept = snap.distinct_objects(_survivors(inp), inp.spec)
    return kept.select(inp.spec.key, "object_type", "position", "object_id", F.col("object_values").alias("fields"))


def object_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Life of each object over all records: seen, versions, deletes, alive,
    returned after a delete."""
    inp = Inputs.load(spark, folder)
    return prof.object_lifecycle(_versions(inp, "none"), inp.spec)


def orphan_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes of object ids never seen before for that person and type."""
    inp = Inputs.load(spark, folder)
    return prof.orphan_tombstones(_versions(inp, "none"), inp.spec)


def object_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Object traffic per declared type over all records."""
    inp = Inputs.load(spark, folder)
    life = prof.object_lifecycle(_versions(inp, "none"), inp.spec)
    return prof.object_activity_summary(inp.change_rows(None), inp.spec, life)


def scalar_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of every scalar value per person over all records."""
    inp = Inputs.load(spark, folder)
    return prof.scalar_value_history(inp.change_rows(None), inp.spec)


def attribute_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each scalar attribute is set and changed, over all records."""
    inp = Inputs.load(spark, folder)
    return prof.attribute_change_counts(inp.change_rows(None), inp.spec)


def entity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's messages in arrival order, for support lookups."""
    inp = Inputs.load(spark, folder)
    return prof.entity_timeline(inp.change_rows(None), inp.spec)


def entity_activity_top_k(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The persons with the most change rows over all records."""
    inp = Inputs.load(spark, folder)
    return prof.entity_activity_top_k(inp.change_rows(None), inp.spec, k)


def attribute_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current profiles with a value in each snapshot column."""
    inp = Inputs.load(spark, folder)
    return prof.attribute_fill_rates(snapshot_of(inp), inp.spec)


def snapshot_diff(spark: SparkSession, folder: str, t1=DEFAULT_DIFF_FROM, t2=DEFAULT_AS_OF) -> DataFrame:
    """Changed columns per person between the snapshots as they stood at t1 and t2."""
    inp = Inputs.load(spark, folder)
    times = sorted((to_ms(t1), to_ms(t2)))
    rows = _stored_rows(inp, times[0], until=times[1])

    def at(t: int) -> DataFrame:
        return snap.build_snapshot(snap.filter_lookback_ms(rows, t, LOOKBACK_MS).where(F.col("ingest_ms") <= t), inp.spec)

    return prof.snapshot_diff(at(to_ms(t1)), at(to_ms(t2)), inp.spec)


def snapshot_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_DIFF_FROM, lookback_ms: int = LOOKBACK_MS,
                   upper_bound=None) -> DataFrame:
    """The snapshot as it stood at a given time, its message and item columns as one list.

    Records count up to ``upper_bound``, by default ``as_of``; 'none' counts later ones too."""
    inp = Inputs.load(spark, folder)
    until = {None: as_of, "none": None}.get(upper_bound, upper_bound)
    return with_header_list(snapshot_of(inp, as_of, lookback_ms, until=until), inp.spec)


def with_header_list(table: DataFrame, spec: EntitySpec) -> DataFrame:
    listed = [*spec.header, *spec.item_fields]
    others = [c for c in table.columns if c not in (spec.version, *listed)]
    return table.select(spec.version, F.array(*(c for c in table.columns if c in listed)).alias("header"), *others)


def write_snapshot(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lookback_ms: int = LOOKBACK_MS,
                   target: str = "person_snapshot", location: str | None = None,
                   spec_file: str | None = None) -> DataFrame:
    """The snapshot computed from the binary message log and stored in the table
    ``target``, which keeps its former content until the new one is complete.

    Log cells have no topic position, so their row key orders messages of the same
    millisecond. The spec comes from ``spec_file`` (JSON) if given, else from its table.
    Returned is the stored table, its message and item columns as one list."""
    if spec_file:
        spec = EntitySpec.from_json(spark.read.text(spec_file, wholetext=True).first()[0])
    else:
        spec = load_spec(spark, folder)
    cells = rawlog.decode_cells(read_table(spark, folder, "log_cells"))
    recent = snap.filter_lookback_ms(cells, to_ms(as_of), lookback_ms)
    records = recent.select(F.lit("").alias("topic"), F.lit(0).alias("partition"), F.col("row_key_ms").alias("offset"),
                            "ingest_ms", "payload")
    rows = msg.change_rows(msg.prepare_records(records, spec, text_col="payload"), spec)
    return with_header_list(replace_table(snap.build_snapshot(rows, spec), target, location), spec)


def validate_snapshot_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Current identity-document and contact values that break format rules."""
    inp = Inputs.load(spark, folder)
    return prof.format_violations(snapshot_of(inp), inp.spec)


def duplicate_person_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of current profiles sharing an identity number."""
    inp = Inputs.load(spark, folder)
    return prof.duplicate_candidates(snapshot_of(inp), inp.spec)


def linked_person_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of current profiles via shared identity numbers and
    relatives' Snils."""
    inp = Inputs.load(spark, folder)
    ensure_checkpoint_dir(spark)
    rows = _stored_rows(inp, DEFAULT_AS_OF)
    snapshot = snap.build_snapshot(rows, inp.spec).checkpoint()
    survivors = snap.apply_tombstones(snap.object_versions(rows, inp.spec), inp.spec)
    current = snap.newest_distinct(survivors, inp.spec).select(
        inp.spec.key, "object_type", F.col("object_values").alias("fields")).checkpoint()
    return prof.linked_person_groups(snapshot, current, inp.spec)
