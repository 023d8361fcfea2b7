"""Jobs that use a message's content several times parse it once, and no step's work or
memory grows with the square of a person's rows."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from entrysnap.operators import snapshot as snap
from entrysnap.operators.ranking import numbered
from entrysnap.plans import forward_jobs, log_jobs, report_jobs, snapshot_jobs
from entrysnap.plans.common import Inputs


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_history_of_a_person_is_merged_by_hours(spark):
    inp = Inputs.load(spark, data_dir("sf0.001"))
    rows = inp.change_rows()
    history = snap.collect_history(rows.union(rows), inp.spec)
    assert "array_distinct" not in plan(history)
    expected = {}
    for r in rows.where("LoginName != ''").select("LoginName", "ord", F.col(inp.spec.version).alias("v")).distinct().collect():
        expected.setdefault(r.LoginName, []).append((tuple(r.ord), r.v))
    assert {r.LoginName: (r.n_rows, r.versions) for r in history.collect()} == {
        k: (len(v), [x for _, x in sorted(v)]) for k, v in expected.items()}


@pytest.mark.parametrize("job", [
    log_jobs.sent_time_skew_report, log_jobs.daily_message_volume, report_jobs.delivery_failure_model,
    snapshot_jobs.snapshot_diff, snapshot_jobs.linked_person_groups, forward_jobs.append_audit_log], ids=lambda j: j.__name__)
def test_results_come_from_stored_parses(spark, job):
    assert "from_xml" not in plan(job(spark, data_dir("sf0.001")))


def test_envelopes_of_all_types_come_from_one_parse(spark):
    inp = Inputs.load(spark, data_dir("sf0.001"))
    assert plan(forward_jobs.all_rendered(inp, inp.prepared())).count("from_xml") == 1


def test_counts_for_row_numbers_are_not_broadcast(spark):
    rows = spark.range(100).select((F.col("id") % 3).alias("key"), F.struct((F.col("id") * 3_600_000).alias("ingest_ms")).alias("ord"))
    out = numbered(rows, ["key"], "n")
    assert "Broadcast" not in out._jdf.queryExecution().sparkPlan().toString()
    assert out.where("key = 0").agg(F.max("n")).first()[0] == 34
