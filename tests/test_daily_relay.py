"""Daily runs of the relay on made-up topics, some of which die or are repeated."""

import tempfile
import uuid
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from entrysnap.operators.delivery import Transport
from entrysnap.plans.common import Inputs
from entrysnap.plans.daily_relay import DailyRelay, daily_relay
from entrysnap.sources.rawlog import new_table_name
from helpers import records, update
from test_job_guarantees import DAY, folder_with_topic, person

NO_NAME = update().replace("</UpdateEntryRequest>", "<EntryItem></EntryItem></UpdateEntryRequest>")
FIRST = date(2026, 10, 2)
START = (FIRST - date(1970, 1, 1)).days * DAY


def transport(sent: str, fails: int = 0, dies_at: int | None = None):
    """A stand-in that notes each envelope's key in a folder, rejects the first ``fails``
    offsets, and ends its process' task at offset ``dies_at``."""
    class Noting(Transport):
        def send(self, url, key, envelope, hint):
            offset = int(key.rsplit(":", 1)[1])
            if offset == dies_at:
                raise SystemExit("made-up crash")
            Path(sent, f"{offset}-{uuid.uuid4().hex}").touch()
            return "rejected" if offset < fails else "ok"
    return Noting


def test_nothing_is_sent_again_after_ok(spark):
    topic = records(spark, [person(f"p{i}", "x") for i in range(6)] + ["junk", NO_NAME], START, 1_000).coalesce(1)
    later = records(spark, [person("q", "x")], START + 2 * DAY, partition=1)
    inp = Inputs.load(spark, folder_with_topic(spark, topic.union(topic)))
    sent = tempfile.mkdtemp(prefix="entrysnap-sent-")
    relay = DailyRelay(inp, tempfile.mkdtemp(prefix="entrysnap-daily-"), new_table_name("daily"), transport(sent, 2, 4), at_once=1)

    def count():
        return Counter(int(p.name.split("-")[0]) for p in Path(sent).iterdir())

    with pytest.raises(Exception, match="made-up crash|SystemExit|crashed|exited"):
        relay.run(topic, FIRST)
    before = count()
    assert before and 4 not in before
    relay.transport_factory = transport(sent, 2)
    relay.run(topic, FIRST)
    assert count() == dict.fromkeys(range(6), 1)
    # The second day has no records, but what was rejected is sent again, and then nothing.
    relay.transport_factory = transport(sent, 1)
    assert relay.run(topic.where("false"), date(2026, 10, 3)) == 2
    assert relay.run(topic.where("false"), date(2026, 10, 3)) == relay.run(topic, FIRST) == 0
    relay.transport_factory = transport(sent)
    assert relay.run(later, date(2026, 10, 4)) == 2
    assert count() == {0: 4, 1: 2, 2: 1, 3: 1, 4: 1, 5: 1}
    state = {(r.partition, r.offset): tuple(r)[3:] for r in relay.state().collect()}
    assert state == {(0, 0): (3, "ok", date(2026, 10, 4)), (0, 1): (2, "ok", date(2026, 10, 3)), (0, 7): (0, "not_rendered", None),
                     (1, 0): (1, "ok", date(2026, 10, 4))} | {(0, i): (1, "ok", FIRST) for i in range(2, 6)}
    assert relay.log.read().count() == 9
    assert spark.read.text(f"{relay.location}/audit").count() == 7


def test_answers_follow_the_recorded_attempts(spark):
    folder = folder_with_topic(spark, records(spark, [person(f"p{i}", "x") for i in range(4)], START, DAY))
    # Made-up attempts: record 0 succeeds at the third, 1 at the first, 2 and 3 never.
    attempts = [(0, 1, "error"), (0, 2, "rejected"), (0, 3, "ok"), (1, 1, "ok"), (1, 1, "ok"), (2, 1, "error")]
    spark.createDataFrame(attempts, "offset long, attempt int, outcome string").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "*").write.parquet(f"{folder}/delivery_outcomes.parquet")
    got = {r.offset: tuple(r)[3:] for r in daily_relay(spark, folder).collect()}
    assert got == {0: (3, "ok", date(2026, 10, 4)), 1: (1, "ok", date(2026, 10, 3)), 2: (2, "timeout", None), 3: (1, "timeout", None)}
