"""Publishing records to the change topic.

With a Kafka connector on the classpath, records go to the broker with
``format('kafka')``; without one, a Parquet folder with the topic's record
columns stands in for the topic, so the same jobs run and can be checked on
files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topic_records(records: DataFrame, target: str, kafka_options: dict | None = None,
                        order_within: tuple[str, ...] = (), order_by: tuple[str, ...] = ()) -> None:
    """Publish ``key``/``value`` records (plus any header columns).

    ``kafka_options`` (bootstrap servers, topic) selects the broker; otherwise
    ``target`` is the folder standing in for the topic. ``order_within`` and
    ``order_by`` keep records of one source partition together and in order."""
    df = records
    if order_within:
        df = df.repartition(*order_within).sortWithinPartitions(*order_within, *order_by)
    if kafka_options:
        df.select("key", "value").write.format("kafka").options(**kafka_options).save()
        return
    df.write.mode("append").parquet(target)
