"""Avro archive of raw payloads: one record ``{rec: string}`` per message."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# The built-in Avro source, by class name (the short name needs the
# separately packaged module on some installations).
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

ARCHIVE_SCHEMA = json.dumps({
    "type": "record", "name": "Archive", "namespace": "entrysnap",
    "fields": [{"name": "rec", "type": ["null", "string"]}],
})


def write_avro_archive(recs: DataFrame, path: str, mode: str = "append") -> None:
    recs.select("rec").write.format(AVRO_FORMAT).option("avroSchema", ARCHIVE_SCHEMA).mode(mode).save(path)


def read_avro_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", ARCHIVE_SCHEMA).load(path)
