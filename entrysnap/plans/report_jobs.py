"""Monitoring and planning jobs: approximate counts and quantiles at scale,
a learned delivery-failure model, a volume forecast and shape anomaly scores."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrysnap.functions.timecols import utc_date, utc_hour
from entrysnap.operators import messages as msg
from entrysnap.plans.common import Inputs
from entrysnap.sources.checkpoints import saved

ID = msg.IDENTITY
# Records before this instant train the delivery-failure model; later ones are scored.
DEFAULT_TRAIN_UNTIL = datetime(2026, 11, 15, tzinfo=timezone.utc)


def _shapes(inp: Inputs) -> DataFrame:
    """Each record's shape once."""
    return message_shape(inp.prepared()).dropDuplicates(ID)


def _sender_col() -> F.Column:
    return F.expr("CASE WHEN message_type = 'add' THEN '' "
                  "ELSE coalesce(try_element_at(try_element_at(msg.SystemInfo, 1).`From`, 1), '') END")


def approx_distinct_persons_per_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per day and sender (HyperLogLog++)."""
    inp = Inputs.load(spark, folder)
    parsed = msg.parseable_routed(inp.prepared()).select(*ID, "ingest_ms", "items", "message_type",
                                                         _sender_col().alias("sender"))
    keys = msg.item_keys(parsed, inp.spec, [*ID, "ingest_ms", "sender"]).where(F.col(inp.spec.key) != "")
    return (keys.groupBy(utc_date(F.col("ingest_ms")).alias("ingest_date"), "sender")
                .agg(F.approx_count_distinct(inp.spec.key, rsd).cast("bigint").alias("persons_est")))


def approx_top_persons(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` heaviest persons by messages, and all others with more than a hundredth
    of the messages; counts aggregate partially on every task, so a hot person costs one
    counter per task."""
    inp = Inputs.load(spark, folder)
    keys = msg.item_keys(msg.parseable_routed(inp.prepared()), inp.spec).where(F.col(inp.spec.key) != "")
    pairs = keys.select(*ID, inp.spec.key).dropDuplicates([*ID, inp.spec.key])
    counts = pairs.groupBy(inp.spec.key).agg(F.count(F.lit(1)).alias("count_est"))
    order = [F.col("count_est").desc(), F.col(inp.spec.key)]
    # A hundred persons at most can have more than a hundredth each.
    total = counts.agg(F.sum("count_est").alias("total"))
    heavy = counts.join(F.broadcast(total), F.col("count_est") * 100 > F.col("total"), "left_semi")
    top = counts.orderBy(*order).limit(k).union(heavy).distinct()
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), inp.spec.key,
                      F.col("count_est").cast("bigint"))


def approx_payload_size_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Payload size percentiles per message type (rank error below n/accuracy)
    and the exact maximum."""
    inp = Inputs.load(spark, folder)
    from entrysnap.functions.text import normalize_payload, utf8_text
    mtype = msg.message_type_of(normalize_payload(utf8_text(F.col("value"))), inp.routes.root_types)
    sized = (inp.topic().where(F.col("value").isNotNull())
             .select(*ID, F.coalesce(mtype, F.lit("none")).alias("message_type"),
                     F.octet_length("value").cast("bigint").alias("size")).dropDuplicates(ID))
    agg = sized.groupBy("message_type").agg(F.count(F.lit(1)).alias("n"),
                                            F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q"),
                                            F.max("size").alias("max_bytes"))
    return agg.select("message_type", F.col("n").cast("bigint"), F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"),
                      F.col("max_bytes").cast("bigint"))


def message_shape(prepared: DataFrame) -> DataFrame:
    """Per record: size, item, attribute and object counts, sender, hour and
    weekday of arrival."""
    n_attrs = F.expr("aggregate(coalesce(items, array()), 0, (acc, i) -> acc + coalesce(size(i.Attribute), 0))")
    n_objs = F.expr("aggregate(coalesce(items, array()), 0, (acc, i) -> acc + coalesce(size(i.Object), 0))")
    ok = F.col("msg").isNotNull() & F.col("msg._corrupt_record").isNull()
    return prepared.select(
        *ID, "ingest_ms", F.coalesce("message_type", F.lit("none")).alias("message_type"),
        F.coalesce(F.octet_length("payload"), F.lit(0)).cast("double").alias("bytes"),
        F.when(ok, F.size(F.coalesce("items", F.array()))).otherwise(0).cast("double").alias("n_items"),
        F.when(ok, n_attrs).otherwise(0).cast("double").alias("n_attributes"),
        F.when(ok, n_objs).otherwise(0).cast("double").alias("n_objects"),
        F.when(ok, _sender_col()).otherwise(F.lit("")).alias("sender"),
        utc_hour(F.col("ingest_ms")).cast("double").alias("hour"),
        F.dayofweek(utc_date(F.col("ingest_ms"))).cast("double").alias("weekday"))


def delivery_failure_model(spark: SparkSession, folder: str, train_until=DEFAULT_TRAIN_UNTIL) -> DataFrame:
    """Probability that a record's first forwarding attempt fails, from a
    logistic regression trained on earlier records' first attempts."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
    from entrysnap.plans.common import to_ms
    inp = Inputs.load(spark, folder)
    first = (inp.table("delivery_outcomes").where(F.col("attempt") == 1).dropDuplicates([*ID, "attempt"])
             .select(*ID, "endpoint_url", (F.col("outcome") != "ok").cast("double").alias("label")))
    # Stored, as each step of the training passes over all rows.
    data = saved(_shapes(inp).join(first, ID).withColumn("log_bytes", F.log1p("bytes")), "message-shapes")
    cats = ["message_type", "sender", "endpoint_url"]
    # Hashing needs no list of all senders.
    stages = [FeatureHasher(inputCols=cats, outputCol="hashed", numFeatures=4096)]
    nums = ["log_bytes", "n_items", "n_attributes", "n_objects", "hour", "weekday"]
    stages.append(VectorAssembler(inputCols=nums, outputCol="nums"))
    stages.append(StandardScaler(inputCol="nums", outputCol="nums_s"))
    stages.append(VectorAssembler(inputCols=["nums_s", "hashed"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    cut = to_ms(train_until)
    train = data.where(F.col("ingest_ms") < cut)
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data.where(F.col("ingest_ms") >= cut))
    from pyspark.ml.functions import vector_to_array
    return scored.select(*ID, vector_to_array("probability")[1].alias("p_fail"))


def message_volume_forecast(spark: SparkSession, folder: str, history_days: int = 28) -> DataFrame:
    """Next-day message count per sender: the mean of the last seven days, scaled by the
    sender's weekday profile over the history (whole weeks). A sender that was silent
    for seven days gets 0."""
    inp = Inputs.load(spark, folder)
    shapes = _shapes(inp).select("sender", utc_date(F.col("ingest_ms")).alias("day"))
    daily = shapes.groupBy("sender", "day").agg(F.count(F.lit(1)).alias("messages"))
    last_day = daily.agg(F.max("day").alias("last_day"))
    d = daily.crossJoin(F.broadcast(last_day)).where(F.col("day") > F.date_sub("last_day", history_days))
    # Days without messages count as 0 in every mean, so all divide by calendar days.
    next_day = F.date_add("last_day", 1)
    sums = d.groupBy("sender", next_day.alias("forecast_date")).agg(
        F.sum("messages").alias("total"),
        F.sum(F.when(F.col("day") > F.date_sub("last_day", 7), F.col("messages")).otherwise(0)).alias("recent"),
        F.sum(F.when(F.dayofweek("day") == F.dayofweek(next_day), F.col("messages")).otherwise(0)).alias("same_weekday"))
    recent_mean = F.col("recent") / 7.0
    factor = (F.col("same_weekday") / (history_days / 7.0)) / (F.col("total") / float(history_days))
    return sums.select("sender", "forecast_date", (recent_mean * factor).alias("forecast_messages"),
                       recent_mean.alias("recent_mean"))


def payload_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each message's shape is against its sender's traffic: the
    largest absolute z-score over log size and item, attribute and object
    counts."""
    inp = Inputs.load(spark, folder)
    s = _shapes(inp).withColumn("log_bytes", F.log1p("bytes"))
    feats = ["log_bytes", "n_items", "n_attributes", "n_objects"]
    stats = s.groupBy("sender").agg(*[F.avg(f).alias(f"{f}_m") for f in feats],
                                    *[F.stddev_pop(f).alias(f"{f}_s") for f in feats])
    j = s.join(stats, "sender")
    z = [F.abs(F.col(f) - F.col(f"{f}_m")) / F.greatest(F.col(f"{f}_s"), F.lit(1e-9)) for f in feats]
    zs = [F.when(F.col(f"{f}_s") > 0, zi).otherwise(F.lit(0.0)) for f, zi in zip(feats, z)]
    return j.select(*ID, "sender", "message_type", "bytes", "n_items", "n_attributes", "n_objects",
                    F.greatest(*zs).alias("anomaly_score"))
