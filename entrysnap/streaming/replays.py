"""Telling replayed records of the topic stream from new ones.

Offsets rise by one in each partition of a topic, so what has been seen is kept as ranges of
offsets, not one by one: the state grows with gaps in the topic, not with its records, and
no record ever comes too late to be told."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, StructType

#: So many offsets of a partition share one state. A backlog is spread over tasks by them.
BLOCK = 100_000


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges from ``starts`` up to, but without, ``ends``, and different ``offsets``
    outside them, as ranges that don't touch each other."""
    starts, ends = np.concatenate([starts, offsets]), np.concatenate([ends, offsets + 1])
    # Where one range ends and another starts, they are one.
    return np.setdiff1d(starts, ends), np.setdiff1d(ends, starts)


def mark_replays(stream: DataFrame) -> DataFrame:
    """``stream`` with ``replayed``: whether its (topic, partition, offset) came before, in
    this batch or an earlier one. Of equal records in a batch one counts as the first.

    Rows pass through Python, so project what is needed before."""
    columns = stream.columns
    schema = StructType(stream.schema.fields).add("replayed", BooleanType())

    def mark(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        for rows in batches:
            offsets = rows["offset"].to_numpy(np.int64)
            # Outside all ranges, as many have started as have ended.
            seen = np.searchsorted(starts, offsets, "right") > np.searchsorted(ends, offsets, "right")
            starts, ends = add_offsets(starts, ends, np.unique(offsets[~seen]))
            yield rows[columns].assign(replayed=seen | rows["offset"].duplicated().to_numpy())
        state.update((starts.tolist(), ends.tolist()))

    blocks = stream.withColumn("block", F.expr(f"offset DIV {BLOCK}"))
    return blocks.groupBy("topic", "partition", "block").applyInPandasWithState(
        mark, schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout)


def without_replays(stream: DataFrame) -> DataFrame:
    return mark_replays(stream).where("NOT replayed").drop("replayed")
