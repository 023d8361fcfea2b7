"""Removing passages that an earlier document already has.

A byte goes if it lies in a string of 50 bytes that also occurs in a document with
a smaller id. Only a few places of each text have to meet those of others:

1. Anchors. In every 50 bytes the 16-byte string with the least hash is an anchor,
   so two equal strings of 50 bytes have the same anchor at the same place.
2. An anchor whose whole surroundings (all strings of 50 bytes around it) occur
   around the same anchor in an earlier document is settled by a hash.
3. Where surroundings differ, at the ends of repeated passages, they are compared
   byte by byte. The earliest surroundings of each anchor go into a run-length
   index, and the others are streamed through it. Strings it does not find may
   still be shared by two later documents, which an exact grouping tells.
4. Anchors that very many surroundings have, at the ends of very common passages,
   would all meet in one task. A sample of the documents tells them beforehand, and
   the strings around them meet by their own hashes, each once from every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.llm.run_length_index import GAP, RunLengthIndex
from entrysnap.llm.shingles import BYTE_CODES, mixed, powers
from entrysnap.llm.storage import documents, saved
from entrysnap.sources.checkpoints import job_folder

MATCH = 50
ANCHOR = 16
#: Bytes before an anchor that a string of 50 bytes around it can reach.
BEFORE = MATCH - ANCHOR
WIDTH = BEFORE + MATCH
#: A string of 50 bytes around an anchor has so many bytes on one side of it at least.
SIDE = BEFORE // 2

#: What meets in a shuffle partition is compared in so many groups, one after the other,
#: which bounds the memory that comparing takes.
GROUPS_PER_PARTITION = 8

#: Anchors or strings that a task gathers before it passes them on.
ROWS_AT_ONCE = 1_000_000

#: One in so many documents is looked at for common anchors. These have at least so many
#: different surroundings there, and more than so much of what a group of anchors has on
#: average. So the same anchors are common however large the documents' table is, as long
#: as the number of groups stays, and none holds up its group if that grows with the table.
SAMPLED, COMMON, GROUP_SHARE = 64, 16, 1 / 16

SPANS = pa.list_(pa.int32())


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _extreme(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors of a text: position, hash, hash of the surroundings, and hashes of
    the anchor with the ``SIDE`` bytes before and after it."""
    n = len(data) - ANCHOR + 1
    if len(data) < MATCH:
        return np.zeros(0, np.int64), *(np.zeros(0, np.uint64) for _ in range(4))
    words = [np.ndarray((n,), "<u8", data, k, (1,)) for k in range(0, ANCHOR, 8)]
    codes = np.zeros(n, np.uint64)
    for w in words:
        codes = (codes ^ w) * np.uint64(0x9E3779B97F4A7C15)
        codes ^= codes >> np.uint64(29)
    width = BEFORE + 1
    least = _extreme(np.minimum, codes, width)
    edge = np.zeros(width - 1, np.uint64)
    found = np.flatnonzero(_extreme(np.maximum, np.concatenate([edge, least, edge]), width) == codes)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(1, len(data)), out=total[1:])

    def part(before: int, after: int) -> np.ndarray:
        start, end = np.maximum(found - before, 0), np.minimum(found + after, len(data))
        code = (total[end] - total[start]) * powers(-1, len(data) + 1)[start]
        return mixed(code + ((found - start) * 128 + end - found).astype(np.uint64))

    return found, codes[found], part(BEFORE, MATCH), part(SIDE, ANCHOR), part(0, ANCHOR + SIDE)


def _lists(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """``values`` (rows of numbers) as one list per key; equal keys stand together."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    offsets = np.append(starts, len(keys)) * values.shape[1]
    return keys[starts], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel(), pa.int32()))


def _seen_before(code: np.ndarray, doc: np.ndarray, or_later: bool = False) -> np.ndarray:
    """Whether a document with a smaller id has the same code, or any other document."""
    if not len(code):
        return np.zeros(0, bool)
    order = np.argsort(code)
    ordered, owner = code[order], doc[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    least = np.repeat(np.minimum.reduceat(owner, starts), np.diff(np.append(starts, len(code))))
    out = np.empty(len(code), bool)
    out[order] = owner > least
    if or_later:
        out[order] |= np.repeat(np.maximum.reduceat(owner, starts) > least[starts], np.diff(np.append(starts, len(code))))
    return out


def _dealt(shard: np.ndarray, columns: Iterable[np.ndarray]) -> tuple[np.ndarray, pa.Array]:
    """The shards that rows go to, and for each a blob of its rows' columns."""
    order = np.argsort(shard, kind="stable")
    starts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    columns = [c[order] for c in columns]
    # Column after column: that compresses better.
    blobs = [b"".join(c[a:b].tobytes() for c in columns) for a, b in zip(starts, np.append(starts[1:], len(order)))]
    return shard[order][starts], pa.array(blobs, pa.binary())


def _columns(blobs: list[pa.Buffer], kinds: Iterable[str]) -> list[np.ndarray]:
    """The columns that each blob has one after the other."""
    kinds = [np.dtype(k) for k in kinds]
    parts = []
    for blob in blobs:
        n, at = len(blob) // sum(k.itemsize for k in kinds), 0
        parts.append([])
        for k in kinds:
            parts[-1].append(np.frombuffer(blob, k, n, at))
            at += n * k.itemsize
    return [np.concatenate(x) for x in zip(*parts)]


def _groups(code: np.ndarray) -> Iterator[np.ndarray]:
    """The rows of each group that is compared at once; equal codes are in one group."""
    group = mixed(code.astype(np.uint64)) >> np.uint64(32)
    group %= np.uint64(GROUPS_PER_PARTITION)
    return (rows for k in range(GROUPS_PER_PARTITION) if len(rows := np.flatnonzero(group == k)))


def _settled(doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Rows that carry the surroundings of settled anchors as removed spans."""
    order = np.argsort(doc, kind="stable")
    keys, spans = _lists(doc[order], np.column_stack([np.maximum(place - BEFORE, 0), place + MATCH])[order])
    none = pa.nulls(len(keys), SPANS)
    return pa.record_batch([pa.array(keys), spans, none], names=["doc_id", "spans", "asked"])


#: An anchor as it is passed on. The other hashes only count together with ``code`` and
#: the shard, which has further bits of it.
CLAIM = {"doc": "<i8", "place": "<i4", "code": "<u4", "around": "<u4", "left": "<u2", "right": "<u2"}
CLAIMS = "shard long, doc_id long, spans array<int>, common array<int>, claims binary"


def common_anchors(texts: DataFrame, shards: int) -> np.ndarray:
    """The hashes of anchors that very many different surroundings have, in order, where
    all anchors meet in ``shards`` groups."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                _, code, around, *_ = anchors(text_bytes(text.as_py()))
                yield pa.record_batch([pa.array(code.view(np.int64)), pa.array(around.view(np.int64))], names=["code", "around"])

    some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    counts = saved(some.mapInArrow(find, "code long, around long").distinct().groupBy("code").count(), "anchor-counts")
    group = (counts.agg(F.sum("count")).first()[0] or 0) / shards
    found = counts.where(F.col("count") >= max(COMMON, GROUP_SHARE * group)).select("code").toPandas()["code"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _to_shards(rows: DataFrame, shards: int) -> DataFrame:
    return rows.repartitionById(shards, F.col("shard").cast("int"))


def find_anchors(texts: DataFrame, shards: int, common: np.ndarray) -> DataFrame:
    """Each task's anchors, dealt over ``shards`` partitions by their hash. Copies within
    a task are settled at once, so a passage that very many documents share comes from
    each task once. Of anchors whose hash is in ``common`` only the positions are passed on."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = anchors(text_bytes(text.as_py()))
                waiting.append((np.full(len(found[0]), doc_id), *found))
                n += len(found[0])
                if n >= ROWS_AT_ONCE:
                    yield from pass_on(waiting)
                    waiting, n = [], 0
        if n:
            yield from pass_on(waiting)

    names = ["shard", "doc_id", "spans", "common", "claims"]

    def pass_on(waiting: list[tuple]) -> Iterator[pa.RecordBatch]:
        doc, place, code, around, left, right = (np.concatenate(x) for x in zip(*waiting))
        seen = _seen_before(around, doc)
        if seen.any():
            done = _settled(doc[seen], place[seen])
            yield pa.record_batch([pa.array(done.column(0).to_numpy() % shards), done.column(0), done.column(1),
                                   pa.nulls(len(done), SPANS), pa.nulls(len(done), pa.binary())], names=names)
        if len(shared.value):
            many = np.flatnonzero(np.isin(code, shared.value) & ~seen)
            many = many[np.argsort(doc[many], kind="stable")]
            if len(many):
                keys, places = _lists(doc[many], place[many, None])
                yield pa.record_batch([pa.array(keys % shards), pa.array(keys), pa.nulls(len(keys), SPANS), places,
                                       pa.nulls(len(keys), pa.binary())], names=names)
                seen[many] = True
        claims = {"doc": doc, "place": place, "code": code >> np.uint64(32), "around": around >> np.uint64(32),
                  "left": left >> np.uint64(48), "right": right >> np.uint64(48)}
        keys, blobs = _dealt((code[~seen] % np.uint64(shards)).astype(np.int64),
                             [claims[name][~seen].astype(kind) for name, kind in CLAIM.items()])
        yield pa.record_batch([pa.array(keys), pa.nulls(len(keys), pa.int64()), pa.nulls(len(keys), SPANS),
                               pa.nulls(len(keys), SPANS), blobs], names=names)

    return _to_shards(texts.mapInArrow(find, CLAIMS), shards)


def settle_anchors(claims: DataFrame) -> DataFrame:
    """Rows (doc_id, spans, asked, common): what is removed for sure, for anchors whose
    surroundings must be compared, the position and the anchor's code, and the
    positions of common anchors."""

    names = ["doc_id", "spans", "asked", "common"]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = []
        for batch in batches:
            blobs += [blob.as_buffer() for blob in batch["claims"].drop_null()]
            passed = batch.filter(pc.is_valid(batch["doc_id"]))
            yield pa.record_batch([passed["doc_id"], passed["spans"], pa.nulls(len(passed), SPANS), passed["common"]], names=names)
        if not blobs:
            return
        claims = _columns(blobs, CLAIM.values())
        for rows in _groups(claims[2]):
            doc, place, code, around, left, right = (c[rows] for c in claims)
            # With the code each hash has 64 bits, or 48 for a side, where a chance match is harmless.
            around, left, right = (code.astype(np.uint64) << np.uint64(32) | x for x in (around, left, right))
            seen = _seen_before(around, doc)
            if seen.any():
                done = _settled(doc[seen], place[seen].astype(np.int64))
                yield pa.record_batch([*done.columns, pa.nulls(len(done), SPANS)], names=names)
            # Others can only share a string if they share the anchor with one of its sides. What
            # a settled one has, the first with the same surroundings has too.
            open_ = np.flatnonzero(~seen)
            open_ = open_[_seen_before(left[open_], doc[open_], or_later=True) | _seen_before(right[open_], doc[open_], or_later=True)]
            if len(open_):
                open_ = open_[np.argsort(doc[open_], kind="stable")]
                keys, asked = _lists(doc[open_], np.column_stack([place[open_], code[open_].view("<i4")]))
                yield pa.record_batch([pa.array(keys), pa.nulls(len(keys), SPANS), asked, pa.nulls(len(keys), SPANS)], names=names)

    return claims.mapInArrow(settle, "doc_id long, spans array<int>, asked array<int>, common array<int>")


def cut_surroundings(asked: DataFrame, shards: int) -> DataFrame:
    """The surroundings of the anchors in question, dealt over ``shards`` partitions by
    the anchor's code. ``asked`` has doc_id, text and the lists that ask for the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                place, code = wanted.values.to_numpy().reshape(-1, 2).T
                data = np.concatenate([np.full(BEFORE, GAP, np.uint8), text_bytes(text.as_py()), np.full(MATCH, GAP, np.uint8)])
                found.append((np.full(len(place), doc_id), place, code, sliding_window_view(data, WIDTH)[place]))
            if not found:
                continue
            doc, place, code, around = (np.concatenate(x) for x in zip(*found))
            # Other bits than those that all codes of an earlier shard share.
            shard = (mixed(code.view(np.uint32).astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
            keys, blobs = _dealt(shard, [doc.astype("<i8"), place.astype("<i4"), code.astype("<i4"), around])
            yield pa.record_batch([pa.array(keys), blobs], names=["shard", "around"])

    return _to_shards(asked.mapInArrow(cut, "shard long, around binary"), shards)


def repeated_strings(doc: np.ndarray, code: np.ndarray, around: np.ndarray) -> np.ndarray:
    """For each row of ``around``, the surroundings of anchor ``code`` in ``doc``, which
    of its strings of 50 bytes occur around the same anchor in an earlier document."""
    order = np.lexsort((doc, code))
    first = order[np.append(True, code[order][1:] != code[order][:-1])]
    later = np.setdiff1d(order, first)
    index = RunLengthIndex(np.column_stack([around[first], np.full(len(first), GAP, np.uint8)]).ravel(), MATCH)
    owner = np.repeat(doc[first], WIDTH + 1)
    least = np.full(int(index.strings.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, index.strings, owner)
    found = np.zeros((len(doc), BEFORE + 1), bool)
    for column, length, position in index.matches(around[later]):
        if column <= BEFORE:
            hit = length >= MATCH
            hit[hit] = least[index.strings[position[hit]]] < doc[later[hit]]
            found[later, column] = hit

    # What the index did not tell is settled by the least document of each string.
    total = np.zeros((len(doc), WIDTH + 1), np.uint64)
    np.cumsum(BYTE_CODES[around] * powers(1, WIDTH), axis=1, out=total[:, 1:])
    gaps = np.cumsum(np.column_stack([np.zeros(len(doc), bool), around == GAP]), axis=1)
    columns = np.arange(BEFORE + 1)
    codes = mixed((total[:, columns + MATCH] - total[:, columns]) * powers(-1, WIDTH)[columns])
    row, column = np.nonzero((gaps[:, columns + MATCH] == gaps[:, columns]) & ~found)
    seen = _seen_before(codes[row, column], doc[row])
    found[row[seen], column[seen]] = True
    return found


def compare_surroundings(cuts: DataFrame) -> DataFrame:
    """Removed spans (doc_id, spans) from surroundings that differ."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = [blob.as_buffer() for batch in batches for blob in batch["around"]]
        if not blobs:
            return
        columns = _columns(blobs, ("<i8", "<i4", "<i4", f"V{WIDTH}"))
        for rows in _groups(columns[2].view(np.uint32)):
            doc, place, code, around = (c[rows] for c in columns)
            around = around.view(np.uint8).reshape(-1, WIDTH)
            row, column = np.nonzero(repeated_strings(doc, code, around))
            if len(row):
                yield _removed(doc[row], place[row].astype(np.int64) - BEFORE + column)

    return cuts.mapInArrow(compare, "doc_id long, spans array<int>")


def _removed(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """The spans that strings of 50 bytes cover, by document."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)))
    last = np.append(first[1:], len(doc)) - 1
    keys, spans = _lists(doc[first], np.column_stack([start[first], start[last] + MATCH]))
    return pa.record_batch([pa.array(keys), spans], names=["doc_id", "spans"])


#: A string around a common anchor as it is passed on.
STRING = {"doc": "<i8", "start": "<i4", "code": "<u8"}


def common_repeats(asked: DataFrame, shards: int) -> DataFrame:
    """Removed spans (doc_id, spans) around common anchors. ``asked`` has doc_id, text
    and the anchors' positions.

    Strings meet by their hashes in ``shards`` partitions. Those that a task has in an
    earlier document are settled there, so it passes on each string of a common passage
    from one document only."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for doc_id, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = text_bytes(text.as_py())
                start = np.unique(places.values.to_numpy()[:, None] - np.arange(BEFORE + 1))
                start = start[(start >= 0) & (start + MATCH <= len(data))]
                total = np.zeros(len(data) + 1, np.uint64)
                np.cumsum(BYTE_CODES[data] * powers(1, len(data)), out=total[1:])
                code = mixed((total[start + MATCH] - total[start]) * powers(-1, len(data) + 1)[start])
                waiting.append((np.full(len(start), doc_id, np.int64), start, code))
                n += len(start)
                if n >= ROWS_AT_ONCE:
                    yield from pass_on(waiting)
                    waiting, n = [], 0
        if n:
            yield from pass_on(waiting)

    names = ["shard", "doc_id", "spans", "strings"]

    def pass_on(waiting: list[tuple]) -> Iterator[pa.RecordBatch]:
        doc, start, code = (np.concatenate(x) for x in zip(*waiting))
        seen = _seen_before(code, doc)
        if seen.any():
            done = _removed(doc[seen], start[seen])
            yield pa.record_batch([pa.array(done["doc_id"].to_numpy() % shards), *done.columns, pa.nulls(len(done), pa.binary())], names=names)
        keys, blobs = _dealt((code[~seen] % np.uint64(shards)).astype(np.int64),
                             [c[~seen].astype(kind) for c, kind in zip((doc, start, code), STRING.values())])
        yield pa.record_batch([pa.array(keys), pa.nulls(len(keys), pa.int64()), pa.nulls(len(keys), SPANS), blobs], names=names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = []
        for batch in batches:
            blobs += [blob.as_buffer() for blob in batch["strings"].drop_null()]
            yield batch.filter(pc.is_valid(batch["doc_id"]))
        if blobs:
            doc, start, code = _columns(blobs, STRING.values())
            seen = np.zeros(len(doc), bool)
            for rows in _groups(code):
                seen[rows] = _seen_before(code[rows], doc[rows])
            # A document's strings have met in many places; its spans are put together in one.
            keys, found = _dealt(doc[seen] % shards, [doc[seen], start[seen]])
            yield pa.record_batch([pa.array(keys), pa.nulls(len(keys), pa.int64()), pa.nulls(len(keys), SPANS), found], names=names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = []
        for batch in batches:
            blobs += [blob.as_buffer() for blob in batch["strings"].drop_null()]
            yield batch.filter(pc.is_valid(batch["doc_id"])).select(["doc_id", "spans"])
        if blobs:
            doc, start = _columns(blobs, (STRING["doc"], STRING["start"]))
            yield _removed(doc, start.astype(np.int64))

    schema = "shard long, doc_id long, spans array<int>, strings binary"
    met = _to_shards(asked.mapInArrow(cut, schema), shards).mapInArrow(meet, schema)
    return _to_shards(met, shards).mapInArrow(gather, "doc_id long, spans array<int>")


def covered(n: int, spans: np.ndarray) -> np.ndarray:
    """Which of ``n`` bytes lie in a span; ``spans`` has starts and ends in turn."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, spans[::2], 1)
    np.add.at(change, np.minimum(spans[1::2], n), -1)
    return np.cumsum(change[:-1]) > 0


def removed_passages(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` as a stored table and the removed spans per document.

    The table is bucketed by ``doc_id``, so texts are never shuffled when spans or
    questions about them come back. Rows without an id have no place in the order:
    they lose nothing and take nothing away. Rows sharing an id count as one document
    of several texts, and lose only what an earlier id has; spans found in one of
    them hold for all, so ids should be unique.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = job_folder(spark, "documents")
    name = f"documents_{path[-12:]}"
    docs.write.bucketBy(partitions, "doc_id").options(path=path, compression="zstd").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name: the files are in a folder of their own
    texts = table.where("doc_id IS NOT NULL").select("doc_id", "text")

    common = common_anchors(texts, partitions * GROUPS_PER_PARTITION)
    settled = saved(settle_anchors(find_anchors(texts, partitions, common)), "settled-anchors")
    asked = settled.where("asked IS NOT NULL").groupBy("doc_id").agg(F.flatten(F.collect_list("asked")).alias("asked"))
    cuts = cut_surroundings(texts.join(asked, "doc_id").select("doc_id", "text", "asked"), partitions)
    spans = settled.where("spans IS NOT NULL").select("doc_id", "spans").union(compare_surroundings(cuts))
    if len(common):
        places = settled.where("common IS NOT NULL").groupBy("doc_id").agg(F.flatten(F.collect_list("common")).alias("common"))
        spans = spans.union(common_repeats(texts.join(places, "doc_id").select("doc_id", "text", "common"), partitions))
    return table, spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def passage_digests(docs: DataFrame) -> DataFrame:
    """What is removed from every text of ``docs`` (``doc_id``, ``text``): its bytes,
    the removed ones, their maximal runs, and the SHA-256 of the remaining bytes.
    Null texts count as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, kept, gone, runs = text_bytes(text.as_py()), None, 0, 0
                if spans.is_valid:
                    mask = covered(len(data), spans.values.to_numpy())
                    gone, runs = int(mask.sum()), int(np.count_nonzero(np.diff(mask, prepend=False) & mask))
                    kept = data[~mask]
                rows.append((len(data), gone, runs, hashlib.sha256(data if kept is None else kept).hexdigest()))
            n_bytes, removed, n_spans, digests = zip(*rows) if rows else ([], [], [], [])
            yield pa.record_batch([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(n_spans, pa.int64()), pa.array(digests, pa.string())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    table, spans = removed_passages(docs.select("doc_id", "text"))
    return table.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _without(text: str | None, spans: np.ndarray | None) -> str | None:
    if spans is None or text is None:
        return text
    data = text_bytes(text)
    return data[~covered(len(data), spans)].tobytes().decode("utf-8", "ignore")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``. Bytes that no longer form a
    character are dropped; other columns stay as they are."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) for t, s in zip(texts, spans)], dtype=object)

    table, spans = removed_passages(docs)
    # Aliases keep the spans apart from columns of the same name.
    joined = table.alias("d").join(spans.alias("s"), F.col("d.doc_id") == F.col("s.doc_id"), "left")
    return joined.select(*(cut("d.text", "s.spans").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages of earlier documents."""
    return passage_digests(documents(spark, folder, "doc_id", "text"))
