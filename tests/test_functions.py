"""Column helpers: 8-byte keys, UTF-8 decoding, clean-up, routing, times."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from entrysnap.functions.binary import be8_to_long, long_to_be8
from entrysnap.functions.text import normalize_payload, utf8_text
from entrysnap.functions.timecols import audit_date_text, iso_datetime_ms, utc_date, utc_hour
from entrysnap.operators.messages import message_type_of


def test_be8_round_trip_and_short_cells(spark):
    df = spark.createDataFrame([(0,), (1,), (-1,), (1793266054581,), (-(2 ** 63),), (2 ** 63 - 1,)], "ms bigint")
    out = df.select("ms", long_to_be8(F.col("ms")).alias("k")).select("ms", "k", be8_to_long(F.col("k")).alias("back"))
    for r in out.collect():
        assert r.back == r.ms
        assert bytes(r.k) == r.ms.to_bytes(8, "big", signed=True)
    cells = spark.createDataFrame([(None,), (bytearray(b"\x00\x01\x02\x03"),)], "c binary")
    assert [r.v for r in cells.select(be8_to_long(F.col("c")).alias("v")).collect()] == [None, None]


def test_utf8_replacement(spark):
    df = spark.createDataFrame([(bytearray(b"ok \xff\xfe end"),), (None,)], "v binary")
    got = [r.t for r in df.select(utf8_text(F.col("v")).alias("t")).collect()]
    assert got[0].startswith("ok ") and got[0].endswith(" end") and "�" in got[0]
    assert got[1] is None


def test_normalize_and_route(spark):
    rows = [("﻿<UpdateEntryRequest xmlns=\"urn:x\"><a/></UpdateEntryRequest>\n", "update"),
            ("## <ns2:AddEntryExRequest xmlns:ns2=\"urn:x\"/>", "add_ex"),
            ("\t<AddEntryRequest>", "add"),
            ("abc<UpdateEntryRequest/>", None),
            ("<UpdateEntryReques", None),
            ("<StatusNotice><v>UpdateEntryRequest</v></StatusNotice>", None),
            ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<UpdateEntryRequest xmlns="urn:x"/>', "update"),
            ("<?xml version='1.0'?><!-- <AddEntryRequest> --> <?x y?>\n<c:AddEntryExRequest xmlns:c='urn:x'/>", "add_ex"),
            ("<!DOCTYPE AddEntryRequest><AddEntryRequest/>", "add"),
            ("<?xml version='1.0'?>", None),
            ("<!-- <AddEntryRequest>", None),
            ("", None)]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    n = df.select(normalize_payload(F.col("t")).alias("n"))
    got = n.select("n", message_type_of(F.col("n")).alias("m")).collect()
    assert [r.m for r in got] == [e for _, e in rows]
    assert got[0].n == "<UpdateEntryRequest><a/></UpdateEntryRequest>"
    assert got[1].n == '<ns2:AddEntryExRequest xmlns:ns2="urn:x"/>'


def _ms(*parts, tz=timezone.utc):
    return int(datetime(*parts, tzinfo=tz).timestamp() * 1000)


def test_time_helpers(spark):
    df = spark.createDataFrame([(_ms(2026, 11, 1, 9, 15, 2),)], "ms bigint")
    r = df.select(utc_date(F.col("ms")).alias("d"), utc_hour(F.col("ms")).alias("h"),
                  audit_date_text(F.col("ms")).alias("a")).collect()[0]
    assert str(r.d) == "2026-11-01" and r.h == 9
    assert r.a == "Sun Nov 01 09:15:02 UTC 2026"


def test_iso_datetime(spark):
    plus3 = timezone(timedelta(hours=3))
    cases = [("2026-10-17T18:34:07.474Z", _ms(2026, 10, 17, 18, 34, 7) + 474),
             ("2026-11-15T20:58:34+03:00", _ms(2026, 11, 15, 20, 58, 34, tz=plus3)),
             ("2026-11-15T20:58:34", _ms(2026, 11, 15, 20, 58, 34)),
             ("2026-11-15T20:58:34.5+0300", _ms(2026, 11, 15, 20, 58, 34, tz=plus3) + 500),
             ("2026-02-30T00:00:00Z", None), ("17.10.2026", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.ms for r in df.select(iso_datetime_ms(F.col("s")).alias("ms")).collect()]
    assert got == [e for _, e in cases]
