"""Envelopes, unwrapping and masking: parse back and compare trees."""

import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from entrysnap.operators import documents as doc
from entrysnap.operators import messages as msg
from helpers import SMALL_SPEC, attr, obj, records, update

NS = "urn:example:entries"


def _tree(el):
    return (el.tag.rsplit("}", 1)[-1], (el.text or "") if len(el) == 0 else "", [_tree(c) for c in el])


def test_update_envelope_parses_back(spark):
    payload = update(attr("LoginName", "u1") + attr("Email", "a &amp; b", "") + "<Unknown>x</Unknown>"
                     + obj("VEHICLE", attr("VehicleId", "v1")),
                     header="<SystemInfo><To>hub</To><From>portal</From></SystemInfo><ComplexOperId>op</ComplexOperId>")
    prep = msg.prepare_records(records(spark, [payload, "<UpdateEntryRequest><EntryItem>"]), SMALL_SPEC)
    out = doc.render_envelopes(prep, SMALL_SPEC, "update", NS).orderBy("offset").collect()
    assert [r.ok for r in out] == [True, False] and out[1].envelope is None
    env = ET.fromstring(out[0].envelope)
    body = env.find("{http://schemas.xmlsoap.org/soap/envelope/}Body")
    req = body[0]
    assert req.tag == f"{{{NS}}}UpdateEntryRequest"
    want = ("UpdateEntryRequest", "", [
        ("SystemInfo", "", [("From", "portal", []), ("To", "hub", [])]),
        ("ComplexOperId", "op", []),
        ("EntryItem", "", [("EntryName", "user", []),
                           ("Attribute", "", [("Name", "LoginName", []), ("Value", "u1", [])]),
                           ("Attribute", "", [("Name", "Email", []), ("Value", "a & b", []), ("Value", "", [])]),
                           ("Object", "", [("Name", "VEHICLE", []),
                                           ("Attribute", "", [("Name", "VehicleId", []), ("Value", "v1", [])])])])])
    assert _tree(req) == want


def test_plain_add_keeps_first_value_and_needs_values(spark):
    add = '<AddEntryRequest xmlns="urn:x"><EntryName>user</EntryName><Seq>2</Seq>' + attr("Email", "a", "b") + "</AddEntryRequest>"
    bad = '<AddEntryRequest><EntryName>user</EntryName><Attribute><Name>Email</Name></Attribute></AddEntryRequest>'
    prep = msg.prepare_records(records(spark, [add, bad]), SMALL_SPEC)
    out = doc.render_envelopes(prep, SMALL_SPEC, "add", NS).orderBy("offset").collect()
    assert [r.ok for r in out] == [True, False]
    req = ET.fromstring(out[0].envelope)[1][0]
    assert _tree(req) == ("AddEntryRequest", "", [("EntryName", "user", []), ("Seq", "2", []),
                                                  ("Attribute", "", [("Name", "Email", []), ("Value", "a", [])])])


def test_unwrap_and_acknowledge(spark):
    env = ('﻿ <soapenv:Envelope xmlns:soapenv="http://schemas.xmlsoap.org/soap/envelope/" xmlns:con="urn:x">'
           '<soapenv:Header/><soapenv:Body><con:UpdateEntryRequest><con:EntryItem><con:EntryName> u </con:EntryName>'
           '</con:EntryItem></con:UpdateEntryRequest></soapenv:Body></soapenv:Envelope>')
    rows = [(1, env, True), (2, env, False), (3, env.replace("UpdateEntryRequest", "FindEntryRequest"), None),
            (4, env[:60], True)]
    df = spark.createDataFrame(rows, "request_id bigint, envelope string, publish_ok boolean")
    acks = doc.acknowledge(doc.unwrap_envelopes(df)).orderBy("request_id").collect()
    assert [(r.ack_operation, r.response_code, r.response_description) for r in acks] == [
        ("UpdateEntry", 0, "OK"), ("UpdateEntry", -1, "Error"), ("FindEntry", 14, "Not supported"),
        (None, None, None)]
    tree = _tree(ET.fromstring(acks[0].payload))
    assert tree == ("UpdateEntryRequest", "", [("EntryItem", "", [("EntryName", " u ", [])])])


def test_nested_json(spark):
    df = spark.createDataFrame([("u1", "a;v1;;#\nb;v2;;", "")], "LoginName string, VEHICLE string, Email string")
    paths = {"person.login": "LoginName", "person.vehicles[]": "VEHICLE", "person.email": "Email",
             "person.extra": None, "tags[]": None}
    import json
    got = json.loads(df.select(doc.nested_json(df, paths).alias("j")).collect()[0].j)
    assert got == {"person": {"login": "u1", "vehicles": ["a;v1;;", "b;v2;;"], "email": "", "extra": ""},
                   "tags": []}
