"""BSON/JSON conversion: literal documents, both directions, round trips and folders."""

from __future__ import annotations

import base64
import glob
import json
import math
import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.functions import bson as codec
from recordflow.operators.documents import bson_error, bson_to_json, json_to_bson
from recordflow.plans import documents
from recordflow.sinks.documents import write_bson_as_text, write_bson_documents, write_json_documents
from recordflow.sources.documents import load_bson_documents, load_json_documents

# Hand-built documents following the public BSON layout, with their strict JSON.
DOCS = {
    "empty": ("0500000000", "{}"),
    "string": ("160000000268656c6c6f0006000000776f726c640000", '{"hello":"world"}'),
    "int": ("0c0000001061000100000000", '{"a":1}'),
    "delimiters": ("13000000106100070000001062000a00000000", '{"a":7,"b":10}'),
    "unicode": ("0f00000002730003000000c3a90000", '{"s":"é"}'),
    "double": ("14000000016400000000000000f83f0874000100", '{"d":1.5,"t":true}'),
    "long": ("10000000126e0000f2052a0100000000", '{"n":{"$numberLong":"5000000000"}}'),
    "date": ("100000000974000038746c4f01000000", '{"t":{"$date":1440633600000}}'),
    "oid": ("16000000075f6964000102030405060708090a0b0c00", '{"_id":{"$oid":"0102030405060708090a0b0c"}}'),
    "nested": ("25000000036f001d000000046c001500000010300001000000023100020000007800000000", '{"o":{"l":[1,"x"]}}'),
    "collision": ("0f000000106100000000000a620000", '{"a":0,"b":null}'),
}


@pytest.mark.parametrize("name", sorted(DOCS))
def test_strict_json_and_back(name):
    raw, text = bytes.fromhex(DOCS[name][0]), DOCS[name][1]
    assert codec.to_json(raw) == text
    assert codec.from_json(text) == raw


def test_plain_dialect_differences():
    assert codec.to_json(bytes.fromhex(DOCS["long"][0]), "plain") == '{"n":5000000000}'
    assert codec.to_json(bytes.fromhex(DOCS["date"][0]), "plain") == '{"t":{"$date":"2015-08-27T00:00:00.000Z"}}'
    assert codec.from_json('{"t":{"$date":"2015-08-27T00:00:00.000Z"}}') == bytes.fromhex(DOCS["date"][0])


@pytest.mark.parametrize("name", sorted(DOCS))
def test_rejects_broken_documents(name):
    raw = bytes.fromhex(DOCS[name][0])
    with pytest.raises(codec.BsonError):
        codec.parse(raw[:-1])
    with pytest.raises(codec.BsonError):
        codec.parse(raw + b"\x00")
    wrong = struct.pack("<i", len(raw) + 1) + raw[4:]
    with pytest.raises(codec.BsonError):
        codec.parse(wrong)


def test_rejects_unknown_type_byte():
    raw = bytearray(bytes.fromhex(DOCS["int"][0]))
    raw[4] = 0x42
    with pytest.raises(codec.BsonError):
        codec.parse(bytes(raw))


def test_json_rejections():
    for bad in ["[1]", "{bad", '{"a":1} x', "", "{'a': 1}", '{"n": 99999999999999999999}', '{"a": NaN}']:
        with pytest.raises(codec.BsonError):
            codec.from_json(bad)
    assert codec.from_json('  {"a":1}\n') == bytes.fromhex(DOCS["int"][0])


def test_json_integer_widths_and_escapes():
    assert codec.parse(codec.from_json('{"a":2147483647}'))[0][1] == 0x10
    assert codec.parse(codec.from_json('{"a":2147483648}'))[0][1] == 0x12
    assert codec.parse(codec.from_json('{"a":1.0}'))[0][1] == 0x01
    assert codec.parse(codec.from_json('{"s":"\\ud83d\\ude00"}'))[0][2] == "😀"


def test_typed_tags_and_special_doubles():
    text = (
        '{"b":{"$binary":"AAEC","$type":"00"},"r":{"$regex":"^a","$options":"i"},'
        '"ts":{"$timestamp":{"t":5,"i":7}},"x":{"$numberDouble":"NaN"},"y":{"$numberDouble":"-Infinity"}}'
    )
    raw = codec.from_json(text)
    assert codec.to_json(raw) == text
    assert '"ts":{"$ts":5,"$inc":7}' in codec.to_json(raw, "plain")


def test_plain_text_of_escapes_early_years_and_empty_values():
    texts = [
        ('{"t":{"$date":-46388678400000}}', '{"t":{"$date":"500-01-01T00:00:00.000Z"}}'),
        ('{"t":{"$date":9223372036854775807}}', '{"t":{"$date":9223372036854775807}}'),
        ('{"q\\"\\n":"\\u0001/é","":[],"o":{},"n":[null,false,-0.0]}', '{"q\\"\\n":"\\u0001/é","":[],"o":{},"n":[null,false,-0.0]}'),
    ]
    for text, plain in texts:
        raw = codec.from_json(text)
        assert codec.to_json(raw) == text
        assert codec.to_json(raw, "plain") == plain


def test_no_json_encoder_is_made_for_each_text(monkeypatch):
    raw = codec.from_json('{"a":"x","b":["y"]}')
    monkeypatch.setattr(json, "JSONEncoder", None)
    assert codec.to_json(raw) == '{"a":"x","b":["y"]}'


def _values():
    scalar = st.one_of(
        st.none(),
        st.booleans(),
        st.integers(min_value=-(2**63), max_value=2**63 - 1),
        st.floats(allow_nan=False, allow_infinity=False),
        st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8),
    )
    return st.recursive(
        scalar,
        lambda kids: st.one_of(st.lists(kids, max_size=3), st.dictionaries(st.text(alphabet="abc$_", min_size=1, max_size=3).filter(lambda k: not k.startswith("$")), kids, max_size=3)),
        max_leaves=10,
    )


def _to_text(v):
    return json.dumps(v, ensure_ascii=False)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(alphabet="abcxyz", min_size=1, max_size=4), _values(), max_size=5))
def test_round_trip_property(doc):
    raw = codec.from_json(_to_text(doc))
    assert codec.from_json(codec.to_json(raw)) == raw


def test_spark_columns_match_codec(spark):
    rows = [(i, bytes.fromhex(h)) for i, (h, _) in enumerate(DOCS.values())] + [(99, None), (100, b"\x01\x02")]
    df = spark.createDataFrame(rows, "row_id long, bson binary")
    got = {r.row_id: (r.c.json, r.c.error) for r in df.select("row_id", bson_to_json("bson").alias("c")).collect()}
    for i, (_, text) in enumerate(DOCS.values()):
        assert got[i] == (text, None)
    assert got[99] == (None, None)
    assert got[100][0] is None and got[100][1]
    errs = {r.row_id: r.e for r in df.select("row_id", bson_error("bson").alias("e")).collect()}
    assert errs[99] is None and errs[100] and errs[0] is None
    back = df.where("bson IS NOT NULL AND row_id < 99").select("bson", json_to_bson(bson_to_json("bson")["json"]).alias("b"))
    assert all(r.b.bson == r.bson for r in back.collect())


def test_document_folder_loaders(spark):
    files = [
        ("a.json", b'{\n "a": 1\n}'),
        ("b.json", b"[1]"),
        ("c.json", b"{bad"),
        ("d.txt", b"text"),
        ("E.JSON", b'{"a":1}'),
        ("e.bson", bytes.fromhex(DOCS["int"][0]) + bytes.fromhex(DOCS["string"][0])),
        ("f.bson", bytes.fromhex(DOCS["int"][0]) + bytes.fromhex(DOCS["string"][0])[:-3]),
        ("g_decoded.bson", b'{"a":1}'),
        ("h.bson", b""),
    ]
    df = spark.createDataFrame(files, "file_name string, content binary")
    js = {r.name: (r.json, r.error is not None) for r in load_json_documents(df).collect()}
    assert js == {"a": ('{"a":1}', False), "b": (None, True), "c": (None, True)}
    bs = sorted((r.name, r.seq, r.bson is not None, r.error is not None) for r in load_bson_documents(df).collect())
    assert bs == [("e", 0, True, False), ("e", 1, True, False), ("f", 0, True, False), ("f", 1, False, True)]


def test_document_sinks_named_and_parts(spark, scratch):
    raw = bytes.fromhex(DOCS["int"][0])
    df = spark.createDataFrame([("a", '{"a":1}', raw), ("b", '{"b":"x"}', codec.from_json('{"b":"x"}'))], "name string, json string, bson binary")
    write_json_documents(df, os.path.join(scratch, "j"), name="name")
    write_bson_documents(df, os.path.join(scratch, "e"), name="name")
    write_bson_as_text(df, os.path.join(scratch, "d"), name="name")
    assert open(os.path.join(scratch, "j", "a.json")).read() == '{"a":1}'
    assert open(os.path.join(scratch, "e", "a_encoded.bson"), "rb").read() == raw
    assert open(os.path.join(scratch, "d", "a_decoded.bson")).read() == '{"a":1}'
    write_bson_documents(df, os.path.join(scratch, "parts"))
    blob = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(scratch, "parts", "part-*"))))
    docs, fault = codec.split_documents(blob)
    assert fault is None and sorted(docs) == sorted([raw, codec.from_json('{"b":"x"}')])
    write_json_documents(df, os.path.join(scratch, "lines"))
    assert sorted(r.value for r in spark.read.text(os.path.join(scratch, "lines")).collect()) == ['{"a":1}', '{"b":"x"}']
    bad = spark.createDataFrame([("x/y", "{}")], "name string, json string")
    with pytest.raises(Exception):
        write_json_documents(bad, os.path.join(scratch, "bad"), name="name")
    assert not os.path.exists(os.path.join(scratch, "bad"))


def test_driver_text_format():
    raw = codec.from_json('{"a":1,"b":[1,"x"],"c":{"$numberLong":"5"},"d":1.0E10,"e":{}}')
    assert codec.to_json(raw, "driver") == '{ "a" : 1 , "b" : [ 1 , "x"] , "c" : 5 , "d" : 1.0E10 , "e" : { }}'
    assert math.isclose(float(codec._java_double(0.5)), 0.5)
    assert base64.b64encode(b"\x00\x01\x02").decode() == "AAEC"


@pytest.mark.parametrize("export", [documents.export_decoded_bson_files, documents.export_json_document_files, documents.export_bson_document_files])
def test_an_export_is_read_back_by_name_without_listing_its_files(spark, sf01, export):
    back = export(spark, sf01)
    assert back.count() > 100
    assert len(back.inputFiles()) < 100


@pytest.mark.parametrize("export", [documents.export_decoded_bson_files, documents.export_json_document_files, documents.export_bson_document_files])
def test_an_export_of_a_table_in_one_row_group_is_shared_among_tasks(spark, scratch, export):
    rows = [(i, None, '{"a":1}', bytes.fromhex(DOCS["int"][0])) for i in range(40)]
    made = spark.createDataFrame(rows, "row_id long, at timestamp_ntz, json string, bson binary").coalesce(1)
    made.withColumnRenamed("at", "received_at").write.parquet(f"{scratch}/json_rows.parquet")
    made.withColumnRenamed("at", "captured_at").withColumn("collection", F.lit("c")).write.parquet(f"{scratch}/bson_rows.parquet")
    back = export(spark, scratch)
    assert back.count() == 40
    assert len(back.inputFiles()) > 1
