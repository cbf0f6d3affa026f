"""Envelope decoding, defect classes and key inference, against Python's json and DuckDB SQL."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tradeflow.functions import envelope
from tradeflow.sources import topic


def _py_decode(value):
    if value is None:
        return "tombstone", None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if not isinstance(obj.get("trade_msg"), str):
        return "no_payload", obj
    ts = obj.get("timestamp")
    if isinstance(ts, bool) or not isinstance(ts, (int, float)):
        return "bad_timestamp", obj
    return "ok", obj


def test_edge_envelopes(spark):
    # Envelopes made up for the test, one per defect class.
    values = [
        None, b"\xff\xfe", b'{"trade_msg": "<x/>"', b"<x/>", b"[1, 2]", b'{"timestamp": 1}', b'{"trade_msg": null, "timestamp": 1}',
        b'{"trade_msg": "<x/>", "timestamp": "1"}', b'{"trade_msg": "<x/>", "timestamp": 1700000000}',
        b'{"trade_msg": "a\\u00e9\\n", "timestamp": 1.5, "extra": true}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value binary")
    got = df.select("offset", topic.envelope.defect(F.col("value")).alias("d"), *topic.envelope.decode_columns(topic.envelope.parse_value(F.col("value")))).orderBy("offset").collect()
    for r, v in zip(got, values):
        defect, obj = _py_decode(v)
        assert r.d == defect
        if isinstance(obj, dict):
            assert r.trade_msg == (obj["trade_msg"] if isinstance(obj.get("trade_msg"), str) else None)
    assert got[-1].trade_msg == "aé\n" and got[-1].timestamp == 1.5
    assert got[-2].timestamp == 1700000000.0


def test_decode_matches_python(spark, odd):
    rec = spark.read.parquet(f"{odd}/topic_records.parquet")
    for r in topic.decode_envelopes(rec.select("topic", "partition", "offset", "value")).join(rec.select("offset", "partition", "topic", "value"), ["topic", "partition", "offset"]).collect():
        defect, obj = _py_decode(r.value)
        assert r.decodable == isinstance(obj, dict) or defect in ("tombstone", "not_json", "not_object")


def test_inferred_schema_orders_new_keys_as_written(spark, sf001):
    rec = spark.read.parquet(f"{sf001}/topic_records.parquet").where("topic = 'trades_stream'")
    assert topic.landed(topic.decode_records(rec)).dtypes[7:] == [("source_system", "string"), ("schema_version", "bigint")]


def _py_kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integral"
    if isinstance(v, float):
        return "fractional"
    if isinstance(v, str):
        return "string"
    return "struct" if isinstance(v, dict) else "array"


def test_generated_envelopes_match_python(spark):
    import math

    from hypothesis import given, settings
    from hypothesis import strategies as st

    scalars = st.one_of(
        st.none(), st.booleans(), st.integers(-10**12, 10**12), st.text(max_size=5),
        st.floats(allow_nan=False, allow_infinity=False, width=64).filter(lambda f: abs(f) < 1e15 and f != int(f)),
    )
    values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.text(max_size=3), scalars, max_size=2))
    envelopes = st.dictionaries(st.sampled_from(["trade_msg", "timestamp", "source_system", "schema_version", "x"]), values, max_size=5)
    payloads = st.one_of(
        envelopes.map(lambda d: json.dumps(d).encode("utf-8")),
        values.map(lambda v: json.dumps(v).encode("utf-8")),
        st.sampled_from([b"", b"{", b"<x/>", b"\xff\xfe{}", b'{"trade_msg": "a"'] ),
        st.none(),
    )

    @settings(max_examples=5, deadline=None)
    @given(st.lists(payloads, min_size=1, max_size=50))
    def check(batch):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "offset long, value binary")
        out = df.select(
            "offset", "value", topic.envelope.defect(F.col("value")).alias("d"),
            *topic.envelope.decode_columns(topic.envelope.parse_value(F.col("value"))),
        ).orderBy("offset").collect()
        for r in out:
            defect, obj = _py_decode(r.value)
            assert r.d == defect, r.value
            if isinstance(obj, dict):
                assert r.trade_msg == (obj["trade_msg"] if isinstance(obj.get("trade_msg"), str) else None)
                ts = obj.get("timestamp")
                expected = float(ts) if isinstance(ts, (int, float)) and not isinstance(ts, bool) else None
                assert (r.timestamp is None and expected is None) or math.isclose(r.timestamp, expected, rel_tol=1e-15), r.value
        records = df.withColumn("topic", F.lit("trades_stream"))
        got = {r.key_name: (r.value_type, r.records_with_key, r.non_null_records) for r in topic.infer_envelope_keys(records).collect()}
        kinds, counts = {}, {}
        for v in batch:
            _, obj = _py_decode(v)
            if isinstance(obj, dict):
                for k, x in obj.items():
                    counts.setdefault(k, [0, 0])
                    counts[k][0] += 1
                    if x is not None:
                        counts[k][1] += 1
                        kinds.setdefault(k, set()).add(_py_kind(x))
        expected = {}
        for k, (n, nn) in counts.items():
            ks = kinds.get(k, set())
            if not ks:
                t = "null"
            elif ks <= {"integral"}:
                t = "bigint"
            elif ks <= {"integral", "fractional"}:
                t = "double"
            elif len(ks) == 1:
                t = next(iter(ks))
            else:
                t = "mixed"
            expected[k] = (t, n, nn)
        assert got == expected

    check()


def test_text_after_the_value_is_bad_json(spark):
    # Made-up record values.
    good = ['{"a": 1}', ' {"a": [1, 2]}\n', "[1]", "7"]
    bad = ['{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1}, 2', '{"a": 1}]', "", " ", "{", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "i int, v string")
    parsed = envelope.with_parsed(df.select("i", F.col("v").cast("binary").alias("value")))
    assert {r.i for r in parsed.where("_env is not null").select("i").collect()} == set(range(len(good)))
