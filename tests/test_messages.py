"""Encoding and decoding of order messages on small made-up rows, odd ones included."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from inflow.functions.messages import encode_json
from inflow.operators.capture import default_timestamp
from inflow.operators.cleaning import clean_orders, decode_messages, ingest_rows
from inflow.schemas import ENVELOPE_SCHEMA, ORDER_FIELDS, SOURCE_SCHEMA
from tests import reference_decoder as R

# Made-up payloads covering every decoding rule and the usual producer mistakes.
PAYLOADS = [
    b'{"order_id":1,"customer_name":"Ana","restaurant_name":"R","item":"Tea","amount":220,"order_status":"PLACED","created_at":"2025-01-18T12:24:00.123Z"}',
    b'{"order_id":2,"amount":0.005,"created_at":"2025-01-18 12:24:00.123456"}',
    b'{"order_id":3,"amount":0.004,"created_at":"2025-01-18T23:30:00-05:00"}',
    b'{"order_id":"6","amount":"12.50","created_at":1737203040}',
    b'{"order_id":2147483648,"amount":"abc","created_at":"nope"}',
    b'{"order_id":7,"amount":100000000.00,"customer_name":42}',
    b'{"ORDER_ID":8,"amount":5}',
    b'{"order_id":9,"customer_name":"x","restaur',
    b'[{"order_id": 10}]',
    b"order 11 placed at 2026-03-01T00:00:00Z",
    b"",
    None,
    b'{"order_id":12,"amount":-0.001,"created_at":"2025-01-18T12:24:00"}',
    b'{"order_id":13,"amount":12.345,"notes":"' + b"x" * 5000 + b'"}',
    b'{"order_id":14,"amount":-12.345,"customer_name":"  Zo\\u00eb  ","item":"\\"q\\""}',
    b'{"order_id":-15,"amount":1,"customer_name":"\xe8\xb5\xb5\xe5\x90\xb4"}',
    b"{}",
    b'{"order_id":16,"amount":1,"created_at":null}',
    b'{"order_id":17,"amount":3} trailing text',
    b'{"order_id":18,"amount":4}\n\t ',
    b'  {"order_id":19,"amount":5}',
    b'{"order_id":20,"amount":5} {"order_id":21,"amount":6}',
    b'{"order_id":22,"amount":5},{"order_id":23,"amount":6}',
    b'{"order_id":24,"amount":5} x }',
    b'{"amount":5} {"amount":6}',
    b'{"order_id":25,"amount":"12,34"}',
    b'{"order_id":26,"amount":true}',
    b'{"order_id":27,"amount":1.2e1}',
    b'{"order_id":28,"amount":99999999.994}',
    b'{"order_id":1,"amount":2},"b":2}',
    b'{"order_id":1,"amount":2}],"b":[{"c":1}',
    b'{"order_id":29,"amount":1,"created_at":"12:30:00"}',
    b'{"order_id":30,"amount":1,"created_at":"2026"}',
    b'{"order_id":31,"amount":1,"created_at":"2026-03-01"}',
    b'{"order_id":32,"amount":1,"created_at":1772000000.5}',
    b'{"order_id":33,"amount":1,"created_at":"1772000000"}',
    b'{"order_id":34,"amount":1,"created_at":"2026-02-30T10:00:00Z"}',
    b'{"order_id":35,"amount":1,"created_at":true}',
    b'{"order_id":36,"amount":1,"customer_name":true,"item":{"a":1},"restaurant_name":[1],"order_status":1.50}',
    b'{"order_id":37,"amount":1,"customer_name":"true","item":"{VIP} tea","restaurant_name":"[1]","order_status":"1.50"}',
]


@pytest.fixture(scope="module")
def envelope(spark):
    rows = [(None, v, "orders", 0, i, dt.datetime(2026, 3, 1, 12, 0, i), 0) for i, v in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_decode_matches_reference(envelope):
    got = {r["offset"]: r.asDict() for r in decode_messages(envelope).collect()}
    assert len(got) == len(PAYLOADS)
    for i, v in enumerate(PAYLOADS):
        want = R.decode(v)
        assert {f: got[i][f] for f in ORDER_FIELDS} == want, v


def test_ingest_keeps_only_keyed_positive_rows(envelope):
    rows = ingest_rows(envelope, keep=("offset",)).collect()
    kept = sorted(r["offset"] for r in rows)
    want = sorted(i for i, v in enumerate(PAYLOADS) if R.reason(v) is None)
    assert kept == want
    for r in rows:
        assert r["date"] == R.utc_date(R.decode(PAYLOADS[r["offset"]])["created_at"])


def test_encode_round_trip_keeps_every_value(spark):
    # Made-up rows with awkward text, extreme amounts and microsecond times.
    rows = [
        (1, "  Ana ", "Café \"Q\"", "line1\nline2", decimal.Decimal("99999999.99"), "PLACED",
         dt.datetime(2026, 3, 1, 4, 10, 10, 334512)),
        (2, "Zoë", "赵吴", "\\back", decimal.Decimal("-0.01"), " delivered", None),
        (3, "", "r", "i", decimal.Decimal("0.00"), "X", dt.datetime(1970, 1, 1)),
    ]
    src = spark.createDataFrame(rows, SOURCE_SCHEMA)
    msgs = src.select(F.col("order_id").alias("offset"), encode_json(*ORDER_FIELDS).cast("binary").alias("value"))
    back = {r["offset"]: r for r in decode_messages(msgs, keep=("offset",)).collect()}
    for row in rows:
        got = back[row[0]]
        assert tuple(got[f] for f in ORDER_FIELDS) == row


def test_millisecond_encoding_option(spark):
    rows = [(1, "a", "b", "c", decimal.Decimal("1.00"), "PLACED", dt.datetime(2026, 3, 1, 4, 10, 10, 334512))]
    src = spark.createDataFrame(rows, SOURCE_SCHEMA)
    text = src.select(encode_json(*ORDER_FIELDS, micros=False).alias("v")).first()["v"]
    assert '"created_at":"2026-03-01T04:10:10.334Z"' in text
    assert '"amount":1.00' in text


def test_required_columns_are_a_parameter(envelope):
    rows = clean_orders(decode_messages(envelope), required=("order_id", "created_at")).collect()
    assert rows and all(r["created_at"] is not None and r["order_id"] is not None for r in rows)


def test_default_timestamp_stamps_missing_times(spark):
    now = dt.datetime(2026, 3, 1, 12, 0)
    rows = spark.createDataFrame([("a",), ("b",)], "customer_name string")
    assert {r["created_at"] for r in default_timestamp(rows, now=now).collect()} == {now}
    with_nulls = spark.createDataFrame([("a", None), ("b", dt.datetime(2026, 1, 1))], "customer_name string, created_at timestamp")
    assert sorted(r["created_at"] for r in default_timestamp(with_nulls, now=now).collect()) == [dt.datetime(2026, 1, 1), now]
