"""Test message encoding and parsing. The corrupt payloads are synthetic test data."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.functions.payloads import MICROSECOND_FORMAT
from orderflow.functions.times import utc
from orderflow.operators.messages import (
    parse_valid_orders,
    encode_orders,
    flatten_records,
    preview_messages,
    parse_messages,
    parse_values,
    get_rejection_reason,
)
from orderflow.operators.topic_audit import find_orders_with_only_invalid_messages
from orderflow.schema import ORDER_COLUMNS, TEXT_COLUMNS
from tests.support import (
    noon_plus,
    to_multiset,
    create_df,
    collect_order_ids,
    make_message,
    create_messages_df,
    order,
    collect_records,
)

FIELD_CASES = {
    "order_id": {
        "7": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        '"7"': None,
        '""': None,
        "7.0": None,
        "true": None,
        "null": None,
        '{"order_id":7}': None,
        "[7]": None,
    },
    "amount": {
        "67": Decimal("67.00"),
        '"7.5"': Decimal("7.50"),
        "0.005": Decimal("0.01"),
        '"-0.005"': Decimal("-0.01"),
        "0.004999999999999999999999": Decimal("0.00"),
        "12345678.995": Decimal("12345679.00"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "1e2": Decimal("100.00"),
        '"1e-999999999"': None,
        '"1,5"': None,
        '"NaN"': None,
        '""': None,
        "true": None,
        "[1]": None,
    },
    "created_at": {
        '"2025-04-01T12:05:09.120Z"': utc("2025-04-01 12:05:09.120"),
        '"2025-04-01T12:05:09"': utc("2025-04-01 12:05:09"),
        '"2025-03-09T02:30:00"': utc("2025-03-09 02:30:00"),
        '"2025-01-18T23:30:00.123456-05:00"': utc("2025-01-19 04:30:00.123456"),
        '"2025-04-01T12:05:09.1234569+0530"': utc("2025-04-01 06:35:09.123456"),
        '"2025-04-01T12:05Z"': utc("2025-04-01 12:05:00"),
        '"2025-04-01T12:05"': utc("2025-04-01 12:05:00"),
        '"2025-02-30T12:00:00Z"': None,
        '"2025-04-01"': None,
        '"2025"': None,
        '"12:05:09"': None,
        '"now"': None,
    },
    "item": {
        r'"é🍜 \"\\\n"': 'é🍜 "\\\n',
        '" "': " ",
        '""': "",
        "5208": "5208",
        "9" * 50: "9" * 50,
        "null": None,
    },
}

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"7",
    b"ping",
    b'[{"order_id":7}]',
    b'{"order_id":7,"item":"So',
    b'{"order_id":7,"item":"Soup"',
    b'{"order_id":7,}',
    b'{"order_id":7,"amount":NaN}',
    b'{"order_id":7,"item":"a\\q}',
]


def parse_payloads(spark, payloads):
    messages_df = create_messages_df(
        spark, [make_message(i, payload) for i, payload in enumerate(payloads)]
    )
    parsed_df = parse_messages(messages_df).withColumn("reason", get_rejection_reason())
    return collect_records(parsed_df.orderBy("message_offset"))


@pytest.mark.parametrize("field", FIELD_CASES)
def test_parses_field_without_affecting_other_fields(spark, field):
    cases = FIELD_CASES[field]
    rows = parse_payloads(
        spark, [f'{{"{field}":{text},"order_status":"OK"}}'.encode() for text in cases]
    )
    assert dict(zip(cases, (row[field] for row in rows))) == cases
    assert {row["order_status"] for row in rows} == {"OK"}


def test_non_object_payloads_parse_to_all_nulls(spark):
    rows = parse_payloads(spark, NON_OBJECT_PAYLOADS)
    assert {row[name] for row in rows for name in ORDER_COLUMNS} == {None}
    assert {row["reason"] for row in rows} == {"no_object"}


def test_field_matching_is_case_sensitive_and_top_level_only(spark):
    [row] = parse_payloads(
        spark, [b'{"ORDER_ID":1,"rider":{"order_id":2,"amount":3},\n"item":"Tea"}']
    )
    assert (row["order_id"], row["amount"], row["item"]) == (None, None, "Tea")


def test_returns_first_matching_rejection_reason(spark):
    payloads = [
        b"{}",
        order(1, None),
        order(1, "0.004"),
        order(1, "-1"),
        order(1, created_at=None),
    ]
    reasons = [row["reason"] for row in parse_payloads(spark, payloads)]
    assert reasons == ["no_id", "no_amount", "not_positive", "not_positive", None]


def test_parse_valid_orders_derives_utc_date_and_keeps_null_timestamps(spark):
    orders = [order(1, created_at=noon_plus(hours=12)), order(2, created_at=None)]
    orders += [order(None), order(4, "0.00")]
    messages_df = create_messages_df(
        spark, [make_message(i, row) for i, row in enumerate(orders)]
    )
    dates = {
        row["order_id"]: row["date"]
        for row in collect_records(parse_valid_orders(messages_df))
    }
    assert dates == {1: noon_plus(days=1).date(), 2: None}


def test_encodes_compact_json_with_minimal_escaping(spark):
    row = order(
        2**40, "-0.50", noon_plus(microseconds=120_999), item='é/🍜"\\\t\x1f\x7f'
    )
    assert encode_orders(create_df(spark, [row])).first().value == (
        '{"order_id":1099511627776,"customer_name":"Ana","restaurant_name":"Corner Deli",'
        '"item":"é/🍜\\"\\\\\\t\\u001F\x7f","amount":-0.50,"order_status":"PLACED",'
        '"created_at":"2025-03-09T12:00:00.120Z"}'
    )


order_strategy = st.fixed_dictionaries(
    {
        "order_id": st.integers(-(2**63), 2**63 - 1),
        "amount": st.decimals("-99999999.99", "99999999.99", places=2),
        "created_at": st.none()
        | st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(timezone.utc)
        ),
        **dict.fromkeys(TEXT_COLUMNS, st.text()),
    }
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(order_strategy, min_size=20, max_size=40))
def test_orders_round_trip_through_encoding_and_parsing(spark, orders):
    encoded_df = encode_orders(create_df(spark, orders), MICROSECOND_FORMAT).select(
        "value"
    )
    assert to_multiset(
        flatten_records(parse_values(encoded_df)).select(*ORDER_COLUMNS)
    ) == to_multiset(orders)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.binary(), min_size=100))
def test_arbitrary_bytes_decode_as_utf8_with_replacement(spark, payloads):
    messages_df = create_messages_df(
        spark, [make_message(i, payload) for i, payload in enumerate(payloads)]
    )
    decoded_values = [
        row["value"]
        for row in collect_records(
            preview_messages(messages_df).orderBy("message_offset")
        )
    ]
    assert decoded_values == [payload.decode(errors="replace") for payload in payloads]


def test_matches_invalid_messages_to_orders_unless_id_is_truncated(spark):
    payloads = [
        b'{"order_id":"1","amount":5}',
        b'{"orderId": 2,"amount":5}',
        b'{"order_id":3,"customer_na',
        b'{"order_id":4',
        b'{"order_id":5,"amount":"free"}',
        order(5),
    ]
    messages_df = create_messages_df(
        spark, [make_message(*pair) for pair in enumerate(payloads)]
    )
    source_df = create_df(spark, [order(order_id) for order_id in range(1, 7)])
    assert collect_order_ids(
        find_orders_with_only_invalid_messages(messages_df, source_df)
    ) == [1, 2, 3]


def test_preview_with_limit_returns_earliest_messages(spark):
    messages_df = create_messages_df(
        spark, [make_message(i, b"%d" % i, noon_plus(seconds=-i)) for i in range(5)]
    )
    assert [row.value for row in preview_messages(messages_df, first=2).collect()] == [
        "4",
        "3",
    ]
