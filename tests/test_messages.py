"""Tests for message serialization, validation and log diagnostics. The corrupt messages are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_message,
    physical_plan,
    collect_sorted_rows,
)
from tillhouse.datasets import ITEMS, ORDERS, PAYMENTS
from tillhouse.operators import cleaning, topic_health
from tillhouse.operators.validation import validate_messages
from tillhouse.sources.messages import LOG_SCHEMA, decode, encode, decode_records
from tillhouse.sources.snapshot import read_message_log

ITEM_ROWS = st.fixed_dictionaries(
    {},
    optional={
        "order_id": st.text(),
        "order_item_id": st.integers(-(2**31), 2**31 - 1),
        "shipping_limit_date": st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        "price": st.floats(allow_nan=False, allow_infinity=False),
    },
)


def make_message_log(spark, dataset, payloads):
    return make_df(
        spark,
        LOG_SCHEMA,
        [
            make_message(dataset, offset, "2024-01-01", payload)
            for offset, payload in enumerate(payloads)
        ],
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(ITEM_ROWS, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, rows):
    items = make_df(spark, ITEMS, rows)
    assert collect_sorted_rows(
        decode(encode(items), ITEMS.schema)
    ) == collect_sorted_rows(items)


def test_encode_omits_nulls_and_keeps_microseconds(spark):
    order = {
        "order_id": 'é"\\',
        "order_status": "",
        "order_approved_at": at("2024-03-05 10:11:12"),
    }
    assert collect_sorted_rows(encode(make_df(spark, ORDERS, [order]))) == [
        (
            '{"order_id":"é\\"\\\\","order_status":"","order_approved_at":"2024-03-05T10:11:12.000000Z"}',
        )
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    invalid_fields = [
        {"order_item_id": "7"},
        {"order_item_id": 7.0},
        {"order_item_id": {"price": 3}},
        {"price": "12.5"},
        {"price": "NaN"},
        {"Price": 12.5},
        {"shipping_limit_date": "2024-02-30T00:00:00Z"},
        {"shipping_limit_date": 1709633472},
    ]
    log = make_message_log(
        spark,
        ITEMS,
        [{"order_id": "a", **field, "freight_value": 2} for field in invalid_fields],
    )
    assert_same_rows(
        decode(log, ITEMS.schema),
        make_df(spark, ITEMS, [{"order_id": "a", "freight_value": 2}] * 8),
    )


def test_string_column_decodes_any_value_as_json_text(spark):
    log = make_message_log(
        spark, ITEMS, [{"order_id": 7, "product_id": True, "seller_id": {"id": [1]}}]
    )
    assert collect_sorted_rows(
        decode(log, ITEMS.schema), "order_id", "product_id", "seller_id"
    ) == [("7", "true", '{"id":[1]}')]


def test_payload_is_malformed_unless_single_complete_json_object(spark):
    payload = '{"order_id":"a","order_item_id":"7","source":{"tags":[1,2]},"price":1.5}'
    malformed = [
        None,
        "null",
        "7",
        f"[{payload}]",
        f"{payload} x",
        f"{payload},{payload}",
        payload * 2,
        "{'order_id':'a'}",
    ]
    malformed += [
        f"{payload}]",
        f"{payload}\n] junk",
        f"{payload}],[{payload}",
        '{"order_id":"\\q"}',
    ]
    log = make_message_log(
        spark, ITEMS, [payload[:length] for length in range(len(payload))] + malformed
    )
    assert set(collect_sorted_rows(decode(log, ITEMS.schema))) == {(None,) * 7}
    assert set(collect_sorted_rows(validate_messages(log, ITEMS), "reason")) == {
        ("malformed",)
    }
    assert topic_health.schema_drift(log).isEmpty()


def test_rejection_reason_is_first_failed_check(spark):
    key = {"order_id": "a", "payment_sequential": 1}
    cases = [
        (key, None),
        ({**key, "payment_value": None, "note": 1, "payment_type": 5}, None),
        ({**key, "payment_value": "12.5"}, "bad_value"),
        ({"payment_sequential": 1.0}, "bad_value"),
        ({**key, "payment_sequential": None}, "missing_key"),
        ({}, "missing_key"),
    ]
    validated_df = validate_messages(
        make_message_log(spark, PAYMENTS, [payload for payload, _ in cases]), PAYMENTS
    )
    assert collect_sorted_rows(validated_df, "msg_offset", "reason") == list(
        enumerate(reason for _, reason in cases)
    )


def test_filter_does_not_reparse_json(spark, small_shop):
    orders = cleaning.valid_orders(
        decode_records(read_message_log(spark, small_shop), ORDERS)
    )
    assert physical_plan(orders).count("from_json") == 1


def test_schema_drift_uses_last_value_of_duplicate_field(spark):
    log = make_message_log(
        spark, ITEMS, ['{"price":1,"Price":null,"price":"1","source":{"price":true}}']
    )
    assert collect_sorted_rows(
        topic_health.schema_drift(log),
        "field_name",
        "json_type",
        "declared",
        "message_count",
    ) == [
        ("Price", "null", False, 1),
        ("price", "string", True, 1),
        ("source", "object", False, 1),
    ]


def test_schema_drift_ignores_string_contents_and_nested_fields(spark):
    string_fields = {
        "a": "7",
        "b": "true",
        "c": '{"x": [1]}]',
        "d": "",
        'e":': '\\"' * 20_000,
    }
    log = make_message_log(
        spark,
        ITEMS,
        [
            string_fields,
            '{"source":{"k":1,"k":2},"tags" : [{"b":"]"}],"n":-1e999,"ok":false}',
        ],
    )
    assert dict(
        collect_sorted_rows(topic_health.schema_drift(log), "field_name", "json_type")
    ) == {
        **dict.fromkeys(string_fields, "string"),
        "source": "object",
        "tags": "array",
        "n": "number",
        "ok": "boolean",
    }


def test_lateness_is_independent_of_offsets_per_task(spark, small_shop):
    log = read_message_log(spark, small_shop)
    assert_same_rows(
        topic_health.measure_lateness(log, offsets_per_task=3),
        topic_health.measure_lateness(log),
    )
