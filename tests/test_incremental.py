"""Tests for incremental materialized views with updates, late messages, replayed loads and failures."""

from __future__ import annotations

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_message,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)
from tillhouse.datasets import (
    CUSTOMERS,
    ESTIMATED_DELIVERY,
    ITEMS,
    ORDERS,
    PAYMENTS,
    CUSTOMER_UNIQUE_ID,
    PRODUCTS,
    PURCHASED_AT,
    SELLERS,
)
from tillhouse.incremental import ExportingView
from tillhouse.incremental.alerts import FraudAlerts, OverdueOrders
from tillhouse.incremental.category_sales import DailyCategorySales
from tillhouse.incremental.live_results import LiveResultTables
from tillhouse.incremental.loads import OffsetLoader
from tillhouse.incremental.payments import PaymentRanking, PaymentTotals, UnpaidOrders
from tillhouse.incremental.records import LatestRecords, ProductCatalog
from tillhouse.jobs.result_tables import WAREHOUSE_TABLES
from tillhouse.jobs.sales_history import sales_as_of_purchase, history_table_spec
from tillhouse.plans import sql
from tillhouse.plans.application import RULE_STATEMENTS
from tillhouse.plans.merges import REFRESH_CATEGORY_SALES_SQL, UPSERT_ORDER_STATE_SQL
from tillhouse.sinks.merging import SummingTable
from tillhouse.sinks.tables import FolderTarget
from tillhouse.sources.messages import LOG_SCHEMA
from tillhouse.sources.snapshot import read_message_log


class MessageFeed:
    """Builds message batches with increasing offsets and keeps a log of every message sent."""

    def __init__(self, spark):
        self.spark = spark
        self.sent = []

    def batch(self, timestamp, *records):
        rows = [
            make_message(dataset, len(self.sent) + n, timestamp, value)
            for n, (dataset, value) in enumerate(records)
        ]
        self.sent += rows
        return make_df(self.spark, LOG_SCHEMA, rows)

    def log(self):
        return make_df(self.spark, LOG_SCHEMA, self.sent)


class RecordingView:
    """Fake view that records each batch's offsets and raises once when ``fail_next`` is set."""

    def __init__(self):
        self.batches = []
        self.fail_next = False

    def apply(self, batch_df, batch_id):
        self.batches.append(
            (
                batch_id,
                [offset for (offset,) in collect_sorted_rows(batch_df, "msg_offset")],
            )
        )
        if self.fail_next:
            self.fail_next = False
            raise ConnectionError("storage went away")


@pytest.fixture
def feed(spark):
    return MessageFeed(spark)


def order(
    order_id, status="shipped", bought="2024-05-01T10:00:00Z", customer="c", **more
):
    return ORDERS, {
        "order_id": order_id,
        "customer_id": customer,
        "order_status": status,
        PURCHASED_AT: bought,
        **more,
    }


def make_item(order_id, order_item_id, product_id, price):
    record = {
        "order_id": order_id,
        "order_item_id": order_item_id,
        "product_id": product_id,
        "seller_id": "s",
    }
    return ITEMS, {**record, "price": price, "freight_value": 1}


def make_product(product_id, category=None, **more):
    return PRODUCTS, {
        "product_id": product_id,
        "product_category_name": category,
        **more,
    }


def make_payment(order_id, value=None, payment_type="credit_card"):
    return PAYMENTS, {
        "order_id": order_id,
        "payment_sequential": 1,
        "payment_type": payment_type,
        "payment_value": value,
    }


def test_failed_load_is_retried_with_same_offsets(spark, tmp_path, feed):
    view = RecordingView()

    def publish_and_load(num_messages):
        feed.batch("2024-05-01", *[order("o")] * num_messages)
        OffsetLoader(spark, str(tmp_path), view).load(feed.log())

    publish_and_load(2)
    view.fail_next = True
    with pytest.raises(ConnectionError):
        publish_and_load(2)
    publish_and_load(1)
    publish_and_load(0)
    assert view.batches == [(0, [0, 1]), (1, [2, 3]), (1, [2, 3]), (2, [4]), (3, [])]
    assert OffsetLoader(spark, str(tmp_path), view).position() == {("orders", 0): 4}


@pytest.mark.parametrize("loads", [1, 4])
def test_order_upsert_is_idempotent_and_independent_of_batch_boundaries(
    spark, small_shop, tmp_path, loads
):
    view = LatestRecords(spark, str(tmp_path / "orders"), ORDERS)
    log_df = read_message_log(spark, small_shop)
    OffsetLoader(spark, str(tmp_path), view).backfill(log_df, loads)
    view.apply(log_df, loads)
    assert_same_rows(view.read(), run_sql(small_shop, UPSERT_ORDER_STATE_SQL))


def test_defaults_do_not_override_late_arriving_values(spark, tmp_path, feed):
    catalog = ProductCatalog(spark, str(tmp_path))
    columns = ["product_category_name", "product_weight_g", "product_length_cm"]
    catalog.apply(feed.batch("2024-05-02", make_product("p", "new")), 0)
    assert collect_sorted_rows(catalog.read(), *columns) == [("new", 100, 20)]
    catalog.apply(
        feed.batch("2024-05-01", make_product("p", "old", product_weight_g=0)), 1
    )
    catalog.apply(feed.batch("2024-05-03", make_product("p", product_length_cm=7)), 2)
    assert collect_sorted_rows(catalog.read(), *columns) == [("new", 0, 7)]


def test_category_sales_updates_write_only_affected_dates(spark, tmp_path, feed):
    sales = DailyCategorySales(spark, str(tmp_path))

    def apply_twice_and_collect(batch_id, timestamp, *records):
        batch_df = feed.batch(timestamp, *records)
        sales.apply(batch_df, batch_id)
        sales.apply(batch_df, batch_id)
        return [
            (category, day.month, *measures)
            for category, day, *measures in collect_sorted_rows(sales.read())
        ]

    june_records = [
        order("j", bought="2024-06-01T00:00:00Z"),
        make_item("j", 1, "q", 9),
        make_product("q", "tea"),
    ]
    assert apply_twice_and_collect(
        0,
        "2024-07-01",
        order("o"),
        make_item("o", 1, "p", 5),
        make_product("p", "toys"),
        *june_records,
    ) == [
        ("tea", 6, 1, 9),
        ("toys", 5, 1, 5),
    ]
    assert apply_twice_and_collect(
        1, "2024-07-02", make_item("o", 2, "p", None), make_product("p", "tools")
    ) == [
        ("tea", 6, 1, 9),
        ("tools", 5, 2, 5),
    ]
    assert apply_twice_and_collect(2, "2024-07-03", order("o", "cancelled")) == [
        ("tea", 6, 1, 9)
    ]

    update_paths = [str(path) for path in sorted((tmp_path / "sales").iterdir())[1:]]
    assert {
        day.month
        for (day,) in collect_sorted_rows(
            spark.read.parquet(*update_paths), "purchase_date"
        )
    } == {5}


def test_category_sales_are_correct_after_compaction(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, generate_edge_case_tables(seed=5))
    sales = DailyCategorySales(spark, str(tmp_path / "view"), fold_every=2)
    OffsetLoader(spark, str(tmp_path / "loads"), sales).backfill(
        read_message_log(spark, data_dir), loads=5
    )
    assert_same_rows(sales.read(), run_sql(data_dir, REFRESH_CATEGORY_SALES_SQL))


def test_live_tables_match_reference_sql_after_each_batch_and_retry(
    spark, tmp_path, feed, monkeypatch
):
    live_tables = LiveResultTables(spark, str(tmp_path / "live"), WAREHOUSE_TABLES)

    def assert_matches_reference_sql():
        data_dir = write_data_folder(tmp_path, {"topic_messages": feed.sent})
        for spec, df in live_tables.tables().items():
            assert_same_rows(
                df,
                run_sql(
                    data_dir,
                    sql.with_table_overrides(
                        RULE_STATEMENTS[spec.name], sql.LIVE_INPUT_QUERIES
                    ),
                ),
            )

    def raise_storage_error(*_):
        raise ConnectionError("storage went away")

    delivery_dates = {
        "order_delivered_customer_date": "2024-05-09T00:00:00Z",
        "order_estimated_delivery_date": "2024-05-07",
    }
    initial_df = feed.batch(
        "2024-05-02",
        *(order(order_id, **delivery_dates) for order_id in "abc"),
        *(make_item(order_id, 1, "p", 10.10) for order_id in "abc"),
        *(
            make_payment(order_id, value)
            for value, order_id in enumerate("lkjihgfedcba")
        ),
        order("waits for its customer", customer="d"),
        make_item("waits for its customer", 1, "q", 3),
        make_product("p", "toys"),
        (CUSTOMERS, {"customer_id": "c", "customer_city": "here"}),
        (SELLERS, {"seller_id": "s", "seller_city": "there"}),
    )
    live_tables.apply(initial_df, 0)
    assert_matches_reference_sql()
    summary_before_failure = live_tables.read().toArrow()

    updates_df = feed.batch(
        "2024-05-03",
        order("a", "cancelled"),
        make_payment("b", -1),
        make_product("p", "tools"),
        (CUSTOMERS, {"customer_id": "d"}),
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SummingTable, "correct", raise_storage_error)
        live_tables.apply(updates_df, 1)
    assert_same_rows(live_tables.read(), summary_before_failure)
    live_tables.apply(updates_df, 1)
    assert_matches_reference_sql()

    live_tables.apply(
        feed.batch(
            "2024-05-02",
            order("a"),
            make_payment("z", 50),
            (SELLERS, {"seller_id": "s"}),
        ),
        2,
    )
    assert_matches_reference_sql()


def test_superseding_duplicate_moves_payment_to_new_type_total(spark, tmp_path):
    totals = PaymentTotals(spark, str(tmp_path))
    batches = [
        [make_payment("a", 5, "slip"), make_payment("b", 7)],
        [make_payment("a", 6, None), make_payment("b", 1, "slip")],
    ]
    for batch_id in (0, 1, 1):
        totals.apply(
            make_df(spark, PAYMENTS, [record for _, record in batches[batch_id]]),
            batch_id,
        )
    assert collect_sorted_rows(totals.read()) == [(None, 1, 6), ("credit_card", 1, 7)]


def test_ranking_counts_duplicate_rows_but_not_retried_batches(spark, tmp_path):
    ranking = PaymentRanking(spark, str(tmp_path), depth=2)
    batches = [
        [make_payment("a", 5), make_payment("b", 7)],
        [make_payment("b", 7), make_payment("c", 9)],
    ]
    for batch_id in (0, 1, 1):
        ranking.apply(
            make_df(spark, PAYMENTS, [record for _, record in batches[batch_id]]),
            batch_id,
        )
    assert collect_sorted_rows(ranking.read(), "rank", "order_id") == [
        (1, "c"),
        (2, "b"),
        (2, "b"),
    ]


def test_unpaid_orders_use_inclusive_24h_window_and_handle_late_messages(
    spark, tmp_path, feed
):
    alerts = UnpaidOrders(spark, str(tmp_path))
    paid_at = {
        "too early": "2024-05-01 09:59:59.999999",
        "at once": "2024-05-01 10:00",
        "just in time": "2024-05-02 10:00",
        "too late": "2024-05-02 10:00:00.000001",
    }
    for order_id, timestamp in paid_at.items():
        feed.batch(timestamp, make_payment(order_id))
    alerts.apply(feed.log(), 0)
    recent_order = order("recent", bought="2024-05-02T09:00:00Z")
    alerts.apply(
        feed.batch("2024-05-02", *map(order, paid_at), order("delayed"), recent_order),
        1,
    )
    assert collect_sorted_rows(alerts.overdue(), "order_id") == [
        ("delayed",),
        ("too early",),
        ("too late",),
    ]

    alerts.apply(
        feed.batch("2024-05-01 12:00", make_payment("delayed"), order("at once")), 2
    )
    assert collect_sorted_rows(alerts.read(), "order_id") == [
        ("recent",),
        ("too early",),
        ("too late",),
    ]
    assert (
        collect_sorted_rows(alerts.overdue(), PURCHASED_AT)
        == [(at("2024-05-01 10:00"),)] * 2
    )


def test_exporting_view_writes_parquet_snapshot_after_each_load(spark, tmp_path, feed):
    view = ExportingView(
        LatestRecords(spark, str(tmp_path / "state"), ORDERS),
        FolderTarget(spark, str(tmp_path / "out")),
    )
    for version, status in enumerate(["created", "shipped"], start=1):
        feed.batch(f"2024-05-0{version}", order("o", status))
        OffsetLoader(spark, str(tmp_path), view).load(feed.log())
        exported_df = spark.read.parquet(
            str(tmp_path / "out" / "shop_orders" / f"v{version:08d}")
        )
        assert collect_sorted_rows(exported_df, "order_id", "order_status") == [
            ("o", status)
        ]


def test_fraud_alerts_are_raised_and_retracted_for_indirectly_affected_orders(
    spark, tmp_path, feed
):
    alerts = FraudAlerts(spark, str(tmp_path), depth=1)

    def apply_twice_and_collect(batch_id, *records):
        batch_df = feed.batch(f"2024-06-0{batch_id + 1}", *records)
        alerts.apply(batch_df, batch_id)
        alerts.apply(batch_df, batch_id)
        return collect_sorted_rows(alerts.read())

    orders = [
        order("a"),
        order("b", bought="2024-05-02T10:00:00Z", customer="d"),
        order("z", bought=None),
    ]
    customers = [
        (CUSTOMERS, {"customer_id": "c", CUSTOMER_UNIQUE_ID: "u"}),
        (CUSTOMERS, {"customer_id": "d", CUSTOMER_UNIQUE_ID: "v"}),
    ]
    orphan_payments = [make_payment(str(n), 90 + n) for n in range(6)]
    initial_alerts = apply_twice_and_collect(
        0,
        *orders,
        *customers,
        *orphan_payments,
        make_payment("a", 100),
        make_payment("z", 50),
    )
    assert initial_alerts == [("a", "u", 100, True, False)]

    payment_updates = [
        make_payment("a", 1),
        *(make_payment(str(n), 1) for n in range(6)),
    ]
    assert apply_twice_and_collect(
        1, *payment_updates, (CUSTOMERS, {"customer_id": "d", CUSTOMER_UNIQUE_ID: "u"})
    ) == [
        ("b", "u", 0, False, True),
        ("z", "u", 50, True, False),
    ]
    assert (
        apply_twice_and_collect(2, order("a", "cancelled"), make_payment("unknown", 51))
        == []
    )


def test_orders_become_overdue_as_event_time_advances_and_clear_on_delivery(
    spark, tmp_path, feed
):
    overdue = OverdueOrders(spark, str(tmp_path))

    def apply_and_collect(batch_id, timestamp, *records):
        overdue.apply(feed.batch(timestamp, *records), batch_id)
        return collect_sorted_rows(overdue.read(), "order_id", "days_overdue", "stage")

    due_date = {ESTIMATED_DELIVERY: "2024-05-10T00:00:00Z"}
    assert (
        apply_and_collect(
            0,
            "2024-05-10 23:59",
            order("a", **due_date),
            order("b", **due_date, order_approved_at="2024-05-02"),
        )
        == []
    )
    assert apply_and_collect(1, "2024-05-11", (ORDERS, "not even JSON")) == [
        ("a", 1, "approval"),
        ("b", 1, "handover"),
    ]
    assert apply_and_collect(2, "2024-05-14", order("a", "delivered", **due_date)) == [
        ("b", 4, "handover")
    ]
    assert apply_and_collect(3, "2024-05-12", order("a", **due_date)) == [
        ("b", 4, "handover")
    ]


def test_as_of_join_uses_effective_version_or_falls_back_to_earliest(
    spark, tmp_path, feed
):
    feed.batch("2024-05-02", make_product("p", "first"), make_product("p", "same time"))
    feed.batch("2024-05-09", make_product("p", None))
    purchase_times = [
        "2024-05-01",
        "2024-05-02",
        "2024-05-08T23:59:59.999999Z",
        "2024-05-09",
    ]
    for n, purchased_at in enumerate(purchase_times):
        feed.batch(
            "2024-06-01",
            order(str(n), bought=purchased_at),
            make_item(str(n), 1, "p", 5),
        )
    target = FolderTarget(spark, str(tmp_path))
    sales = collect_sorted_rows(
        sales_as_of_purchase(feed.log(), target),
        "order_id",
        "product_category_name",
        "seller_city",
    )
    assert sales == [
        ("0", "first", None),
        ("1", "same time", None),
        ("2", "same time", None),
        ("3", None, None),
    ]
    assert collect_sorted_rows(
        target.read(history_table_spec(PRODUCTS)),
        "valid_from",
        "valid_to",
        "product_category_name",
    ) == [
        (None, at("2024-05-02"), "first"),
        (at("2024-05-02"), at("2024-05-09"), "same time"),
        (at("2024-05-09"), None, None),
    ]
