"""Test jobs against hand-computed results on small inputs covering ties, nulls and boundaries.

Each example is named after the job it tests and returns the input tables and expected rows.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

import pyarrow as pa
import pytest

from tests.odd_shop import write_shop
from tests.support import (
    START,
    assert_same_rows,
    encode_cents,
    event,
    make_message,
    name_of,
    run_cases_concurrently,
)
from weirlake.functions.times import DAY_US, HOUR_MS, epoch_micros
from weirlake.jobs import JOBS
from weirlake.tables import (
    CUSTOMERS,
    HEARTBEAT_TOPIC,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
FEBRUARY_US = epoch_micros("2024-02-01")
MARCH_US = epoch_micros("2024-03-01")
START_MS = epoch_micros(START) // 1000
TOPIC = ORDERS.topic

EXAMPLES = []


def example(function):
    EXAMPLES.append(function)
    return function


def encode_amount(amount):
    return encode_cents(round(100 * amount))


def after_start(**duration):
    return START.replace(tzinfo=None) + timedelta(**duration)


def at_ms(milliseconds):
    return datetime(1970, 1, 1) + timedelta(milliseconds=milliseconds)


def order(order_id, status=None, **fields):
    return {"order_id": order_id, "status": status, **fields}


def make_inventory_row(inventory_id, product_id, quantity):
    return {
        "inventory_id": inventory_id,
        "product_id": product_id,
        "quantity": quantity,
    }


def make_order_item(item_id, order_id, product_id, quantity=1, subtotal=None):
    return (
        item_id,
        order_id,
        product_id,
        quantity,
        None,
        subtotal and encode_amount(subtotal),
    )


@example
def deleted_record_keys():
    log = [
        *[event("c", 1, 0, order(1))] * 2,
        event("d", 5, 1, before=order(1)),
        event("u", 4, 2, order(1)),
        event("d", 5, 3, before=order(2)),
        event("c", 5, 4, order(2)),
        event("d", None, 5, before=order(3)),
        event("D", 9, 6, before=order(2)),
    ]
    return {"bronze": {ORDERS: log}}, [
        ("orders", 1, 5, 0, 1, 2),
        ("orders", 3, None, 0, 5, 0),
    ]


@example
def latest_event_per_key():
    log = [
        *[event("u", 5, 0, make_inventory_row(1, 7, 10))] * 2,
        event("?", 5, 0, make_inventory_row(1, 7, 11), partition=1),
        event("u", None, 9, make_inventory_row(1, 7, 12)),
        event("d", 1, 1, before=make_inventory_row(2, 8, 3)),
        event("u", 9, 2),
    ]
    expected = [(1, "?", 5, 1, 0, 7, 11, 3), (2, "d", 1, 0, 1, None, None, 1)]
    return {"bronze": {INVENTORY: log}}, expected


@example
def merge_actions_orders():
    log = [
        event("u", 1, 0, order(1, "paid")),
        event("r", 1, 1, order(2, "Paid", customer_id=5)),
        event("d", 1, 2, order(3, "gone")),
        event("u", 1, 3, order(4, "new")),
        event("c", 1, 4, order(5, "new")),
        event("d", 1, 5, before=order(5)),
    ]
    silver = {ORDERS: [(key, None, None, "paid") for key in (1, 2, 3, 9)]}
    return {"silver": silver, "bronze": {ORDERS: log}}, [
        (1, "unchanged", [], "paid", "paid"),
        (2, "update", ["customer_id", "status"], "paid", "Paid"),
        (3, "delete", [], "paid", None),
        (4, "insert", [], None, "new"),
        (5, "noop", [], None, None),
    ]


@example
def gold_cohort_retention():
    orders = [
        (1, 1, FEBRUARY_US - 1),
        (2, 1, MARCH_US),
        (3, 1, MARCH_US + 1),
        (4, 2, FEBRUARY_US - 1),
        (5, 3, FEBRUARY_US - 1, " Cancelled"),
        (6, 3, FEBRUARY_US),
        (7, None, FEBRUARY_US),
    ]
    expected = [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 2, 2, 1, 0.5),
        (FEBRUARY, 0, 1, 1, 1.0),
    ]
    return {"silver": {ORDERS: orders}}, expected


@example
def gold_customer_lifetime_value():
    silver = {
        CUSTOMERS: [(1,), (2,)],
        ORDERS: [
            (1, 1, 2000, None, encode_amount(10)),
            (2, 1, 3000, "paid", "19.99"),
            (3, 1, 1000, "CANCELLED ", encode_amount(5)),
            (4, 9, 1000, "paid", encode_amount(7)),
        ],
        PAYMENTS: [
            (1, 1, None, None, encode_amount(10), 1),
            (2, 1, None, None, encode_amount(-4), 1),
            (3, 1, None, "paid", encode_amount(99), None),
            (4, 3, None, None, encode_amount(5), 1),
        ],
    }
    expected = [(1, 2, 1, 10, 11, at_ms(2), at_ms(3)), (2, 0, 0, 0, 0, None, None)]
    return {"silver": silver}, expected


@example
def gold_customer_rfm():
    orders = [
        (1, 1, FEBRUARY_US, None, encode_amount(5)),
        (2, 1, 0, None, encode_amount(5)),
        (3, 2, FEBRUARY_US - 1, None, encode_amount(10)),
        (4, 3, FEBRUARY_US - DAY_US),
        (5, 3, MARCH_US, "cancelled", encode_amount(99)),
    ]
    expected = [(1, 0, 2, 10, 4, 4, 2), (2, 1, 1, 10, 1, 1, 2), (3, 1, 1, 0, 1, 1, 1)]
    return {"silver": {ORDERS: orders}}, expected


@example
def gold_inventory_position():
    rows = [
        make_inventory_row(1, 1, 5),
        make_inventory_row(2, 1, -2),
        make_inventory_row(3, 1, 90),
        make_inventory_row(4, 3, None),
        make_inventory_row(5, None, 1),
    ]
    log = [event("c", 1, offset, row) for offset, row in enumerate(rows)]
    tables = {
        "silver": {
            PRODUCTS: [(1, "a", None, encode_amount(2.5), 4), (2, "b", None, "", None)]
        },
        "bronze": {INVENTORY: [*log, event("d", 2, 9, before=rows[2])]},
    }
    return tables, [
        (1, True, 2, 3, 4, -1, Decimal("2.5"), Decimal("7.5")),
        (2, True, 0, 0, None, None, None, None),
        (3, False, 1, 0, None, None, None, None),
    ]


@example
def gold_order_lineage():
    silver = {
        CUSTOMERS: [(5,)],
        ORDERS: [(1, 5), (2, None), (3, 5)],
        PAYMENTS: [(7, 1)],
        ORDER_ITEMS: [(8, 3), (9, 1)],
    }
    bronze = {
        ORDERS: [event("d", 1, 0, before=order(3))],
        PAYMENTS: [event("u", 6, 4, {"payment_id": 7, "order_id": 2})],
    }
    unchanged = [
        (1, "orders", 1),
        (1, "customers", 5),
        (1, "order_items", 9),
        (2, "orders", 2),
    ]
    expected = [(*row, None, None, None, None) for row in unchanged]
    reassigned_payment = (2, "payments", 7, PAYMENTS.topic, 0, 4, 6)
    return {"silver": silver, "bronze": bronze}, [*expected, reassigned_payment]


@example
def gold_order_payment_balance():
    payments = [
        (1, 1, "card", "failed", encode_amount(10), 1),
        (2, 1, " Voucher", "paid", encode_amount(3), None),
        (3, 3, "card", "paid", encode_amount(11), 1),
        (4, 4, None, "paid", "", 1),
    ]
    orders = [(key, None, None, "x", encode_amount(10)) for key in (1, 2, 3, 4)]
    return {"silver": {ORDERS: orders, PAYMENTS: payments}}, [
        (1, "x", 10, 2, 10, 0, "settled", " Voucher"),
        (2, "x", 10, 0, 0, 10, "underpaid", None),
        (3, "x", 10, 1, 11, -1, "overpaid", "card"),
        (4, "x", 10, 1, 0, 10, "unknown", None),
    ]


@example
def gold_payment_methods():
    payments = [
        (1, 1, "Card ", "FAILED"),
        (2, 1, None, "paid", encode_amount(4)),
        (3, 1, "card", "failed"),
        (4, None, "card", "failed"),
        (5, None, "card", "paid"),
        (6, 9, "voucher", "pending", encode_amount(1)),
    ]
    return {"silver": {ORDERS: [(1, None, FEBRUARY_US)], PAYMENTS: payments}}, [
        (FEBRUARY, "card", 2, 0, 2, 1.0, 1, 0),
        (FEBRUARY, None, 1, 1, 0, 0.0, 0, 4),
        (None, "card", 2, 1, 1, 0.5, 0, 0),
        (None, "voucher", 1, 0, 0, None, 0, 0),
    ]


@example
def gold_product_sales():
    silver = {
        PRODUCTS: [(1, "a"), (2, "b"), (3, "c")],
        ORDERS: [(1, 5), (2, None), (3, 6, None, "cancelled")],
        ORDER_ITEMS: [
            make_order_item(1, 1, 3, 2, 4),
            make_order_item(2, 1, 3, None),
            make_order_item(3, 2, 3, 1, 1),
            make_order_item(4, 1, 2, 1, 5),
            make_order_item(5, 3, 1, 9, 9),
            make_order_item(6, 8, 1, 9, 9),
        ],
    }
    expected = [(2, "b", 1, 5, 1, 1, 1, 0.5), (3, "c", 3, 5, 2, 1, 2, 1.0)]
    return {"silver": silver}, [*expected, (1, "a", 0, 0, 0, 0, 3, 1.0)]


@example
def gold_sales_cube():
    silver = {
        PRODUCTS: [(1, "a", " Toys")],
        ORDERS: [(1, 9, FEBRUARY_US)],
        ORDER_ITEMS: [make_order_item(1, 1, 1, 2, 4), make_order_item(2, 1, 7, 3)],
    }
    outer_groupings = [(0, FEBRUARY), (2, FEBRUARY), (4, None), (6, None)]
    by_category = [(0, "toys", 2, 4), (0, None, 3, 0), (1, None, 5, 4)]
    return {"silver": silver}, [
        (grouping_id + category_bit, month, None, *values, 1)
        for grouping_id, month in outer_groupings
        for category_bit, *values in by_category
    ]


@example
def gold_top_products():
    silver = {
        PRODUCTS: [(key,) for key in range(1, 8)],
        ORDERS: [
            (1, None, FEBRUARY_US - 1),
            (2, None, FEBRUARY_US),
            (3, None, MARCH_US),
        ],
        ORDER_ITEMS: [
            *[make_order_item(key, 1, key, 1, 2) for key in range(1, 7)],
            make_order_item(7, 2, 6),
            make_order_item(8, 3, 1, 1, 3),
        ],
    }
    tied = [(JANUARY, None, rank, rank, 2, None) for rank in range(1, 6)]
    return {"silver": silver}, [
        *tied,
        (FEBRUARY, None, 1, 6, 0, 6),
        (MARCH, None, 1, 1, 3, None),
    ]


@example
def gold_stock_cover():
    cutoff_us = epoch_micros(START) - 28 * DAY_US
    silver = {
        ORDERS: [(1, None, cutoff_us), (2, None, cutoff_us + 1)],
        ORDER_ITEMS: [
            make_order_item(1, 1, 1, 50),
            make_order_item(2, 2, 1, 7),
            make_order_item(3, 2, 2, 2),
        ],
    }
    bronze = {
        ORDERS: [event("c", 1, 0, order(3))],
        INVENTORY: [
            event("c", 1, 0, make_inventory_row(1, 1, 1)),
            event("c", 1, 1, make_inventory_row(2, 2, -3)),
        ],
    }
    return {"silver": silver, "bronze": bronze}, [(1, 7, 1, 4.0, 3), (2, 2, -3, 0.0, 4)]


@example
def order_fulfilment_times():
    log = [
        event("c", 10, 0, order(1)),
        event("r", 11, 1, order(1, "paid")),
        event("u", 40, 2, order(1, "shipped")),
        event("u", 30, 3, order(1, " SHIPPED")),
        event("u", 25, 4, order(1, "delivered")),
        event("u", None, 5, order(1, "cancelled")),
        event("u", 10, 6, order(2, "paid")),
    ]
    return {"bronze": {ORDERS: log}}, [
        (1, at_ms(10), None, at_ms(30), at_ms(25), None, 20, -5)
    ]


@example
def order_status_transitions():
    steps = [
        (0, "new"),
        (4, "NEW "),
        (5, "paid"),
        (5, "new"),
        (6, None),
        (7, "paid"),
        (None, "x"),
    ]
    log = [
        event("u", ts, offset, order(1, status))
        for offset, (ts, status) in enumerate(steps)
    ]
    return {"bronze": {ORDERS: log}}, [
        ("new", "paid", 2, 1, 3.5, 5),
        ("paid", "new", 1, 1, 0.0, 0),
    ]


@example
def product_column_changes():
    original = {"product_id": 1, "product_name": "a", "price": "Mg==", "stock": 3}
    log = [
        event("c", 1, 0, original),
        event("u", 2, 1, original | {"price": "ADI=", "updated_at": 9}),
        event(
            "u", 3, 2, original | {"product_name": "A", "price": "0.50", "stock": -1}
        ),
        event("d", 4, 3, before=original),
        event("c", 5, 4, original),
    ]
    changes = [
        ("product_name", "a", "A"),
        ("price", "0.50", None),
        ("stock", "3", "-1"),
    ]
    expected = [(0, 2, column, 1, at_ms(3), old, new) for column, old, new in changes]
    return {"bronze": {PRODUCTS: log}}, expected


@example
def before_image_breaks():
    log = [
        event("c", 1, 0, order(1, "a")),
        event("u", 2, 1, order(1, "b"), order(1, "a")),
        event("u", 2, 2, order(1, "b"), order(1, "a")),
        event("u", 3, 3, order(1, "c"), order(1, "B", customer_id=4)),
        event("d", 4, 4, before=order(1)),
        event("u", 5, 5, order(1, "e"), order(1, "z")),
    ]
    return {"bronze": {ORDERS: log}}, [(0, 3, 1, 1, ["customer_id", "status"])]


@example
def dq_duplicate_emails():
    emails = [
        ("a@x.test", 5),
        (" A@x.test", 5),
        ("a@x.test", None),
        (" ", 1),
        ("", 1),
        ("b@x", 1),
    ]
    customers = [
        (key, "", "", email, "", "", 0, ts) for key, (email, ts) in enumerate(emails)
    ]
    expected = [(key, "a@x.test", 3, key != 1, 1) for key in range(3)]
    return {"silver": {CUSTOMERS: customers}}, expected


@example
def dq_foreign_keys():
    silver = {
        ORDERS: [(1, 9), (2, None)],
        ORDER_ITEMS: [(1, 8, 7), (2, 1, 7)],
        PAYMENTS: [(1, 8)],
    }
    return {"silver": silver}, [
        ("orders", 1, "customer_id", 9, 1),
        ("order_items", 1, "order_id", 8, 1),
        ("order_items", 1, "product_id", 7, 2),
        ("order_items", 2, "product_id", 7, 2),
        ("payments", 1, "order_id", 8, 1),
    ]


@example
def dq_operation_sequences():
    steps = [
        (4, "c", 1),
        (4, "c", 1),
        (4, "d", 2),
        (4, "u", 3),
        (3, "d", 1),
        (3, "c", None),
    ]
    log = [
        event(op, ts, offset, order(key)) for offset, (key, op, ts) in enumerate(steps)
    ]
    return {"bronze": {ORDERS: log + log[:1]}}, [
        ("orders", "none", "c", 2, 2, 3, False),
        ("orders", "c", "c", 1, 1, 4, True),
        ("orders", "c", "d", 2, 2, 3, False),
        ("orders", "d", "u", 1, 1, 4, True),
    ]


@example
def dq_order_totals():
    valid = (2, encode_amount(2), encode_amount(4))
    invalid = (3, encode_amount(2), encode_amount(4))
    lines = [
        (1, valid),
        (3, invalid),
        (3, (None, encode_amount(1), None)),
        (4, invalid),
        (5, valid),
        (5, valid),
    ]
    silver = {
        ORDERS: [(key, None, None, None, encode_amount(4)) for key in range(1, 6)],
        ORDER_ITEMS: [
            (item_id, key, 1, *amounts) for item_id, (key, amounts) in enumerate(lines)
        ],
    }
    return {"silver": silver}, [
        (2, "no_lines", 4, None, 0, 0),
        (3, "unknown_amount", 4, 4, 2, 1),
        (4, "line_mismatch", 4, 4, 1, 1),
        (5, "total_mismatch", 4, 8, 2, 0),
    ]


@example
def key_partition_moves():
    steps = [(1, 0, 1), (2, 0, 1), (2, 1, 5), (3, 0, 1), (3, 1, 5), (3, 0, 9)]
    log = [
        event("u", ts, n, order(key), partition=p)
        for n, (key, p, ts) in enumerate(steps)
    ]
    return {"bronze": {ORDERS: log}}, [
        ("orders", 0, 3, 2, 0, 2),
        ("orders", 1, 2, 2, 1, 2),
    ]


@example
def record_key_conflicts():
    cases = [
        ("u", 1, None, None, "no_image_id"),
        ("d", 1, 1, 2, "image_ids_differ"),
        (None, 1, 1, None, "wrong_side"),
        ("c", None, None, 1, "no_message_id"),
        ("d", 2, 1, None, "message_id_differs"),
        ("u", 1, 1, 1, None),
    ]
    log = [
        event(op, 1, n, order(after), order(before))
        | {"kafka_key": f'{{"order_id":{key or 1.0}}}'}
        for n, (op, key, before, after, _) in enumerate(cases)
    ]
    expected = [("orders", 0, offset, *case) for offset, case in enumerate(cases[:-1])]
    return {"bronze": {ORDERS: log * 2}}, expected


@example
def schema_drift_report():
    values = [
        b'{"after":{"order_id":"1","box":{"w":1,"w":2},"status":null}}',
        b'{"payload":{"after":{"order_id":"{", "a\\": \\"b" : [], "Status":true,"Status":false}}}',
        b'{"after":"{\\"order_id\\":1}"}',
        b'{"after":{"order_id":1}',
    ]
    first_ts = after_start()
    second_ts = after_start(seconds=1)
    return {
        "messages": [make_message(TOPIC, n, value, n) for n, value in enumerate(values)]
    }, [
        ("orders", "order_id", "string", "wrong_type", 2, first_ts, second_ts),
        ("orders", "box", "object", "new_field", 1, first_ts, first_ts),
        ("orders", "status", "null", "none", 1, first_ts, first_ts),
        ("orders", 'a": "b', "array", "new_field", 1, second_ts, second_ts),
        ("orders", "Status", "boolean", "new_field", 1, second_ts, second_ts),
    ]


@example
def snapshot_reconcile_customers():
    def customer(key, name):
        return {"customer_id": key, "first_name": name}

    steps = [
        ("u", 9, 1, "b"),
        ("u", 10, 2, "b"),
        *[("r", 10, key, "b") for key in (1, 2, 4)],
    ]
    steps.append(("r", 20, 1, "c"))
    log = [
        event(op, ts, n, customer(key, name))
        for n, (op, ts, key, name) in enumerate(steps)
    ]
    tables = {
        "silver": {CUSTOMERS: [(1, "a"), (2, "a"), (3, "a")]},
        "bronze": {CUSTOMERS: log},
    }
    differences = [(2, "differs", ["first_name"]), (3, "not_in_snapshot", [])]
    return tables, [*differences, (4, "not_in_state", [])]


@example
def stale_event_audit():
    steps = [("d", 5), ("u", 9), ("u", 9), ("u", 5), ("u", 4), ("u", None)]
    log = [event(op, ts, offset, order(1)) for offset, (op, ts) in enumerate(steps)]
    log.append(event("u", 1, 9, order(1), partition=1))
    expected = [
        ("orders", 0, 3, 1, "u", 5, 4, False),
        ("orders", 0, 4, 1, "u", 4, 5, True),
    ]
    return {"bronze": {ORDERS: log}}, expected


@example
def change_volume_anomalies():
    midnight_counts = {0: 5, 24: 9, 48: 10, 72: 0, 96: 5, 120: 5, 144: 5}
    log = [
        event("u", 1, 3600 * hour + n)
        for hour, count in midnight_counts.items()
        for n in range(count)
    ]
    anomaly_labels = {48: "high", 72: "low"}
    return {"bronze": {ORDERS: log * 2}}, [
        (
            "orders",
            after_start(hours=hour),
            midnight_counts.get(hour, 0),
            5.0 * (hour in midnight_counts),
            0.0,
            anomaly_labels.get(hour, "normal"),
        )
        for hour in range(145)
    ]


@example
def consumer_backlog():
    messages = [
        make_message(TOPIC, 5, b"old", 1),
        make_message(TOPIC, 6, "é".encode(), 3),
        make_message(TOPIC, 9, None, 2),
        make_message(TOPIC, 0, b"x", 4, partition=1),
        make_message(HEARTBEAT_TOPIC, 0),
    ]
    bronze = {ORDERS: [event("u", 1, 5), event("u", 1, 7, partition=2)]}
    return {"bronze": bronze, "messages": messages}, [
        (TOPIC, 0, 5, 9, 2, 2, after_start(seconds=2)),
        (TOPIC, 1, None, 0, 1, 1, after_start(seconds=4)),
        (TOPIC, 2, 7, None, 0, 0, None),
    ]


@example
def ingest_hourly_metrics():
    log = [
        *[event("c", START_MS + 7, 0)] * 2,
        event("C", None, 3599),
        event(None, None, 3600),
    ]
    return {"bronze": {ORDERS: log}}, [
        ("orders", after_start(), 3, 2, 2, 1, 0, 0, 0, 1, -7),
        ("orders", after_start(hours=1), 1, 1, 1, 0, 0, 0, 0, 1, None),
    ]


@example
def offset_gap_audit():
    log = [event("u", 1, offset) for offset in (61, 62, 65)] + [
        event("u", 1, 63, partition=1)
    ]
    messages = [make_message(TOPIC, 65, seconds=2), make_message(TOPIC, 200, seconds=3)]
    return {"bronze": {ORDERS: log}, "messages": messages}, [
        (TOPIC, 0, 63, 64, 2, after_start(seconds=62), after_start(seconds=2)),
        (TOPIC, 0, 66, 199, 134, after_start(seconds=2), after_start(seconds=3)),
    ]


@example
def source_transactions():
    change = {"op": "u", "source": {"txId": 7, "ts_ms": 5}}
    messages = [
        make_message(TOPIC, 0, change, 1),
        make_message(TOPIC, 1, change, 90),
        make_message(
            ORDER_ITEMS.topic, 0, {"payload": {"op": "d", "source": {"txId": 7}}}, 3
        ),
        make_message(TOPIC, 2, change | {"op": "r"}, 0),
        make_message(TOPIC, 3, {"op": "c", "source": {"txId": "8"}}, 0),
    ]
    arrival_times = after_start(seconds=1), after_start(seconds=3)
    return {"messages": messages}, [
        (7, 3, 2, ["order_items", "orders"], 5, *arrival_times)
    ]


@example
def topic_silences():
    changes = [
        make_message(TOPIC, n, None, ts, n % 2)
        for n, ts in enumerate([0, 1800, 3600.5])
    ]
    heartbeats = [
        make_message(HEARTBEAT_TOPIC, n, None, ts)
        for n, ts in enumerate([1800, 2000, 2000])
    ]
    expected_gap = (
        TOPIC,
        after_start(seconds=1800),
        after_start(seconds=3600.5),
        1800,
        2,
    )
    return {"messages": changes + heartbeats}, [expected_gap]


@example
def stream_category_demand():
    item = {
        "order_item_id": 1,
        "product_id": 1,
        "quantity": 2,
        "subtotal": encode_amount(3),
    }
    log = [event(op, START_MS, offset, item) for offset, op in enumerate("ccu")]
    log.append(event("c", START_MS - 1, 3, {"order_item_id": 2, "product_id": 9}))
    toys = [(after_start(hours=-lag), "toys", 1, 2, 3) for lag in (0, 6, 12, 18)]
    unknown = [(after_start(hours=-lag), "unknown", 1, 0, 0) for lag in (6, 12, 18, 24)]
    return {
        "silver": {PRODUCTS: [(1, "a", "Toys ")]},
        "bronze": {ORDER_ITEMS: log},
    }, toys + unknown


@example
def stream_change_counts():
    out_of_range_times = [-9223000000000000000, -(2**63), START_MS * 10**6]
    times = [START_MS, START_MS + HOUR_MS - 1, START_MS - 1, "5", *out_of_range_times]
    messages = [
        make_message(TOPIC, n, {"op": "u", "ts_ms": ts}, 600)
        for n, ts in enumerate(times)
    ]
    return {"messages": messages}, [
        ("orders", "u", after_start(), 2, 0),
        ("orders", "u", after_start(hours=-1), 1, 1),
        ("orders", "u", None, 3, 2),
    ]


@example
def stream_drop_redeliveries():
    records = [(None, b"{}"), (None, b"{ }"), (b"k", b"{}"), (b"k", None)]
    messages = [
        make_message(TOPIC, n, value, key=key)
        for n, (key, value) in enumerate(records * 2)
    ]
    messages.append(make_message(HEARTBEAT_TOPIC, 0, b"{}"))
    expected = [
        (TOPIC, key and "k", sha256(value).hexdigest()) for key, value in records[:3]
    ]
    return {"messages": messages}, expected


@example
def silver_version_changes():
    week_seconds = 7 * 24 * 3600
    steps = [
        ("u", 1, "b"),
        ("u", 2, "b"),
        ("u", 2, "a"),
        ("d", 3, None),
        ("c", 4, None),
    ]
    steps += [("c", 5, None), ("d", 5, None)]
    log = [
        event(op, 1, week_seconds + n, order(key, status))
        for n, (op, key, status) in enumerate(steps)
    ]
    log.append(event("c", 9, week_seconds - 1, order(6)))
    silver = {ORDERS: [(key, None, None, "a") for key in (1, 2, 3)]}
    format_row = '{{"order_id":{},"status":"{}"}}'.format
    return {"silver": silver, "bronze": {ORDERS: log}}, [
        ("orders", 1, "update", ["status"], format_row(1, "a"), format_row(1, "b")),
        ("orders", 3, "delete", [], format_row(3, "a"), None),
        ("orders", 4, "insert", [], None, '{"order_id":4}'),
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    data_dirs = {case: tmp_path_factory.mktemp(name_of(case)) for case in EXAMPLES}

    def run_case(case):
        tables, expected = case()
        result_df = JOBS[name_of(case)](spark, write_shop(data_dirs[case], **tables))
        expected_columns = dict(zip(result_df.columns, zip(*expected)))
        assert_same_rows(
            result_df.select(*expected_columns), pa.table(expected_columns)
        )

    return run_cases_concurrently(request, test_job_gives_the_worked_result, run_case)


@pytest.mark.parametrize("case", EXAMPLES, ids=name_of)
def test_job_gives_the_worked_result(request, outcomes, case):
    outcomes[request.node.name].result()
