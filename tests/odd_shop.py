"""Generate a small synthetic dataset of edge cases and malformed records.

Values are drawn from small pools, so ties, duplicates, orphans and hot keys are common. Only the
invariants of real input hold: silver IDs are unique, and rows at the same Kafka position are equal.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import START, encode_cents
from weirlake.functions.times import DAY_US, HOUR_MS, HOUR_US, MINUTE_US, epoch_micros
from weirlake.tables import ALL_TABLES, HEARTBEAT_TOPIC, INVENTORY, FieldKind

IDS = [-3, 0, *range(2, 26), 2**40, 2**62]
TEXTS = [
    "",
    " ",
    "Ann",
    " ann ",
    "ÉLAN",
    "élan",
    'say "hi"\\',
    "a\tb\nc",
    "é🙂",
    "x" * 300,
]
LABELS = {
    "status": [
        "pending",
        "paid",
        " PAID ",
        "shipped",
        "delivered",
        "Cancelled ",
        "cancelled",
        "",
    ],
    "payment_status": [
        "paid",
        "Paid ",
        "paid",
        "failed",
        " FAILED",
        "pending",
        "refunded",
    ],
    "email": ["", " ", "A@x.test", " a@x.test", *[f"{n}@x.test" for n in range(150)]],
}
AMOUNTS = [
    encode_cents(cents) for cents in (0, 1, -1, 50, 100, 200, -200, 1999, 10**15 - 1)
]
INVALID_AMOUNTS = [
    "",
    "19.99",
    "19999",
    encode_cents(10**15),
    encode_cents(2**70),
    "B88=\n",
]
TIMES = [
    epoch_micros("2024-07-31T23:30") + days * DAY_US + offset
    for days in (-7000, -20, 0, 1, 35, 50)
    for offset in (0, 1, 30 * MINUTE_US, HOUR_US, HOUR_US + 1, 2 * HOUR_US)
]
EVENT_TIMES = [
    epoch_micros("2024-11-01") // 1000 + hours * HOUR_MS + offset
    for hours in (-200, -72, -24, -6, 0, 1, 72)
    for offset in (-1, 0, 1)
]
MALFORMED_VALUES = [
    None,
    "",
    "[]",
    "7",
    '"text"',
    "null",
    "{}",
    '{"payload":null}',
    "not json",
]

MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "kafka_key": pa.binary(),
        "kafka_value": pa.binary(),
        "topic": pa.string(),
        "kafka_partition": pa.int32(),
        "kafka_offset": pa.int64(),
        "kafka_timestamp": pa.timestamp("us", "UTC"),
    }
)
REPAIR_ARROW_SCHEMA = pa.schema(
    {
        "repair_id": pa.int64(),
        "topic": pa.string(),
        "kafka_partition": pa.int32(),
        "kafka_offset": pa.int64(),
        "repaired_value": pa.binary(),
    }
)


def write_edge_case_shop(
    data_dir: Path, seed: int = 1, events_per_table: int = 150
) -> str:
    """Write all input tables. If ``events_per_table`` is 0, every table is empty."""
    generator = _EdgeCaseShopGenerator(random.Random(seed))
    messages = []
    for spec in ALL_TABLES:
        if spec is not INVENTORY:
            rows = generator.silver(spec) if events_per_table else []
            _write(
                data_dir / f"silver_{spec.name}.parquet",
                rows,
                to_arrow_schema(spec.row_schema),
            )
        change_log = generator.bronze(spec, events_per_table)
        _write(
            data_dir / f"bronze_{spec.name}.parquet",
            change_log,
            to_arrow_schema(spec.bronze_schema),
        )
        messages += generator.messages(spec, events_per_table // 3)
    messages += generator.positions(
        HEARTBEAT_TOPIC, events_per_table // 3, first_day=56
    )
    _write(data_dir / "cdc_messages.parquet", messages, MESSAGE_ARROW_SCHEMA)
    _write(
        data_dir / "dead_letter_repairs.parquet",
        generator.repairs(messages),
        REPAIR_ARROW_SCHEMA,
    )
    return str(data_dir)


def write_shop(
    data_dir: Path, silver=None, bronze=None, messages=(), repairs=()
) -> str:
    """Write a dataset from the given rows per table. Unspecified tables are empty."""
    for spec in ALL_TABLES:
        if spec is not INVENTORY:
            rows = [
                dict(zip(spec.columns, row)) for row in (silver or {}).get(spec, [])
            ]
            _write(
                data_dir / f"silver_{spec.name}.parquet",
                rows,
                to_arrow_schema(spec.row_schema),
            )
        change_log = [
            {"topic": spec.topic, **event} for event in (bronze or {}).get(spec, [])
        ]
        _write(
            data_dir / f"bronze_{spec.name}.parquet",
            change_log,
            to_arrow_schema(spec.bronze_schema),
        )
    _write(data_dir / "cdc_messages.parquet", list(messages), MESSAGE_ARROW_SCHEMA)
    _write(data_dir / "dead_letter_repairs.parquet", list(repairs), REPAIR_ARROW_SCHEMA)
    return str(data_dir)


def _write(path, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class _EdgeCaseShopGenerator:
    def __init__(self, rng):
        self.pick = rng.choice
        self.chance = rng.random
        self.sample = rng.sample

    def value(self, field):
        if self.chance() < 0.08:
            return None
        pools = {
            FieldKind.ID: [1] * 14 + IDS,
            FieldKind.INTEGER: [-2, 0, 0, 1, 2, 9, 10, 2**31 - 1],
            FieldKind.TEXT: LABELS.get(field.name, TEXTS),
            FieldKind.MONEY: AMOUNTS * 4 + INVALID_AMOUNTS,
            FieldKind.TIME: [*TIMES, -1],
        }
        return self.pick(pools[field.kind])

    def row(self, spec):
        return {field.name: self.value(field) for field in spec.fields}

    def silver(self, spec):
        is_child_table = spec.name in ("order_items", "payments")
        ids = [1, *self.sample(IDS, 22), *(range(100, 300) if is_child_table else ())]
        return [self.row(spec) | {spec.key: key} for key in ids]

    def changes(self, spec, count):
        latest_by_key, events = {}, []
        for _ in range(count):
            row = self.row(spec)
            key = row[spec.key]
            previous_row = latest_by_key.get(key, row)
            latest_by_key[key] = after = self.pick([row, row, previous_row])
            operation = self.pick([*"ccccuuuuurrddd", "U", "", None])
            change = {
                "kafka_key": self.pick(
                    [*[f'{{"{spec.key}":{key}}}'] * 9, *self.odd_keys(spec)]
                ),
                "before": self.pick(
                    [None, previous_row, previous_row, row, self.row(spec)]
                ),
                "after": (
                    None
                    if self.chance() < (0.8 if operation == "d" else 0.05)
                    else after
                ),
                "operation": operation,
                "event_timestamp": self.pick([*EVENT_TIMES, None, None]),
            }
            events.append(
                self.pick(events) if events and self.chance() < 0.15 else change
            )
        return events

    def odd_keys(self, spec):
        return [
            None,
            "{",
            *[f'{{"{spec.key}":{key}}}' for key in (" 1 ", '"1"', "1.5")],
        ]

    def positions(self, topic, count, first_day):
        positions = [
            (partition, offset)
            for partition in range(2)
            for offset in range(count * 3 // 4)
        ]
        return [
            {
                "topic": topic,
                "kafka_partition": partition,
                "kafka_offset": offset + 2**33 * (offset > 100),
                "kafka_timestamp": START
                + timedelta(first_day, minutes=15 * self.pick(range(400))),
            }
            for partition, offset in self.sample(positions, count)
        ]

    def bronze(self, spec, count):
        changes = self.changes(spec, count)
        positions = self.positions(spec.topic, count, first_day=25)
        delay = timedelta(microseconds=999)
        change_log = [
            change | position | {"processed_at": position["kafka_timestamp"] + delay}
            for change, position in zip(changes, positions)
        ]
        for event in change_log[::2]:
            event["kafka_timestamp"] -= timedelta(days=7)
        return self.sample(
            change_log + change_log[:10] + change_log[:1] * 50, count and count + 60
        )

    def messages(self, spec, count):
        positions = self.positions(spec.topic, count, first_day=56)
        records = [
            (change["kafka_key"], self.text(change))
            for change in self.changes(spec, count)
        ]
        records[:6] = records[-2:] * 3
        return [
            position
            | {"kafka_key": key and key.encode(), "kafka_value": text and text.encode()}
            for position, (key, text) in zip(positions, records)
        ]

    def repairs(self, messages):
        """Generate repair attempts that reuse the value of a random message on the same topic."""
        attempts = []
        for repair_id in range(2 * len(messages)):
            message = self.pick(messages)
            replacement = self.pick(
                [msg for msg in messages if msg["topic"] == message["topic"]]
            )
            value = replacement.get("kafka_value")
            attempts.append(message | {"repair_id": repair_id, "repaired_value": value})
        return attempts

    def text(self, change):
        after = change["after"] and dict(change["after"])
        if after and self.chance() < 0.4:
            numeric_field = self.pick(
                [key for key in after if key.endswith(("_id", "_at", "quantity"))]
            )
            after |= self.pick(
                [
                    {numeric_field: self.pick(["12", 1.5, True, [1], {"a": 1}, 2**70])},
                    {
                        "loyalty_tier": "gold",
                        "marketing_opt_in": self.pick([True, False, "yes"]),
                    },
                ]
            )
        event = {
            "before": change["before"],
            "after": after if self.chance() < 0.95 else self.pick([[], "", 3]),
            "source": {
                "txId": self.pick([1, 1, 2, 3, "4", None]),
                "ts_ms": self.pick([5, 6, None]),
            },
            "op": change["operation"],
            "ts_ms": change["event_timestamp"],
        }
        value = self.pick(
            [event, {"payload": event}, {"schema": {"op": "c"}, "payload": event}]
        )
        text = json.dumps(
            value, ensure_ascii=self.chance() < 0.5, indent=self.pick([None, 1])
        )
        corrupted = [
            text[:-1],
            text[: len(text) // 2],
            text + "x",
            text * 2,
            f"[{text}]",
        ]
        return text if self.chance() < 0.85 else self.pick(MALFORMED_VALUES + corrupted)
