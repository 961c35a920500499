"""Small test tables sampled from pools of edge-case values.

All data, including the addresses and the corrupted text, is synthetic. IDs, locations and
timestamps have low cardinality so that ties and exact boundary values occur frequently.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from haulsight.plans.feed.quality import FEED_COLUMNS
from haulsight.sources import tables
from tests.support import timestamp_at

IDS = (
    ["HOT"] * 10
    + [f"SH{number}" for number in range(20)]
    + ["sh1", "SH1 ", "", "😀😀😀"]
)
CITIES = (
    ["Avon"] * 6
    + ["Bree"] * 4
    + ["Çay, Upper", "avon", "Ψελ", "Dale ", "a -> b", "～", "😀"]
)
CARRIERS = (
    ["ACME"] * 5 + ["ZEPHRUN"] * 2 + ["BOLT", "acme", " Bolt\u2003", "NOBODY", ""]
)
STATUSES = ["delivered"] * 4 + [
    "in_transit",
    "delayed",
    "pending",
    "Delivered",
    "unknown",
    "lost",
    "",
]

EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "N/A",
    " nan\t",
    "NULL",
    "\x1c",
    'a "b",\r\nc\\',
    "Avn",
    "Bre e",
]
EDGE_CASE_VALUES = {
    "carrier_email": ["a@b.c", "a b@c.de", "a@b.de\nx", "é@b.de", "\xa0a@b.de\u3000"],
    "est_delivery": [
        "2025-3-31",
        "2025-04-01",
        "2025-02-29",
        "0000-1-1",
        "0001-1-1",
        "2025",
    ],
    "delay_days": [
        "-0.5",
        "-1",
        "3.0",
        "3.5",
        "+4",
        "1e1",
        "3d",
        "inf",
        "1e19",
        ".5",
        "٣",
        "0x1",
    ],
    "cost_usd": [
        "0",
        "-0.01",
        "10000",
        "10000.01",
        "1e3",
        "5.",
        "$5",
        "1,5",
        "1e999",
        "9000",
    ],
}
EDGE_CASE_JSON_VALUES = [
    None,
    "",
    "7",
    "70.0",
    " 7",
    7,
    3.0,
    70.5,
    -1,
    1e2,
    101,
    True,
    [],
    [1],
    {},
    {"a.b": 1},
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "7",
    '"x"',
    "<html>",
    '{"a":',
    '{"a":1} x',
    "404 Gone",
]
LOG_DELAYS = [timedelta(seconds=1)] * 6 + [
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
    timedelta(days=3),
    timedelta(days=-9),
]


class _RowGenerator(random.Random):
    def time(self) -> datetime:
        hours = self.choice([0, 0.5, 1, 2, 2.5, 3, 24, 26.5, 48, -300, 480, 552])
        return timestamp_at(hours, microseconds=self.choice([0, 0, 0, 1]))

    def sometimes(self, default, edge_cases: list, probability: float = 0.08):
        return self.choice(edge_cases) if self.random() < probability else default

    def spoil(self, value):
        if self.random() < 0.04:
            return self.choice(EDGE_CASE_JSON_VALUES)
        if isinstance(value, dict):
            return {
                name: self.spoil(item)
                for name, item in value.items()
                if self.random() > 0.04
            }
        return (
            [self.spoil(item) for item in value] if isinstance(value, list) else value
        )

    def payload(self, document: dict) -> str | None:
        return self.sometimes(
            json.dumps(self.spoil(document)), EDGE_CASE_PAYLOADS, 0.15
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 5) + rows[:1] * 20
        self.shuffle(rows)
        return rows

    def cells(self) -> dict:
        base_row = {
            "shipment_id": self.choice(
                [*IDS, *(f"FD{number}" for number in range(200))]
            ),
            "carrier": self.choice(CARRIERS),
            "status": self.choice(STATUSES),
            "carrier_email": "ops@acme.example",
            "origin": self.choice(CITIES),
            "destination": self.choice(CITIES),
            "est_delivery": "2025-01-05",
            "delay_days": self.choice(["0", "0", "1", "5"]),
            "cost_usd": self.choice(["10", "10.005", "40", "40.01", "99.99"]),
        }
        return {
            name: self.sometimes(
                self.sometimes(cell, EDGE_CASE_CELLS, 0.04),
                EDGE_CASE_VALUES.get(name, [cell]),
                0.2,
            )
            for name, cell in base_row.items()
        }

    def feed(self) -> list[dict]:
        feed_dates = [
            date(2025, 2, 20) + timedelta(days) for days in (0, 1, 6, 7, 8, 13, 14, 20)
        ]
        rows = self.with_copies(
            [self.cells() | {"feed_date": self.choice(feed_dates)} for _ in range(600)]
        )
        return [row | {"line_id": 2**60 + index} for index, row in enumerate(rows)]

    def upload(self) -> str | None:
        header = self.sample(FEED_COLUMNS, self.choice([9, 9, 8, 7])) + self.sometimes(
            [], [["carrier"]]
        )

        def to_csv_line(cells: dict) -> str:
            quoted = [
                '"' + (cells[name] or "").replace('"', '""') + '"' for name in header
            ]
            return ",".join(
                self.sometimes(quoted, [quoted[:3], [*quoted, ""], []], 0.1)
            )

        lines = [
            ",".join(header),
            *[to_csv_line(self.cells()) for _ in range(self.randrange(6))],
        ]
        text = self.choice(["\n", "\r\n"]).join(lines) + self.choice(
            ["", "\n", "\n", '\n"open']
        )
        return self.sometimes(
            self.choice(["", "\ufeff"]) + text, [None, "", "\n\n"], 0.1
        )

    def record(self) -> dict:
        def make_location() -> dict:
            return {"city": self.choice(CITIES), "state": "QA"}

        def make_event() -> dict:
            timestamp = self.time().isoformat(timespec="seconds") + self.choice(
                ["Z", "Z", "+05:30", "-00:30"]
            )
            edge_case_timestamps = [
                "2025-02-30T00:00:00Z",
                "2025-03-01",
                "2024-12-30T00:00:00Z",
                timestamp + "\n",
            ]
            return {
                "ts": self.sometimes(timestamp, edge_case_timestamps),
                "type": self.choice(
                    ["PICKUP", "ARRIVED", "IN_TRANSIT", "HELD"] * 2 + ["DELIVERED"]
                ),
                "location": self.choice(CITIES[:11]),
            }

        ids = [*IDS, *(f"PG{number}" for number in range(100))]
        return {
            "id": self.choice(ids),
            "reference": self.choice([*ids, *["ORDER"] * 30]),
            "status": {
                "code": self.choice(STATUSES).upper(),
                "updated_at": 'said "soon",\nor \\ not',
            },
            "carrier": {
                "name": "",
                "code": self.choice(CARRIERS),
                "service_type": "ROAD",
            },
            "route": {
                "origin": make_location(),
                "destination": make_location(),
                "distance_km": (distance := self.randrange(900)),
                "estimated_delivery": ("2025-03-07", "2025-03-31", "2025-3-7")[
                    distance % 3
                ],
            },
            "events": [make_event() for _ in range(self.randrange(5))],
            "charges": {
                "base": self.choice([0.1, 50]),
                "fuel_surcharge": 0.2,
                "gst": 1,
                "total": self.choice([1.3, 1.31, 1.32, 1.29, 1.28]),
            },
            "delay_days": self.choice([0, 0, 2]),
        }

    def page(self) -> str | None:
        meta = {
            "request_id": f"EX{self.randrange(25)}",
            "total_records": 3,
            "page": self.randrange(4),
        }
        return self.payload(
            {
                "meta": meta,
                "shipments": [self.record() for _ in range(self.randrange(7))],
            }
        )

    def weather(self) -> str | None:
        day = {"maxtemp_c": "3.5", "mintemp_c": -2, "condition": {"text": "Rain"}}
        current = {
            "temp_c": self.choice([-90, 60, 12.5, 12.5, 60.1]),
            "humidity": self.choice([0, 100, "70", 70.0]),
            "wind_kph": self.choice([0, 9.5]),
            "condition": {"text": self.choice(["Clear", "Fog"])},
            "air_quality": {"pm2_5": 20.5},
        }
        location = {"name": "Avon", "region": "North"}
        forecast = {"forecastday": [{"day": day}]}
        return self.payload(
            {"location": location, "current": current, "forecast": forecast}
        )

    def answers(self, poll_id: int) -> list[tuple]:
        requested_id = self.choice(IDS)
        polled_at = self.time()
        rows = []
        for vendor in self.sample(
            ["vendor_a", "vendor_b", "vendor_c", "vendor_x"], self.choice([1, 3, 4, 4])
        ):
            status = self.choice(STATUSES)
            reported_id = self.sometimes(requested_id, IDS)
            document = {
                "vendor_b": {
                    "shipmentRef": reported_id,
                    "trackingState": status.upper(),
                },
                "vendor_c": {
                    "shipment": {"identifier": reported_id, "state": {"code": status}}
                },
                "vendor_x": {"a": {"b": 2, "": {"c": {"d": None}}}, "a.b": 1},
            }.get(vendor, {"id": reported_id, "current_status": status})
            payload = self.sometimes(
                self.payload(document), [None], 0.7 if vendor == "vendor_b" else 0.2
            )
            event_time = self.sometimes(polled_at, [self.time()])
            logged_at = event_time + self.choice(LOG_DELAYS)
            latency = self.choice([None, 5, 80, 900])
            rows.append(
                (
                    poll_id,
                    vendor,
                    self.sometimes(requested_id, IDS),
                    event_time,
                    logged_at,
                    latency,
                    payload,
                )
            )
        return rows

    def attempts(self, request_id: int) -> list[tuple]:
        shipment_id = self.choice(IDS)
        sent_at = self.time()
        rows = []
        for attempt in range(1, self.randrange(2, 8)):
            status_code = self.choice(
                [200, 200, 429, 429, 500, 500, 503, 599, 600, 401, 403, 404, 201]
            )
            record = {
                "shipment_id": shipment_id,
                "carrier": "ACME",
                "status": "",
                "delay_days": 2,
            }
            body = self.payload(
                record if status_code == 200 else {"error": "Busy", "retry_after": 2}
            )
            logged_at = sent_at + self.choice(LOG_DELAYS)
            if self.random() > 0.1:
                rows.append(
                    (
                        request_id,
                        attempt,
                        self.choice("ab"),
                        shipment_id,
                        sent_at,
                        logged_at,
                        status_code,
                        body,
                    )
                )
            sent_at += timedelta(seconds=self.choice([1.999999, 2, 4, 60, -1]))
        return rows

    def booking(self) -> tuple:
        return (
            self.choice(CITIES),
            self.choice(CITIES),
            self.choice([10.0, 40.0, 99.99, 0.0, math.nan]),
        )

    def request(self, request_id: int) -> tuple:
        new_ids = [f"NEW{number}" for number in range(30)] + [
            "ab",
            "x" * 20,
            "x" * 21,
            None,
        ]
        fields = (self.choice(IDS + new_ids), self.choice(CARRIERS), *self.booking())
        return (
            request_id,
            self.time(),
            *[self.sometimes(field, [None], 0.03) for field in fields],
        )


def generate_edge_case_tables(seed: int) -> dict[tables.Table, list]:
    """Generate edge-case rows for every input table."""
    generator = _RowGenerator(seed)
    registered_ids = sorted({*IDS[:-8], *(f"FD{number}" for number in range(150))})
    calls = [
        (
            call_id,
            generator.time(),
            generator.choice(["get", "list", "GET"]),
            *[
                generator.choice([*pool, None, None])
                for pool in (IDS, STATUSES, CARRIERS)
            ],
        )
        for call_id in range(150)
    ]
    outage_rows = [
        (
            -n,
            "vendor_c",
            IDS[0],
            timestamp_at(999 + n / 3),
            timestamp_at(1002),
            None,
            None,
        )
        for n in range(1, 8)
    ]
    return {
        tables.RAW_SHIPMENTS: generator.feed(),
        tables.SHIPMENT_UPLOADS: [
            (n, generator.time(), "same.csv", generator.upload()) for n in range(80)
        ],
        tables.CARRIER_PAGES: generator.with_copies(
            [(n, generator.time(), generator.page()) for n in range(120)]
        ),
        tables.WEATHER_PAYLOADS: generator.with_copies(
            [
                (n, generator.choice(CITIES), generator.time(), generator.weather())
                for n in range(400)
            ]
        ),
        tables.HUB_CITIES: list(enumerate([*CITIES[4:], "Nowhere"])),
        tables.CARRIERS: [
            ("ACME", "Acme", 1),
            ("BOLT", "Bolt, Ltd.", 3),
            ("IDLE", "Idle", 2),
        ],
        tables.SHIPMENT_REGISTRY: [
            (
                shipment_id,
                generator.choice(CARRIERS),
                generator.choice(STATUSES),
                *generator.booking(),
                generator.time(),
            )
            for shipment_id in registered_ids
        ],
        tables.CREATE_REQUESTS: generator.with_copies(
            [generator.request(n) for n in range(200)]
        ),
        tables.REGISTRY_CALLS: calls,
        tables.VENDOR_ANSWERS: generator.with_copies(
            [row for n in range(250) for row in generator.answers(n)] + outage_rows
        ),
        tables.TRACKING_ATTEMPTS: generator.with_copies(
            [row for n in range(250) for row in generator.attempts(n)]
        ),
    }
