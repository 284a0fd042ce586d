"""Generators for small source tables that consist mostly of edge cases.

All values are synthetic, including the contact details and malformed payloads. Columns have low
cardinality, so ties, nulls, hot keys and timestamps exactly on a cutoff are frequent.
"""

import json
import random
from datetime import date, datetime

TIMES = [
    datetime(2025, 2, 28),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 4, 1),
    datetime(2025, 7, 1),
    datetime(2025, 8, 31, 12),
    datetime(2025, 9, 1),
    datetime(2025, 12, 28, 23, 59, 59),
    datetime(2025, 12, 31, 23, 59, 59),
    datetime(2026, 1, 1),
    datetime(2026, 2, 7, 23),
    datetime(2026, 2, 8),
    datetime(2026, 3, 1),
    datetime(2026, 3, 3, 23, 59, 59),
    datetime(2026, 3, 4),
    datetime(2026, 3, 10),
    datetime(2026, 3, 10, 0, 0, 0, 1),
]
DATES = [
    None,
    date(2024, 3, 5),
    date(2025, 3, 5),
    date(2025, 3, 6),
    date(2026, 2, 7),
    date(2026, 2, 8),
]
AMOUNTS = [None, 0.0, -0.05, 0.01, 0.1, 0.2, 1.15, 19.99, 1005.01]
COUNTS = [None, -1, 0, 1, 1, 3, 8]
NAMES = [
    None,
    "",
    " Mira ",
    "MIRAN",
    "Unknown",
    "Orvane Teskily",
    'Jo "Bix", jr\\',
    "Zo\u00eb",
    "Zoe\u0308",
    "\uff5e",
    "\U0001f600",
    "long " * 9000,
]
CITIES = [None, "", "Velmora", "Velmora", "velmora", "Tarnwick", "Новарель"]
DEPARTMENTS = [
    None,
    "",
    "Fleet",
    "Fleet",
    "Fleet",
    "fleet",
    "Treasury",
    "Café",
    "Nowhere",
]
BAD_DATES = [
    None,
    "",
    "2025-02-30",
    "2025-4-7",
    " 2025-06-09",
    "2025-06-09\n",
    "0000-01-01",
]
DATE_STRINGS = BAD_DATES + ["2024-02-29", "2025-06-09", "2026-06-09"] * 5

STORE_HEADER = "order_id,customer,product,category,amount,quantity,order_date,status"
_HEADERS = [
    *[STORE_HEADER] * 3,
    "status,order_date,quantity,amount,category,product,customer,order_id",
    'coupon,is_deleted,"order_id",Customer,amount,order_date',
    "order_id",
]
_CSV_STRINGS = ["", '""', " Mira ", '"a,b"', '"24"""', '"""x"", y"', "é\\", "#1"]
_CSV_INTEGERS = ["", "-4", "1.0", " 5", "٣", "1234567890123456789", *["7", '"007"'] * 8]
_CSV_VALUES = {
    "order_id": _CSV_INTEGERS,
    "quantity": _CSV_INTEGERS,
    "amount": ["", "-1.5", "1.", ".5", "1e3", "NaN", *["12", "0.10"] * 8],
    "order_date": ["", "2025-02-30", "17/04/2025", *["2025-06-09"] * 9],
}


def generate_edge_case_tables(seed: int, size: int = 600) -> dict[str, list[tuple]]:
    """Generate rows for every source table, with values in schema column order."""
    generator = random.Random(seed)
    pick = generator.choice

    def random_id(max_id: int) -> int | None:
        return pick([None, 222, 222, *[generator.randint(1, max_id)] * 5])

    def random_change_timestamps() -> tuple[datetime | None, datetime]:
        updated_idx = generator.randrange(len(TIMES))
        fetched_idx = min(updated_idx + pick([0, 0, 0, 1, 5]), len(TIMES) - 1)
        return pick([None, *[TIMES[updated_idx]] * 9]), TIMES[fetched_idx]

    def make_order(change_id: int) -> tuple:
        updated_at, fetched_at = random_change_timestamps()
        status = pick(
            [None, "Completed", "Completed", "Completed", "completed", "Refund"]
        )
        fields = (
            random_id(size // 3),
            random_id(60),
            random_id(8),
            pick(COUNTS),
            pick(AMOUNTS),
            status,
        )
        is_deleted = pick([None, 0, 0, 0, 1])
        return (
            change_id,
            *fields,
            pick([None, *TIMES]),
            updated_at,
            is_deleted,
            fetched_at,
        )

    def make_customer(change_id: int) -> tuple:
        email_no = generator.randrange(150)
        phone_no = generator.randrange(150)
        email = pick(
            [
                None,
                " ",
                f"a{email_no}@x.test",
                f" A{email_no}@X.test",
                f"Ä{email_no}@x.test",
            ]
        )
        phone = pick([None, "none", f"+999 {phone_no}", f"999-{phone_no}"])
        fields = (
            random_id(120) or 1,
            pick(NAMES),
            pick(CITIES),
            email,
            phone,
            pick(DATES),
        )
        return (change_id, *fields, *random_change_timestamps())

    def make_payment(payment_id: int) -> tuple:
        currency = pick([None, "USD", " eur ", "GBP", "INR", "ınr", "XXX", "\tUSD", ""])
        status = pick([None, "captured", "captured", "Captured", "refunded"])
        return (
            payment_id,
            random_id(size // 3),
            pick(AMOUNTS),
            currency,
            status,
            pick([None, *TIMES]),
        )

    def make_shop_order(row_no: int) -> tuple:
        region = pick(
            [None, "Coastal", "Highland", "Plains", "coastal", "other_regions"]
        )
        status = pick([None, "pending", "Completed", *["completed"] * 5])
        fields = (
            pick(NAMES),
            pick(NAMES),
            pick(CITIES),
            region,
            pick(AMOUNTS),
            pick(COUNTS),
        )
        return (row_no, random_id(size), *fields, pick(DATE_STRINGS), status)

    def make_employee(emp_id: int) -> tuple:
        department = pick([*DEPARTMENTS, *[f"Project {generator.randrange(90)}"] * 3])
        salary = pick(
            [None, -7, 0, 45_000, 50_000, 50_000, 50_000, 60_000, 65_000, 70_001]
        )
        return (emp_id, pick(NAMES), department, pick(NAMES), salary, pick(DATES))

    def make_trip(trip_id: int) -> tuple:
        kind = pick(["delivery", "ride", "Ride"])
        return (
            trip_id,
            kind,
            pick(NAMES),
            pick(CITIES),
            pick(DATES),
            pick(COUNTS),
            pick(COUNTS),
        )

    def make_landed_file(file_id: int) -> tuple:
        source = pick(list(_PAYLOAD_GENERATORS))
        status_code = (
            pick([None, 503, *[200] * 6]) if source == "countries_api" else None
        )
        payload = pick([None, "", *[_PAYLOAD_GENERATORS[source](generator)] * 10])
        return (file_id, source, pick(TIMES[:3]), status_code, payload)

    def make_rows(row_factory, count: int = size) -> list[tuple]:
        return [
            row_factory(row_id)
            for row_id in generator.sample(range(-5, 2 * count), count)
        ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + generator.choices(rows, k=len(rows) // 5)

    return {
        "order_feed": add_duplicates(make_rows(make_order)),
        "customer_feed": add_duplicates(make_rows(make_customer)),
        "payments": add_duplicates(make_rows(make_payment)),
        "products": [
            (row_id, pick(NAMES[:4]), pick(CITIES)) for row_id in (1, 2, 3, 4, 5, 222)
        ],
        "shop_orders": make_rows(make_shop_order),
        "landed_files": make_rows(make_landed_file, size // 4),
        "country_gdp": [
            (f"Land {n}", pick(COUNTS), pick(AMOUNTS)) for n in range(10, 50)
        ],
        "departments": make_rows(
            lambda n: (n, pick([*DEPARTMENTS[:-1], "Void"]), pick(CITIES)), 12
        ),
        "employees": make_rows(make_employee),
        "staff_sales": make_rows(
            lambda n: (n, random_id(size // 4), pick([*COUNTS, 800]), pick(DATES))
        ),
        "driver_trips": make_rows(make_trip, size // 10),
        "watch_history": make_rows(
            lambda _: (random_id(90), pick(NAMES), pick([None, 0, 100]), pick(DATES))
        ),
        "events": make_rows(
            lambda n: (
                n % 97,
                pick([None, *TIMES[:3]]),
                random_id(3),
                pick(NAMES[:5]),
                pick(AMOUNTS),
            )
        ),
        "lineitem": make_rows(
            lambda n: (n % 50, pick([None, 1.0, 4.0]), pick([None, 0.5, 8.25]))
        ),
        "orders": make_rows(lambda n: (n, random_id(20)), 40),
        "customer": [
            (row_id, pick([None, 0, 1, 2, 3, 9])) for row_id in (*range(15), 222)
        ],
        "nation": [(0, "North", 0), (1, "South", 0), (2, "East", 1), (3, "West", 7)],
        "region": [(0, "Old World"), (1, "New World")],
    }


def _generate_json_payload(generator: random.Random) -> str:
    pick = generator.choice

    def make_country() -> dict:
        fields = {
            "name": pick(
                [None, {}, {"common": ""}, *[{"common": f"Land {pick(range(40))}"}] * 9]
            ),
            "capital": pick([None, [], [None, "Second"], [""], ['É"\\\n', "Other"]]),
            "population": pick([None, 0, 1, 1001, 10_000_000, 100_000_000]),
            "area": pick([None, 0, 1.6, 8, 200.0, 0.44]),
            "region": pick([None, "", "Far"]),
            "subregion": pick([None, "", "Inner", "inner"]),
            "currencies": pick(
                [None, {}, {"ZZZ": {"name": "z"}, "AAA": {}}, {"QQ": None}]
            ),
            "timezones": pick([None, [], ["UTC+01:00", "UTC"]]),
            "other": {"name": [1, {"area": "x"}]},
        }
        return {
            name: value for name, value in fields.items() if generator.random() < 0.9
        }

    countries = [make_country() for _ in range(generator.randrange(6))]
    text = json.dumps(
        countries, indent=pick([None, 2]), ensure_ascii=pick([True, False])
    )
    malformed = [
        text[:-1],
        text + " junk",
        text + text,
        text.replace('"', "'"),
        "null",
        "<html>",
    ]
    return pick(
        [*[text] * 12, f"\n {text}\r\n", json.dumps(make_country()), *malformed]
    )


def _generate_csv_payload(generator: random.Random) -> str:
    pick = generator.choice
    header = pick(_HEADERS)

    def make_line() -> str:
        fields = [
            pick(_CSV_VALUES.get(name.strip('"'), _CSV_STRINGS))
            for name in header.split(",")
        ]
        malformed_lines = [
            "",
            "  ",
            header,
            ",".join(fields[1:]),
            ",".join([*fields, ""]),
        ]
        return pick([*[",".join(fields)] * 15, *malformed_lines])

    lines = [make_line() for _ in range(generator.randrange(12))]
    line_end = pick(["\n", "\r\n"])
    return line_end.join([header, *lines, *lines[:1]]) + pick(["", line_end])


def _generate_xml_payload(generator: random.Random) -> str:
    pick = generator.choice
    texts = [
        "",
        " ",
        "\n Mira\t",
        "A &amp; B &#233;",
        "<![CDATA[x<y]]> z",
        "null",
        "Zoë",
    ]
    amounts = ["", "N/A", "1e3", "NaN", " 12.50 ", "-0.05", "7"]

    def make_order() -> str:
        values = {
            "customer": texts,
            "product": texts,
            "amount": amounts,
            "status": texts,
        }
        tags = generator.sample(list(values), generator.randrange(5))
        body = "".join(f"<{tag}>{pick(values[tag])}</{tag}>" for tag in tags)
        attribute = pick(
            ["", ' id=""', ' id="x1"', ' id="1.0"', ' id=" 42 "', " id='-3' note='n'"]
        )
        return f"<order{attribute}>{body}{pick(['', '<extra><b/></extra>'])}</order>"

    orders = pick(["", "\n", "<!-- c -->"]).join(
        make_order() for _ in range(generator.randrange(5))
    )
    text = f"<batch>{orders}</batch>"
    malformed = [
        text[:-1],
        text[:-8],
        text + "junk",
        text + text,
        text.replace("&amp;", "&"),
    ]
    return pick(
        [*[text] * 9, f'<?xml version="1.0"?>\n{text}\n', "<batch/>", *malformed]
    )


_PAYLOAD_GENERATORS = {
    "countries_api": _generate_json_payload,
    "store_csv": _generate_csv_payload,
    "reseller_xml": _generate_xml_payload,
}
