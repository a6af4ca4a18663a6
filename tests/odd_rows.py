"""Generate small input tables with many data quality issues. All data and defects are synthetic.

Values are sampled from small domains with a fixed seed, so duplicates, ties, nulls and boundary
dates occur together far more often than they do in real extracts.
"""

import random
from datetime import date, timedelta

from runrate.rules import STATUS_CODES
from runrate.sources.schemas import EXTRACT_SCHEMAS
from tests.support import (
    at,
    change,
    make_customer,
    order,
    product,
    quote,
    make_subscription,
)

MISSING_VALUES = [None, "", "NULL", " NULL ", "\t", "\N{EM SPACE}"]
BAD_DATES = [
    *("2021-02-30", "17/03/2022", "2024", "2024-1-5"),
    *("2024-01-05T10:00", "0000-01-01", "null"),
]
EXPIRY_DATES = [
    *("2025-03-15", "2026-05-31", "2026-06-01", "2026-06-30", "2026-07-01"),
    *("2026-08-31", "2026-09-01", "2026-09-30", "2026-10-01", "2030-02-28"),
]
STATUSES = [
    *STATUS_CODES,
    "UNPAID",
    "UNPAID",
    " CANCELLED ",
    "unpaid",
    "ACTIVE",
    "",
    " NULL",
]
CATEGORIES = [
    *("Names,", "Names,,,,", " Mail,", "Mail", "Hosting,,"),
    *("Réclame,", "Names,, ", ",", None),
]


class _EdgeCaseRandom(random.Random):
    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.1
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def spelled(self, day: object) -> str | None:
        edge_cases = [f" {day}\t", f"\xa0{day}", *MISSING_VALUES, *BAD_DATES]
        return self.mostly([str(day)], edge_cases)


def _random_order(rng: _EdgeCaseRandom) -> dict:
    order_date = date(2024, 10, 1) + timedelta(days=15 * rng.randrange(46))
    client_id = rng.choice([7, rng.randrange(-1, 30), rng.randrange(-1, 30)])
    subscription_id = str(100 + client_id + 30 * rng.randrange(2))
    edge_case_ids = [
        "0107",
        " 108 ",
        "999",
        "-5",
        "1.0",
        "١٢",
        "1" * 19,
        *MISSING_VALUES,
    ]
    return order(
        client_id=client_id,
        ordercode=rng.mostly([f"O{rng.randrange(250)}"], ["o1", "O1 ", ""]),
        renewcode=rng.choice([None, "R1", "", "NULL"]),
        orderdate=rng.spelled(order_date),
        expiredate=rng.spelled(
            order_date + timedelta(days=rng.choice([29, 30, 90, 365]))
        ),
        subscription_id=rng.mostly([subscription_id], edge_case_ids, 0.2),
        product_id=rng.mostly(list(range(12)), [None, 99, -1, 20, 21]),
        quantity=rng.mostly([1, 1, 2], [0, 0, -1, None, 40], 0.2),
        productprice=rng.mostly(
            ["120", "12", "0.03", "7.45"],
            ["0.01", "0.0101", "0", "-24", "-0.0001", None],
            0.3,
        ),
        currency=rng.mostly(["EUR"], ["eur", " EUR\xa0", "GBP", "", "NULL", None]),
        duration_months=rng.mostly(
            ["12", "12.0", "1", "3", "24"],
            [
                "0",
                "-1",
                "0.5",
                "11.97",
                "9999.99",
                " 6 ",
                "yearly",
                "1,5",
                "1.234",
                *MISSING_VALUES,
            ],
            0.25,
        ),
        flag_recurring=rng.mostly([1], [0, 2, None]),
        loaded_at=at(f"{order_date}T23:30")
        + timedelta(days=rng.mostly([0], [1, 20, 400], 0.3)),
    )


def _random_orders(rng: _EdgeCaseRandom) -> list[dict]:
    rows = [_random_order(rng) for _ in range(700)]
    overrides = [
        {},
        {"loaded_at": at("2026-05-01")},
        {"currency": "USD"},
        {"duration_months": "12.00"},
    ]
    duplicates = [{**rng.choice(rows), **rng.choice(overrides)} for _ in range(120)]
    repriced = [order(**{**rng.choice(rows), "productprice": "9"}) for _ in range(20)]
    boundary_rows = [
        order(
            orderdate="1969-12-31",
            expiredate="0001-01-01",
            productprice="123456789.1234",
        ),
        order(client_id=2, orderdate="9999-12-31", expiredate="9999-12-31"),
        order(client_id=3, orderdate="0001-01-01", expiredate="1582-10-10"),
        order(client_id=31, orderdate=None),
    ]
    return rows + duplicates + repriced + boundary_rows


def _random_customer(rng: _EdgeCaseRandom, client_id: int) -> dict:
    join_dates = [
        "2024-10-05",
        "2025-01-31",
        "2025-06-01",
        "2025-07-01",
        "2026-03-09",
        "2026-08-01",
    ]
    return make_customer(
        client_id,
        client_country=rng.choice(
            ["PT", "PT", "pt", " PT\t", "NA", "ES", *MISSING_VALUES]
        ),
        join_date=rng.mostly(
            join_dates, ["2016-10-26", " 2016-10-27", "NULL", None, "n/a"], 0.4
        ),
        segment=rng.choice(["Home", "home\t", "\xa0Coopérative", "Groß", "", None]),
    )


def _random_product(rng: _EdgeCaseRandom, product_id: int | str) -> dict:
    return product(
        product_id,
        rng.choice(CATEGORIES),
        product_code=rng.mostly([" P "], [None, ""], 0.2),
        product_desc=rng.choice(['A "plan"; large', " plain ", None]),
        product_subgroup_desc=rng.choice(["a", "b ", "B", None]),
        product_group_desc=rng.choice(["g", "h", None]),
        product_subcat_desc=rng.choice(["s", "\tt", None]),
    )


def _random_subscription(rng: _EdgeCaseRandom, subscription_id: int) -> dict:
    return make_subscription(
        subscription_id,
        start_date=rng.spelled(rng.choice(["2024-01-31", "2025-03-01", "2026-07-02"])),
        expire_date=rng.spelled(rng.choice(EXPIRY_DATES)),
        status=rng.mostly([None, "NULL"], STATUSES, 0.6),
        product_code=rng.choice(["P", " P\xa0", None]),
    )


def _random_feed(rng: _EdgeCaseRandom, ops: str, rows: list[dict]) -> list[dict]:
    feed = [
        change(n, rng.mostly(list(ops), ["X", "d", ""]), row)
        for n, row in enumerate(rows)
    ]
    for row in rng.sample(feed, len(feed) // 4):
        row["changed_at"] = at("2026-07-01")
    feed += rng.sample(feed, len(feed) // 5)
    rng.shuffle(feed)
    return feed


def _random_line(
    rng: _EdgeCaseRandom, row: dict, columns: list[str], header: str
) -> str:
    def format_field(value: object) -> str:
        text = rng.choice(["", "NULL"]) if value is None else str(value)
        text = rng.mostly([text], ["", "NULL", " ", "007", "#REF", "12,50"], 0.05)
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if '"' in text else rng.mostly([text], [quoted])

    line = ";".join(format_field(row.get(name, "x")) for name in columns)
    return rng.mostly(
        [line], ["", header, line[:9], f"{line};", f'{line}"', f'"a"{line}'], 0.2
    )


def _random_extract_lines(
    rng: _EdgeCaseRandom, tables: dict[str, list[dict]]
) -> list[dict]:
    files = {"notes.txt": ["a;;a,", "1;2;3", ""], "customers_9.csv": [""]}
    for extract_type, schema in EXTRACT_SCHEMAS.items():
        names = list(schema)
        layouts = [
            names,
            names[::-1],
            [*names, "remark"],
            names[1:],
            [*names, names[0]],
        ]
        for layout_index, columns in enumerate(layouts):
            header_template = rng.choice(["{}", "{},,,,", "\N{BYTE ORDER MARK}{},"])
            header = header_template.format(";".join(columns))
            rows = rng.choices(tables[f"raw_{extract_type}"], k=30)
            lines = [_random_line(rng, row, columns, header) for row in rows]
            files[f"{extract_type}_{layout_index}.csv"] = [header, *lines]
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _random_fx_quote(rng: _EdgeCaseRandom, rate_id: int) -> dict:
    rate_date = f"{rng.randrange(2023, 2027)}-{rng.randrange(1, 13):02}-15"
    return quote(
        rate_id,
        rng.choice([rate_date, rate_date, f" {rate_date} ", "2024-02-30", None]),
        rng.choice(["USD", " usd", "GBP", "EUR", "", None]),
        rng.choice(["0.912345", "1.155555", "1.5", "0", "-1", None]),
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = _EdgeCaseRandom(seed)
    product_ids = [*range(12), "020", " 21", "draft-7"]
    tables = {
        "raw_orders": _random_orders(rng),
        "raw_customers": [
            _random_customer(rng, client_id) for client_id in range(1, 40)
        ],
        "raw_products": [
            _random_product(rng, product_id) for product_id in product_ids
        ],
        "raw_subscriptions": [
            _random_subscription(rng, subscription_id)
            for subscription_id in range(100, 190)
        ],
    }
    changed_orders = [
        *rng.sample(tables["raw_orders"], 60),
        *(_random_order(rng) for _ in range(30)),
    ]
    updated_ids = [rng.choice([107, rng.randrange(140, 200)]) for _ in range(200)]
    updated_products = [
        _random_product(rng, rng.choice([*product_ids, 99])) for _ in range(15)
    ]
    return {
        **tables,
        "order_changes": _random_feed(rng, "ID", rng.choices(changed_orders, k=150)),
        "subscription_updates": _random_feed(
            rng, "UUUD", [_random_subscription(rng, n) for n in updated_ids]
        ),
        "product_updates": _random_feed(rng, "UUD", updated_products),
        "extract_lines": _random_extract_lines(rng, tables),
        "exchange_rates": [_random_fx_quote(rng, rate_id) for rate_id in range(150)],
    }
