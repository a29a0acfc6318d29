"""Generate small source tables in which nearly every row is an edge case.

Values are sampled from small pools, so key collisions, timestamp ties and boundary values are
frequent. All data is synthetic, including the phone numbers and the deliberately malformed text.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from strongroom.sources.schemas import PAYMENT_SCHEMA, SOURCE_SCHEMAS
from tests.support import make_arrow_table, at, make_delivery

TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "customer": {"c_custkey": "bigint"},
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
        "o_orderpriority": "string",
    },
    "lineitem": {"l_orderkey": "bigint", "l_partkey": "bigint"},
}

USER_IDS = [-7, 0, *range(1, 18), 2**62]
MALFORMED_DATES = [
    "",
    "n/a",
    "2019-02-30",
    "2019-5-1",
    "31.12.2019",
    "2019-05-01 10:00",
    "2019-05-01\n",
]
EDGE_DATES = [
    " 2016-02-29 ",
    "2012-12-31",
    "2013-01-01",
    "2020-12-31",
    "2021-01-01",
    "2020-07-04",
]
MALFORMED_PERIODS = [
    "",
    " ",
    "advance",
    "2019-13",
    "2019-00",
    "05/2019",
    "2019-05-01",
    "2019-05\n",
]
EDGE_AMOUNTS = ["0", "-100", "0.01", "1001", "250000", "9999999999999999.99"]
REGISTRATION_TIMESTAMPS = [
    "2009-12-31 23:59:59.999999",
    "2010-01-01",
    "2016-01-01",
    "2020-12-31 23:59:59",
]


def write_edge_case_sources(output_dir, seed=0):
    rng = random.Random(seed)
    late_new_user_delivery = make_delivery(
        "2020-12-31", received_at="2021-01-01", user_id=18
    )
    feed = [*_generate_deliveries(rng, 700), late_new_user_delivery]
    return _write_tables(
        output_dir,
        {
            "stg_payment": feed,
            "stg_payment_legacy": [_generate_redelivery(rng, row) for row in feed[::4]]
            + _generate_deliveries(rng, 60),
            "payment_file_line": _generate_raw_lines(rng, feed[:150]),
            "mdm_user": [
                {"id": user_id, **_generate_user_attributes(rng)}
                for user_id in USER_IDS
                if user_id not in (3, 4)
            ],
            "mdm_user_change": _generate_user_changes(rng),
            "mdm_user_merge": _generate_user_merges(rng),
            "sat_user_stored": _generate_satellite_rows(rng),
            "report_dim_member": _build_dimension_members(),
            "customer": [(key,) for key in range(5)],
            "orders": [_order(rng, key) for key in range(20)],
            "lineitem": [
                (rng.randrange(30), _random_value(rng, range(6))) for _ in range(80)
            ],
            **_generate_legacy_vault(rng, feed[::2]),
        },
    )


def write_empty_sources(output_dir):
    return _write_tables(output_dir, dict.fromkeys(TABLE_SCHEMAS, []))


def _write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def _random_value(rng, common_values, edge_values=()):
    """Return a random common value or, with 8% probability, an edge-case value or null."""
    return (
        rng.choice([*edge_values, None])
        if rng.random() < 0.08
        else rng.choice(common_values)
    )


def _random_phone(rng):
    phones = ["+9990000001", "+9990000002", " +9990000002 ", "ext. 5", "EXT. 5"]
    return _random_value(rng, phones, ["", " "])


def _random_amount(rng):
    amount = _random_value(
        rng, ["100", "100", "100", "99.50", rng.choice(EDGE_AMOUNTS)]
    )
    return amount and Decimal(amount)


def _generate_deliveries(rng, count):
    rows = []
    while len(rows) < count:
        is_redelivery = rows and rng.random() < 0.5
        rows.append(
            _generate_redelivery(rng, rng.choice(rows))
            if is_redelivery
            else _generate_delivery(rng)
        )
    return rows


def _generate_delivery(rng):
    payer_id = rng.choice([1, rng.choice(USER_IDS), rng.choice(USER_IDS)])
    pay_date = date(rng.randint(2013, 2020), 1, 5) + timedelta(
        rng.choice([0, 3, 7, 180, 181, 358])
    )
    period = (
        f"{pay_date.year - rng.choice([0, 0, 1])}-{rng.choice(['01', '1', '03', '12'])}"
    )
    accounts = [f"A-{payer_id // 2}", f" a-{payer_id // 2}", f"лс-{payer_id}"]
    return {
        "user_id": _random_value(rng, [payer_id]),
        "pay_doc_type": _random_value(rng, ["CARD", "card ", "CASH"], [""]),
        "pay_doc_num": _random_value(rng, range(60), [-1]),
        "account": _random_value(rng, accounts, ["", "1:A"]),
        "phone": _random_phone(rng),
        "billing_period": _random_value(rng, [period, f" {period}"], MALFORMED_PERIODS),
        "pay_date": _random_value(
            rng, [str(pay_date)] * 9 + [rng.choice(EDGE_DATES)], MALFORMED_DATES
        ),
        "sum": _random_amount(rng),
        "received_at": at(str(pay_date))
        + timedelta(rng.choice([-2, 0, 0, 30, 31, 400])),
    }


def _generate_redelivery(rng, row):
    """Return a copy of the row, possibly with a shifted `received_at` and one corrected column."""
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    delay = rng.choice(
        [timedelta(0), timedelta(0), week, -week, week + microsecond, timedelta(700)]
    )
    column = rng.choice([None, None, "sum", "pay_date", *PAYMENT_SCHEMA])
    correction = {column: _generate_delivery(rng)[column]} if column else {}
    return {**row, **correction, "received_at": row["received_at"] + delay}


def _generate_raw_lines(rng, deliveries):
    edge_numbers = [
        "1,5",
        "1.",
        ".5",
        "1.234",
        "+1",
        "1e3",
        "٣",
        "9" * 19,
        "9" * 17,
        " 007 ",
    ]
    lines = []
    for i, row in enumerate(deliveries):
        fields = [
            "" if row[name] is None else str(row[name]) for name in PAYMENT_SCHEMA
        ]
        if rng.random() < 0.3:
            fields[rng.choice([0, 2, 7])] = rng.choice(edge_numbers)
        line = ";".join(fields)
        line = (
            _random_value(
                rng, [line], [line + ";", line[:9], ",".join(fields), ";" * 7]
            )
            or ""
        )
        lines.append((f"file-{i // 50}.csv", i % 50 + 1, line))
    return lines


def _generate_user_attributes(rng):
    registered_at = _random_value(
        rng, [*REGISTRATION_TIMESTAMPS, "2012-06-01", "2014-06-01"], ["2021-01-01"]
    )
    return {
        "legal_type": _random_value(
            rng, ["individual", "individual", "company"], ["COMPANY", ""]
        ),
        "district": _random_value(rng, ["North", "North", "Юг"], [" north", ""]),
        "billing_mode": _random_value(rng, ["prepaid"], ["hybrid"]),
        "is_vip": _random_value(rng, [False, False, True]),
        "registered_at": registered_at and at(registered_at),
    }


def _generate_user_changes(rng):
    rows = []
    for change_id in range(90):
        op = rng.choice(["I", "U", "U", "D", "D", "d"])
        day_start = datetime(rng.choice([2014, 2016, 2019]), 1, rng.choice([1, 5, 6]))
        row = {
            "change_id": change_id,
            "user_id": rng.choice([1, 99, *USER_IDS[3:]]),
            "op": op,
            "changed_at": day_start
            + rng.choice([timedelta(0), timedelta(1, microseconds=-1)]),
        }
        rows += [
            row if op == "D" else {**row, **_generate_user_attributes(rng)}
        ] * rng.choice([1, 1, 2])
    return rows


def _generate_user_merges(rng):
    timestamps = [at("2015-01-01"), at("2016-01-01")]
    random_merges = [
        (rng.randrange(8, 40), _random_value(rng, range(8, 45)), rng.choice(timestamps))
        for _ in range(45)
    ]
    chain_with_cycle = [
        (user_id, user_id - 1 if user_id > 100 else 105, timestamps[0])
        for user_id in range(100, 125)
    ]
    return random_merges + chain_with_cycle + random_merges[:5]


def _generate_satellite_rows(rng):
    load_times = [
        at(text)
        for text in ("2014-01-01", "2017-06-01 10:00", "2018-01-01", "2020-01-01")
    ]
    dates = [date(2013, 5, 1), date(2016, 5, 1)]
    user_ids = [rng.choice([1, rng.choice([77, *USER_IDS[2:]])]) for _ in range(140)]
    rows = [
        (
            user_id,
            _random_phone(rng),
            _random_value(rng, dates),
            _random_value(rng, load_times),
            _random_value(rng, ["CRM"]),
        )
        for user_id in user_ids
    ]
    return rows + rows[:15]


def _generate_legacy_vault(rng, deliveries):
    """Generate hubs, links and a payment satellite with missing, duplicate and mismatched keys."""
    load_times = [
        at(text)
        for text in ("2013-01-01", "2016-01-01", "2016-01-01", "2021-03-01 09:00")
    ]
    dates = [date(2015, 1, 5), None]

    def to_stored_rows(rows):
        copies = [row for row in rows for _ in range(rng.choice([0, 2, *[1] * 12]))]
        return [
            (*row, _random_value(rng, load_times), _random_value(rng, ["OLD"]))
            for row in copies
        ]

    hub_keys, tables = {}, {}
    for hub, column in {
        "user": "user_id",
        "account": "account",
        "billing_period": None,
    }.items():
        business_keys = list(dict.fromkeys(row[column or hub] for row in deliveries))
        hub_keys[hub] = [
            _random_value(rng, [business_keys.index(row[column or hub])], [999])
            for row in deliveries
        ]
        tables[f"hub_{hub}_stored"] = to_stored_rows(
            [*enumerate(business_keys), (5, business_keys[6]), (998, business_keys[0])]
        )

    user_account_pairs = dict.fromkeys(zip(hub_keys["user"], hub_keys["account"]))
    pay_links = list(
        zip(
            range(len(deliveries)),
            hub_keys["account"],
            hub_keys["user"],
            hub_keys["billing_period"],
        )
    )
    versions = []
    for key, row in enumerate(deliveries):
        has_valid_date = row["pay_date"] not in (None, *MALFORMED_DATES)
        pay_date = (
            date.fromisoformat(row["pay_date"].strip()) if has_valid_date else None
        )
        document = key, row["pay_doc_type"], row["pay_doc_num"]
        versions.append((*document, pay_date, row["sum"], pay_date))
        versions += [(*document, rng.choice(dates), _random_amount(rng), None)] * (
            key % 7 == 0
        )
    return {
        **tables,
        "link_user_account_stored": to_stored_rows(
            (key % 80, *pair) for key, pair in enumerate(user_account_pairs)
        ),
        "link_account_pay_stored": to_stored_rows(
            [
                *pay_links,
                *((key + 9, *parent_keys) for key, *parent_keys in pay_links[:9]),
            ]
        ),
        "sat_pay_stored": to_stored_rows(versions),
    }


def _build_dimension_members():
    return [
        *(("billing_year", year - 2000, str(year)) for year in range(2013, 2019)),
        ("billing_year", 3, "02019"),
        ("legal_type", 9, "individual"),
        ("legal_type", 4, "individual"),
        ("legal_type", 11, None),
        ("district", -5, "North"),
        ("billing_mode", 1, "prepaid"),
        ("billing_mode", 2, "company"),
        *(("registration_year", year - 2009, str(year)) for year in range(2010, 2017)),
    ]


def _order(rng, key):
    return (
        key,
        _random_value(rng, range(9)),
        _random_value(rng, "OF"),
        _random_value(rng, [1.5, 0.0]),
        _random_value(rng, "12"),
    )
