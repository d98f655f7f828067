"""A small carrier database covering the edge cases that its tables may contain.

All rows are synthetic test data, and much of the text is intentionally malformed.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LOWEST, HIGHEST = -(2**63), 2**63 - 1
LONG_CODE = "L" + "0123456789" * 12

FEEDS = ["core", "core", "partner", "partner", "Partner", "", None]
DEPOT_CODES = ["AB-01", "CD-02", "EF-03", "GH-04", "é-5"]
EDGE_CASE_CODES = [
    "ab-01",
    "AB 01",
    "AB-01 ",
    "cd\N{NO-BREAK SPACE}02",
    "É-5",
    "TW-1",
    "tw1",
]
EDGE_CASE_CODES += ["", "-", None]
SERVICES = ["ECO", "ECO", "ECO", "EXP", "eco", "", None]
WAYBILLS = [
    "AAB",
    "AB",
    "ABB",
    "ABC",
    "ABD",
    "a-bc",
    "A BC",
    "B",
    "",
    "-",
    "A😀C",
    LONG_CODE,
    None,
]
TYPOS = ["A", "AAAB", "AABB", "ACB", "ABE", "ＡBC", "A😁C", "AC", "ZZZZ"]
TYPOS += [LONG_CODE[1:], LONG_CODE + "9"]
SQL_TYPES = ["bigint", "INTEGER", "text", "char", None]
REMARKS = [None, None, "", " ", "NULL", 'a,"b"\r\nc\\', "😀\n"]

DECLARATION_LINES = [
    "",
    " \t\r",
    "t(pk)",
    "pk(pk(pk))",
    "plain (a, b)",
    "PLAIN (c)",
    "select ( from (pk) ( fk:x.y) )",
    "spaced ( id (pk) (pk) , up (fk: Spaced . ID ) )\r",
    "first(p(fk:spaced.id), q(pk)(fk:spaced.up),r(fk:nowhere.id),s(fk:plain.a))",
    "first (gone(pk), t(fk:first.gone))",
    "Zähler_2 (año(pk), ид(fk:ZÄHLER_2.AÑO))",
    "empty ()",
    "trailing (a,)",
    "upper (a(PK))",
    "two words (a(pk))",
    "open (a(pk)",
    "closed (a(pk)))",
    "broken (a(pk))\n",
    "nbsp\N{NO-BREAK SPACE}(a(pk))",
    "wide (" + ", ".join(f"c{n}(pk)" for n in range(1500)) + ")",
    "ring_a (id(pk), x(fk:ring_b.id), y(fk:link_3.id))",
    "ring_b (id(pk), x(fk:ring_c.id))",
    "ring_c (id(pk), x(fk:RING_A.id))",
    "below_ring (id(pk), x(fk:ring_c.id), y(fk:plain.a))",
    "link_0 (id(pk))",
    *(
        f"link_{n} (id(pk), x(fk:link_{n - 1}.id), y(fk:link_{n // 4}.id))"
        for n in range(1, 11)
    ),
]

SCRIPT_LINES = [
    "DROP TABLE trips;",
    "-- INSERT INTO trips VALUES (90,1,1);",
    "",
    "INSERT",
    "inserted by hand",
    " \tinsert\tInTo  TRIPS\rvalues( 1 , null ,\t-0 ) ; \r",
    "INSERT INTO trips VALUES (1,7,7);",
    "INSERT INTO trips VALUES (2,2147483647,-2147483648);",
    "INSERT INTO trips VALUES (3,2147483648,1);",
    "INSERT INTO trips VALUES (3,00000000000000000005,1);",
    "INSERT INTO trips VALUES (4,5,1);",
    "INSERT INTO trips VALUES (5,6,1);",
    "INSERT INTO trips VALUES (NULL,8,1);",
    "INSERT INTO trips VALUES (6,+1,1);",
    "INSERT INTO trips VALUES (6,1.0,1);",
    "INSERT INTO trips VALUES (6,- 1,1);",
    "INSERT INTO trips VALUES (6,１,1);",
    "INSERT INTO trips VALUES (6,1 1,1);",
    "INSERT INTO trips VALUES (6,,1);",
    "INSERT INTO trips VALUES (6,1);",
    "INSERT INTO trips VALUES (6,1,1,1);",
    "INSERT INTO trips VALUES (6,1,1)",
    "INSERT INTO trips VALUES (6,1,1);\n",
    "INSERT INTO tripsVALUES (6,1,1);",
    "INSERT INTO routes VALUES (6,1,1);",
    "INSERT INTO trip_stops VALUES (1,5,1,1);",
    "INSERT INTO trip_stops VALUES (2,6,NULL,1);",
    "INSERT INTO trip_stops VALUES (3,6,NULL,NULL);",
    "INSERT INTO trip_stops VALUES (4,8,1,1);",
    "INSERT INTO trip_stops VALUES (5,NULL,1,1);",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for each table, in the column order of the stored tables."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        # Cover the DST gap: New York skips from 02:00 to 03:00 on 9 March.
        day = choice(
            [datetime(2025, 1, 31), datetime(2025, 3, 8), datetime(2025, 3, 9)]
        )
        return day + timedelta(
            hours=choice([0, 2, 2, 23]), microseconds=choice([0, 0, 1, 1_500_000])
        )

    def random_account_id() -> int | None:
        return choice(
            [
                1,
                1,
                2,
                choice(range(1, 40)),
                choice(range(1, 40)),
                choice([None, -1, HIGHEST]),
            ]
        )

    def random_shipment_id() -> int | None:
        return choice(
            [
                choice(range(60)),
                choice(range(60)),
                choice([7, 7, None, LOWEST, HIGHEST]),
            ]
        )

    def random_depot_code() -> str | None:
        return choice(choice([DEPOT_CODES, DEPOT_CODES, DEPOT_CODES, EDGE_CASE_CODES]))

    def random_date() -> date | None:
        days = [date(2025, 1, 1), date(2025, 1, 31), date(2025, 3, 8), date(2025, 3, 9)]
        return choice([*days, date(2025, 3, 10), date(2999, 12, 31), None])

    def add_row_ids(rows: list[tuple]) -> list[tuple]:
        ids = rng.sample(range(-5, 3 * len(rows)), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    chain = [
        (1, None, "active"),
        (2, 1, "closed"),
        *((n, n - 1, "active") for n in range(3, 14)),
    ]
    cycles = [
        (20, 20, None),
        (21, 22, "closed"),
        (22, 23, "active"),
        (23, 21, "Closed"),
    ]
    cycles += [(24, 23, "active"), (25, 26, "active"), (26, 25, "active")]
    duplicates = [
        (30, 2, "active"),
        (30, 5, "active"),
        (31, 30, "active"),
        (32, 2, "closed"),
    ]
    duplicates += [
        (32, None, "active"),
        (33, 32, "active"),
        (34, 99, "active"),
        (35, 34, "active"),
    ]
    null_keys = [(None, 2, "active"), (None, None, "closed")]
    hierarchy = [*chain, *cycles, *duplicates, *null_keys]
    emails = [None, "", " ", "none@firm.INVALID ", "É@firm.example", "é@firm.example"]
    accounts = [
        (
            account_id,
            parent_id,
            (
                "TW-1"
                if account_id == 3
                else "ab-01" if account_id == 9 else choice(DEPOT_CODES)
            ),
            choice(["Acme Tools", " acme tools", "Birch Paper", "", None]),
            (
                f" Tax{index // 2}"
                if index < 14
                else choice([None, "", "  ", "zz", "ZZ ", "zz\t"])
            ),
            f"M{(index + 1) // 2}@firm.example" if index < 14 else choice(emails),
            status,
            choice(FEEDS),
            random_timestamp(),
        )
        for index, (account_id, parent_id, status) in enumerate(hierarchy)
    ]
    accounts = add_row_ids(accounts)
    changed_row_ids = [row[0] for row in accounts[::2]] + [900, 901]
    changes = [
        (
            n,
            choice("IUUDDd"),
            choice(changed_row_ids),
            random_account_id(),
            random_account_id(),
            random_depot_code(),
            None,
            random_timestamp(),
        )
        for n in range(40)
    ]
    charges = [None, Decimal("-0.01"), Decimal("12.34"), Decimal("9999999999.99")]
    catalog = [
        (choice([table, table.upper()]), name, ordinal, choice(SQL_TYPES))
        for table in [
            "plain",
            "spaced",
            "first",
            "zähler_2",
            "ring_a",
            "link_1",
            "link_2",
            "extra",
        ]
        for ordinal, name in enumerate(
            ["ID", "id", "up", "p", "q", "r", "s", "t", "x", "año"], 1
        )
    ]
    declarations = [
        (name, line) for name in ("north", "North") for line in DECLARATION_LINES
    ]
    scripts = [(name, line) for name in ("east", "East") for line in SCRIPT_LINES]
    scripts += [("no rows", "-- nothing"), ("only stops", SCRIPT_LINES[-3])]
    return {
        "depots": add_row_ids(
            [
                (code, "Yard", 1)
                for code in [*DEPOT_CODES, "TW-1", "TW-1", "", None, None]
            ]
        ),
        "tariffs": add_row_ids(
            [
                (*key, None)
                for key in [("ECO", 1), ("EXP", 1), ("EXP", 2), (None, 1), (None, 1)]
            ]
        ),
        "accounts": accounts,
        "agreements": [
            (random_account_id(), choice(SERVICES), random_date(), random_date())
            for _ in range(90)
        ],
        "shipments": add_row_ids(
            [
                (
                    random_shipment_id(),
                    random_account_id(),
                    random_depot_code(),
                    choice(SERVICES),
                    choice(WAYBILLS),
                )
                + (
                    choice([random_timestamp(), random_timestamp(), None]),
                    choice(charges),
                    choice(REMARKS),
                )
                + (choice(FEEDS), random_timestamp())
                for _ in range(90)
            ]
        ),
        "parcels": add_row_ids(
            [
                (
                    random_shipment_id(),
                    choice([1, 1, 2, None]),
                    choice(WAYBILLS + TYPOS),
                    n,
                )
                + (choice(FEEDS), random_timestamp())
                for n in range(120)
            ]
        ),
        "scans": add_row_ids(
            [
                (
                    choice([n, n, n, n // 9, 5, None]),
                    random_shipment_id(),
                    choice([1, 2, 3, None]),
                    random_account_id(),
                )
                + (
                    random_depot_code(),
                    choice(["sort", "", None]),
                    choice(["ring", "phone", None]),
                )
                + (
                    choice([random_timestamp(), random_timestamp(), None]),
                    choice(REMARKS),
                    choice(FEEDS),
                    random_timestamp(),
                )
                for n in range(250)
            ]
        ),
        "account_changes": changes + changes[::3],
        "estate_declarations": add_row_ids([*declarations, ("unreadable", "what?")]),
        "estate_columns": [
            (db, *row) for db in ("north", "north", "south") for row in catalog
        ],
        "dump_lines": add_row_ids(scripts),
    }


def write_database(
    output_dir: Path, tables: dict[str, list[tuple]], like: Path
) -> Path:
    """Write Parquet tables using the schemas in ``like``. Tables that aren't given are left empty.

    The key declarations are copied unchanged.
    """
    for template in like.glob("*.parquet"):
        schema = pq.read_schema(template)
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(template.stem, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        if template.stem == "key_declarations":
            table = pq.read_table(template)
        pq.write_table(table, output_dir / template.name)
    return output_dir
