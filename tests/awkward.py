"""Generate small raw tables full of edge cases that still conform to the raw schemas.

All data, including the malformed text, is synthetic. It is skewed so that one council has a third of the
rows, and includes duplicate and tied ids as well as boundary values for numeric and date types.
"""

from __future__ import annotations

import csv
import datetime
import io
import random

from civiclean.sources.schemas import RAW_SCHEMAS

JUNK = [
    None,
    None,
    None,
    "",
    " ",
    "n/a",
    "NULL",
    "NaN",
    "\t",
    'say "no", twice',
    "a\\",
    "one\ntwo",
    "one\r\ntwo",
    "#",
]
INTEGERS = [
    *[
        "0",
        "-0",
        "+7",
        " 12 ",
        "\t12",
        "12\n",
        "12.0",
        "1,234",
        "1e3",
        "١٢",
        "100",
        "101",
        "-1",
        "7%",
    ],
    *[
        "2147483647",
        "-2147483648",
        "2147483648",
        "000000000000000000003",
        "95000",
        "-24000",
    ],
]
DECIMALS = [
    *INTEGERS,
    *[
        ".5",
        "5.",
        ".",
        "-.005",
        "1.005",
        "100.004",
        "100.005",
        "999.995",
        "99999999.995",
        "100.0",
        "0.1",
        "99.9",
    ],
    *[
        "9999999999999999.99",
        "-9999999999999999.99",
        "9999999999999999.995",
        "999999999.9",
        "£1,234.505",
        "-£5",
    ],
    "0." + "4" * 60,
]
DATES = [
    *[
        "2021-03-04",
        "2021-3-4",
        "03/04/2021",
        "3.4.2021",
        "04-13-2021",
        "13/04/2021",
        "05/05/2021",
        "4/3-2021",
    ],
    *[
        "Mar 4, 2021",
        "MARCH 31, 2021",
        "4 may 2021",
        "4 Sept 2021",
        "31 Feb 2021",
        "29/02/2020",
        "29/02/1900",
    ],
    *[
        "04/03/21",
        "01/01/0000",
        "01/01/0001",
        "31/12/9999",
        "10 Oct 1582",
        "2021-03-04 10:00",
        " 31/01/2021 ",
    ],
    *["\t2021-03-04", "2021-03-04\n", "Mar  4, 2021", "12/25/2023", "01/02/2024"],
]
REGIONS = [
    "London",
    " greater london ",
    "W MIDLANDS",
    "Yorkshire & Humber",
    "london\t",
    "North  East",
    "Atlantis",
]
LABELS = [
    "Drainage",
    "drainage",
    " Drainage ",
    "Bus and Rail",
    "bus  and rail",
    "Café",
    "CAFÉ",
]
STATUSES = [
    "Planning",
    " planning ",
    "COMPLETED",
    "Completed",
    "Completed",
    "Delayed",
    "ongoing",
    "On Hold",
]
COUNCIL_NAMES = [
    *[
        "Avon Council",
        " avon council",
        "Avon Councl ",
        "Avün Council",
        "Avom Council",
        "Av😀n Council",
        "Brill",
    ],
    *[
        "leicester city council  ",
        " LEICESTER CITY COUNCIL",
        "a",
        "ab",
        "Long Council " + "and more " * 300,
    ],
]
FIRMS = [
    "Ash & Elm Ltd",
    "ash and elm",
    "Ash&Elm PLC",
    "Ash & Elms",
    "Asher & Elms",
    "X Ltd Ltd",
    "Ltd",
    "É",
    "x",
]
PROJECT_NAMES = [
    "Mill Lane Bridge Repairs",
    "MILL  LANE BRIDGE REPAIR",
    "Mill Lane Cycle Way",
    "ab",
    "abc",
    "Pont 😀",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def identifier(self, prefix: str, max_id: int) -> str:
        number = 1 if self.random.random() < 1 / 3 else self.random.randint(2, max_id)
        return self.random.choice(["{}"] * 6 + [" {}", "{} ", "{}\t"]).format(
            f"{prefix}{number}"
        )

    def usual_or(self, typical_value: str, edge_cases: list[str]) -> str:
        return (
            typical_value
            if self.random.random() < 0.7
            else self.random.choice(edge_cases)
        )

    def value(self, column: str) -> str | None:
        choice = self.random.choice
        randint = self.random.randint
        if self.random.random() < 0.15:
            return choice(JUNK)
        if column in ("council_id", "region_id"):
            return self.identifier(choice(["LA"] * 9 + ["la"]), 25)
        if column in ("column1", "record_id", "project_id"):
            return self.identifier("ID", 300)
        if column.endswith("_date"):
            return self.usual_or(
                f"{randint(1, 14)}/{randint(1, 14)}/{randint(2020, 2024)}", DATES
            )
        if "year" in column:
            return self.usual_or(str(randint(2018, 2022)), INTEGERS)
        if column.endswith(
            ("_months", "_rank", "_complete", "_2021", "_authorities", "_band")
        ):
            return self.usual_or(str(randint(0, 12)), INTEGERS)
        if column.endswith(("_condition", "_satisfactory", "_poor")):
            return self.usual_or("25", ["25.004", " 25 "] * 20 + DECIMALS)
        if column.endswith(
            ("_type", "_category", "_source", "_classification", "_reason", "country")
        ):
            return choice(LABELS)
        samples = {
            "region_name": REGIONS,
            "council_name": COUNCIL_NAMES,
            "project_name": PROJECT_NAMES,
            "contractor": FIRMS,
            "consultant": FIRMS,
            "status": STATUSES,
        }
        return (
            choice(samples[column])
            if column in samples
            else self.usual_or(str(randint(0, 12000) / 100), DECIMALS)
        )

    def row(self, table: str) -> dict:
        return {column: self.value(column) for column in RAW_SCHEMAS[table].names}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return self.random.sample(rows, len(rows))

    def moment(self) -> datetime.datetime:
        return datetime.datetime(2025, 7, 1) + datetime.timedelta(
            days=self.random.randint(0, 70)
        )

    def line(self) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            self.row("infrastructure_spending").values()
        )
        line = buffer.getvalue().replace("\n", " ")
        return self.usual_or(
            line + "\r",
            [
                line,
                line + ",",
                line[:20],
                '"' + line,
                line + "\r\r",
                "",
                "\r",
                "," * 11,
            ],
        )


def tables(seed: int) -> dict[str, list[dict]]:
    gen = _EdgeCaseGenerator(seed)
    row_counts = dict(zip(RAW_SCHEMAS, [20, 60, 900, 500, 90, 500]))
    raw_tables = {
        table: gen.with_copies([gen.row(table) for _ in range(count)])
        for table, count in row_counts.items()
    }
    raw_tables["council_updates"] = gen.with_copies(
        [
            {
                "update_id": n,
                "received_at": gen.moment(),
                **gen.row("local_authorities"),
            }
            for n in range(60)
        ]
    )
    raw_tables["project_updates"] = gen.with_copies(
        [
            {
                "update_id": n,
                "changed_at": gen.moment(),
                "received_at": gen.moment(),
                "change_type": gen.usual_or("upsert", ["delete", "delete", "DELETE"]),
                **gen.row("projects_register"),
            }
            for n in range(400)
        ]
    )
    raw_tables["spending_csv_lines"] = [
        {
            "line_id": n,
            "file_name": f"return_{n // 50}.csv",
            "line_no": n % 50 + 1,
            "line_text": gen.line(),
        }
        for n in range(150)
    ]
    return raw_tables
