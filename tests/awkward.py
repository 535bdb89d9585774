"""Small input tables of edge cases. All names, addresses and corrupt files are synthetic.

Timestamps and keys have low cardinality, so ties, duplicates and boundary values are common. The
data is skewed: one feed accounts for about a third of every table.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetdock.sources.inputs import SCHEMAS
from sheetdock.sources.layouts import CUSTOMER_PROFIT
from tests.books import (
    FormattedCell,
    RawXmlCell,
    build_workbook,
    zip_parts,
    build_workbook_parts,
)

ALL_SCHEMAS = SCHEMAS | {
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
}

TARGETS = {
    "customer_profit": list(CUSTOMER_PROFIT.columns),
    "overhead_cost": [
        ("document_no", "bigint", False),
        ("cost_centre", "string", False),
        ("posted_at", "timestamp", False),
        ("amount", "decimal(18,2)", False),
        ("approved", "boolean", False),
        ("country", "string", False),
    ],
    "volume_plan": [
        ("account_no", "string", False),
        ("plan_year", "int", False),
        *((f"m{month:02}", "double", False) for month in range(1, 13)),
    ],
}
HEADERS = {
    "customer_profit": "Cust. No.|Línea|Month|Inv.|Vol. (MT)|ΟΔΟΣ|Cost|Export?|İl".split(
        "|"
    ),
    "overhead_cost": "Doc. #|Centre|Posted|Amt.|OK?|País".split("|"),
    "volume_plan": ["顧客", "Year", *(f"M{month}" for month in range(1, 13))],
}
SAMPLE_TEXTS = {
    "string": ["007", "7", "A 1", " A 1", "Ü😀", "NULL", " "],
    "country": ["IN", "IN", "IN", "JP", "in", "IN ", "BR/CL", "n=a", "NA", " ", "ü%41"],
    "int": [
        "1",
        "-0",
        "+4",
        " 7 ",
        "007",
        "1.5",
        "2147483647",
        "2147483648",
        "１２",
        "1e3",
        "7\n",
    ],
    "double": [
        "1.5",
        ".5",
        "5.",
        "-0",
        "0",
        "1e3",
        "1E-400",
        "1e400",
        "NaN",
        "1d",
        "0x1",
        "12,5",
    ],
    "decimal(18,2)": [
        *(
            "10",
            "10.00",
            "2.345",
            "-2.345",
            "2.344999",
            "1.5E3",
            " 88.1 ",
            "1e-50",
            "-5",
            "0",
        ),
        *(
            "9999999999999999.99",
            "9999999999999999.995",
            "1e16",
            "1,234.50",
            "(1)",
            "\t1",
            ".",
        ),
    ],
    "date": [
        *(
            "2023-12-01",
            "2023-12-01",
            "2023-12-31 23:59:59",
            " 2024-01-01",
            "2024-01-15",
        ),
        *(
            "2024-02-29",
            "2023-02-29",
            "2024-1-1",
            "2024-01-01 24:00:00",
            "2024-01-01T00:00:00",
        ),
        *("45261", "2024", "0000-01-01", "1500-03-01"),
    ],
    "boolean": ["TRUE", "false", " y ", "N", "1", "0", "t", "2", "maybe", "yes\n"],
}
SAMPLE_TEXTS |= {
    "bigint": [*SAMPLE_TEXTS["int"], "9223372036854775808"],
    "timestamp": SAMPLE_TEXTS["date"],
}
STORED_CELLS = [
    FormattedCell(45261, 14),
    FormattedCell(45291.999999, "yyyy\\-mm\\-dd hh:mm"),
    FormattedCell(12.5, '0.0" days"'),
    0.1 + 0.2,
    1e-7,
    1e21,
    True,
    RawXmlCell('t="e"', "<f>1/0</f><v>#DIV/0!</v>"),
    RawXmlCell('t="e"', "<v>#N/A</v>"),
    RawXmlCell("", "<f>A1</f>"),
    RawXmlCell("", "<f>A1</f><v/>"),
    RawXmlCell('t="str"', '<f>""</f><v></v>'),
    RawXmlCell("", "<f>1+1</f><v>2</v>"),
    "#N/A",
]
TIMESTAMPS = [
    datetime(*components, tzinfo=UTC)
    for components in [
        (2023, 12, 31, 12),
        (2023, 12, 31, 23, 59, 59, 999000),
        (2024, 1, 1),
        (2024, 1, 1, 12),
        (2024, 1, 9, 23, 59, 59, 999000),
        (2024, 1, 10),
        (2024, 1, 20, 23, 59, 59, 999000),
        (2024, 1, 21),
        (2024, 1, 31, 12),
        (2024, 2, 1, 12),
    ]
]
# Sample file names for each pattern. Most match it, but some don't.
FILE_NAMES_BY_PATTERN = {
    "*.xlsx": [
        "a.xlsx",
        "B.xlsx",
        "é.xlsx",
        "😀.xlsx",
        "_a.xlsx",
        "~$a.xlsx",
        ".xlsx",
        "a.XLSX",
    ],
    "r?.v*.xls*": [
        "r1.v.xls",
        "r😀.v2.xlsm",
        "r😀.v2.xlsx",
        "r12.v1.xlsx",
        "r1.v1.xlsx._COPYING_",
    ],
    "[x] (a+1) %_#*": [
        "[x] (a+1) %_#",
        "[x] (a+1) %_#1:2",
        "x (a+1) %_#",
        "[x] (a+1) a_#",
    ],
    "ab*ba": ["aba", "abba", "ab\nba", "ab.c.ba"],
    "exact\\$.xlsx": ["exact\\$.xlsx", "exact$.xlsx"],
    "*n*": ["n", "plan.2024.xlsx", "other"],
}


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def feed_id(self) -> int:
        return 1 if self.chance(1 / 3) else self.random.randint(1, 45)

    def text(self, name: str, data_type: str, narrow: bool = False) -> str | None:
        samples = SAMPLE_TEXTS.get(name, SAMPLE_TEXTS[data_type])
        if self.chance(0.06):
            return self.pick([None, ""])
        return self.pick(samples[:2] if narrow and self.chance(0.8) else samples)

    def feed(self, feed_id: int) -> dict:
        target = self.pick(
            ["customer_profit"] * 3 + ["overhead_cost"] * 2 + ["volume_plan"]
        )
        col_list = ",".join(HEADERS[target]).replace(".", "")
        bad_lists = [
            "*",
            "*",
            f"*,{col_list}",
            f"{col_list},",
            col_list.replace(",", ", ", 1),
        ]
        bad_lists += [
            ",".join(HEADERS[target]),
            col_list.rpartition(",")[0],
            col_list.lower(),
            "",
        ]
        target_table = f"{target}_v2" if self.chance(0.05) else target
        recipients = "a@x.example, B@X.example,a@x.example"
        return {
            "feed_id": feed_id,
            "env": self.pick(["prd", "prd", "dev", "PRD", "te.st"]),
            "db_prefix": self.pick(["prd", "prd", "prd", "PRD", "o'dd"]),
            "base_path": f"/in/{self.pick(['a', '_b', 'c #1', 'é%20'])}/{target}{feed_id % 3}",
            "file_pattern": self.pick(list(FILE_NAMES_BY_PATTERN)),
            "sheet_name": "Q4 'final' & co",
            "column_list": self.pick(bad_lists) if self.chance(0.25) else col_list,
            "target_table": target_table,
            "load_script": "old.sql" if self.chance(0.12) else f"{target_table}.sql",
            "email_to": self.pick([None, " , ", "a@x.example", recipients]),
            "email_cc": self.pick([None, "", " A@x.example,c@x.example,"]),
        }

    def workbook(self, feed: dict) -> bytes:
        target = feed["target_table"].removesuffix("_v2")
        columns = list(zip(HEADERS[target], TARGETS[target]))
        if self.chance(0.2) and feed["column_list"] != "*":
            self.random.shuffle(columns)
        header = [name for name, _ in columns]
        if self.chance(0.3):
            header += self.pick(
                [["Remark"], [None, 2024], ["cust no", "doc #", "YEAR"]]
            )

        def generate_cell(name: str, data_type: str):
            if self.chance(0.1):
                return self.pick(STORED_CELLS)
            return self.text(name, data_type, narrow=True)

        rows = {1: dict(enumerate(header, 1))}
        row_nos = [2, 3, 4, 5, 7, 51, 52, 20_000, 20_001]
        for row_no in self.random.sample(row_nos, self.pick([0, 4, 8])):
            values = [
                generate_cell(name, data_type) for _, (name, data_type, _) in columns
            ]
            extra_col_no = self.pick([len(columns) + 1, 27, 286, 287, 703])
            extra_col_row = {extra_col_no: self.pick(STORED_CELLS)}
            rows[row_no] = (
                extra_col_row if self.chance(0.15) else dict(enumerate(values, 1))
            )
        if self.chance(0.06):
            rows[1] = self.pick(
                [{}, {287: "far"}, {1: "Title"}, rows[1] | {287: "far"}]
            )
        sheets = {"Empty": [], feed["sheet_name"] + " " * self.chance(0.05): rows}
        if self.chance(0.3):
            rate_row = ["XAA", STORED_CELLS[0], 1.25]
            sheets["Rates"] = {1: ["Curr."], 2: rate_row, 4: {4: "beside"}, 5: {3: " "}}
        states = {
            name: self.pick(["hidden", "veryHidden"])
            for name in sheets
            if self.chance(0.2)
        }
        parts = build_workbook_parts(
            sheets, shared=self.chance(0.5), date1904=self.chance(0.2), states=states
        )
        if not self.chance(0.1):
            return zip_parts(parts)
        truncated = parts | {
            "xl/worksheets/sheet1.xml": parts["xl/worksheets/sheet1.xml"][:-20]
        }
        return self.pick(
            [b"", b"<html>Sign in</html>", zip_parts(parts)[:-30], zip_parts(truncated)]
        )

    def files(self, feeds: list[dict]) -> tuple[list, list, list]:
        pending, archived, downloads = {}, {}, []
        for feed in [feeds[0]] * 6 + feeds:
            contents = [self.workbook(feed) for _ in range(3)]
            resaved = build_workbook(
                {feed["sheet_name"]: [["same"], [1]]}, note=str(self.random.random())
            )
            if self.chance(0.15):
                contents = [
                    resaved,
                    build_workbook(
                        {feed["sheet_name"]: [["same"], ["1"]]}, shared=True
                    ),
                ]
            names = FILE_NAMES_BY_PATTERN[feed["file_pattern"]]
            for name in self.random.sample(names, self.random.randint(0, len(names))):
                folder = feed["base_path"] + "/old" * self.chance(0.05)
                pending[folder, name] = (self.pick(TIMESTAMPS), self.pick(contents))
                if self.chance(0.6):
                    stem = name.rsplit(".", 1)[0]
                    location = (
                        f"{feed['base_path']}/archive",
                        f"{feed['env']}_{stem}.xlsx",
                    )
                    archived[location] = (self.pick(TIMESTAMPS), self.pick(contents))
                for _ in range(self.pick([0, 1, 4])):
                    status = self.pick([200] * 8 + [404, None])
                    feed_id = 99 if self.chance(0.05) else feed["feed_id"]
                    response = (status, status and self.pick(contents))
                    request = (
                        feed_id,
                        name,
                        "https://x.example",
                        self.pick(TIMESTAMPS),
                    )
                    downloads.append((*request, *response))

        def shuffle_and_add_ids(rows: list[tuple]) -> list[tuple]:
            self.random.shuffle(rows)
            return [(i, *row) for i, row in enumerate(rows, 1)]

        tables = (
            [(*location, *file) for location, file in t.items()]
            for t in (pending, archived)
        )
        return *map(shuffle_and_add_ids, tables), self.with_repeats(
            shuffle_and_add_ids(downloads)
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def run(self, run_id: int) -> tuple:
        offset_us = self.pick([0, 0, 0, 1, 1_500_000, 86_400_000_000, 86_400_000_001])
        start = self.pick(TIMESTAMPS) + timedelta(microseconds=offset_us)
        end = start + timedelta(
            milliseconds=self.pick([-5, 0, 1, 1.9, 1500, 43_200_000])
        )
        path = self.pick(["/in/a/x.xlsx"] * 8 + [None, "", "bare", "/in/"])
        step_statuses = [self.pick([0] * 6 + [1, None]) for _ in range(2)]
        row_count = self.pick([None, 0, 4, 5, 10, 10, 10, 11, 20, 21])
        is_unchanged = self.pick([None, False, False, False, True])
        feed_id = self.feed_id()
        end = None if self.chance(0.1) else end
        return (
            run_id,
            feed_id,
            start,
            end,
            "op",
            path,
            is_unchanged,
            row_count,
            *step_statuses,
        )

    def logged_rows(self, run_id: int) -> list[tuple]:
        feed_id = self.feed_id()
        read_at = self.pick(TIMESTAMPS)
        rows = []
        for row_no in range(2, self.pick([3, 7, 13, 14])):
            values = [
                self.text(c.name, c.data_type, narrow=True)
                for c in CUSTOMER_PROFIT.columns
            ]
            if self.chance(0.12):
                values = [self.pick([None, ""]) for _ in values]
            remark = self.pick([None, "", " ", "ok"])
            rows.append((run_id, row_no, feed_id, read_at, *values, remark))
        return rows

    def fact(self) -> tuple:
        month = self.pick(
            [None, date(2023, 11, 1), date(2023, 12, 1), date(2023, 12, 20)]
        )
        amount = self.pick([None, Decimal("10.00"), Decimal("-3.25")])
        key = [
            self.text(name, "string", narrow=True)
            for name in ("account_no", "product_line")
        ]
        country = self.text("country", "string")
        feed_id = self.feed_id()
        user = self.pick([None, "op"])
        return feed_id, *key, month, 1, 0.5, amount, amount, None, country, user

    def listing_line(self) -> str | None:
        fields = [
            ["-rw-r--r--"] * 4 + ["drwxr-x---+", "-", " -rw", "lrwx"],
            ["3", "-"],
            ["owner"],
            ["group"] * 9 + [""],
            ["0", "12", "5000000000", "007", "9223372036854775808", "-1", "１"],
            [
                "2024-01-09",
                "2024-01-10",
                "2024-01-10",
                "2024-02-30",
                "2024-1-10",
                "0000-01-01",
            ],
            ["00:00", "23:59", "23:59", "24:00", "9:05", "12:00:00"],
            ["/a", "/a", "/B", "/a b  c ", "/", "/x\ny", "a"],
        ]
        values = [
            options[0] if self.chance(0.5) else self.pick(options) for options in fields
        ]
        line = (" " * self.pick([1, 3])).join(values)
        return (
            self.pick([None, "", "Found 3 items", line[:30]])
            if self.chance(0.1)
            else line
        )


def build_stage_column_rows() -> list[tuple]:
    return [
        (target, ordinal, *column)
        for target, columns in TARGETS.items()
        for ordinal, column in enumerate(columns, 1)
    ]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet.

    Omitted tables are empty, except ``stage_columns``, which defaults to the standard columns.
    """
    tables.setdefault("stage_columns", build_stage_column_rows())
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in ALL_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    gen = _DataGenerator(seed)
    feeds = [gen.feed(feed_id) for feed_id in range(1, 41)]
    feeds.append(feeds[0] | {"feed_id": 41})
    drop_files, archive_files, downloads = gen.files(feeds)
    prices = [
        None,
        1.005,
        -2.675,
        0.125,
        1e16,
        1e300,
        1e-9,
        float("nan"),
        float("inf"),
        19.99,
    ]
    return write_tables(
        data_dir,
        feeds=[tuple(feed.values()) for feed in feeds],
        drop_files=drop_files,
        archive_files=archive_files,
        downloads=downloads,
        run_log=gen.with_repeats([gen.run(run_id) for run_id in range(1, 600)]),
        sheet_rows=gen.with_repeats(
            [r for run in range(450, 640) for r in gen.logged_rows(run)]
        ),
        profit_facts=gen.with_repeats([gen.fact() for _ in range(400)]),
        accounts=[
            ("007", "One", "Retail", "IN"),
            ("7", None, "", None),
            ("A 1", "Two", "retail", ""),
        ],
        listing_lines=[
            (i % 23 if i % 3 else 0, i, gen.listing_line()) for i in range(500)
        ],
        orders=[
            (key, gen.pick([None, 1, 1, 2, 3, 4, 9]), gen.pick(prices))
            for key in range(90)
        ]
        + [(90, 5, None)],
        customer=[(1, 1), (2, 2), (3, None), (4, 7), (5, 3)],
        nation=[(1, "NORTH"), (2, "NORTH"), (3, "SOUTH"), (4, "EAST")],
    )
