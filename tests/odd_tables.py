"""Small input tables with many ties, duplicates, missing values, zeros and malformed strings.

All data, including the malformed JSON, is synthetic. Values are sampled from small pools so that
keys collide often.
"""

import json
from pathlib import Path
from random import Random

from personmonth.plans import accounts, klems, use_table
from personmonth.settings import DEFAULTS
from tests import builders

YEARS = (2008, 2009, 2011, 2012, 2018, 2019)
CODES = (
    "15-1256",
    "15-1132",
    "15-1133",
    "11-1011",
    "11-2022",
    "29-1141",
    "29-1111",
    "43-9061",
)
SECTORS = ("54", "51", "62", "31-33", "48-49", "99")
INDUSTRIES = {
    "54": "Services",
    "51": "Information",
    "62": 'Health, care & "help"',
    "31MF": "Manufacturing",
    "48B": "Sightseeing",
    "48TX": "Transport",
    "5415": "Software",
    "541": "Façades",
}

_EDGE_CASE_CODES = (
    None,
    "",
    " 15-1256",
    "15-0000",
    "ß",
    "\U0001f600",
    chr(0xFFEE),
    "o'x\\${y}",
)
_EDGE_CASE_NUMBERS = (
    *(
        None,
        0,
        0,
        -10,
        12.5,
        1e19,
        float("nan"),
        float("inf"),
        {},
        {"number": 70.0, "text": "1.5"},
    ),
    *(
        "120",
        "007",
        "5",
        "*",
        "#",
        "",
        "-40",
        "1,200",
        " 340",
        "120\n",
        "480.0",
        "１２０",
        "9" * 20,
    ),
)
_EDGE_CASE_VALUES = (
    "0",
    "0",
    "-7",
    "-0.5",
    "12.5",
    "(NA)",
    "1,204",
    "",
    "1e3",
    "+4",
    "4\n",
    "9" * 20,
)
_EDGE_CASE_PATHS = (
    "oesm09in4/natsector_M2009_dl",
    "a/oesm08in4/deep/oesm09in4/natsector_M2008_dl.xls",
    "2001/oesm12in4/copy 1999 natsector_M2012_dl.xls",
    "a$b/oesm21in4//line\nbreak natsector_M2021_dl.xls",
    "a/oesm08in4/~$natsector_M2008_dl.xls",
    "a/oesm08in4/natsector_M2009_dl.xls",
    "a/oesm08in4/natsector_M2008_dl/notes.txt",
    "a/oesm08in4_old/natsector_M2008_dl.xls",
    "a/xoesm08in4/natsector_M2008_dl.xls",
    "oesm08in4",
    "",
)


class EdgeCaseTables:
    """Generate edge-case input tables from a random seed."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def write(self, output_dir: Path) -> str:
        for name, rows in self.tables().items():
            builders.append_input_file(output_dir, name, rows)
        return str(output_dir)

    def tables(self) -> dict[str, list]:
        return {
            "survey_rows": self.with_copies(
                [self.survey_row(row_id) for row_id in range(2500)]
            ),
            "crosswalk_new": self.crosswalk("oes19", "oes18", "soc10"),
            "crosswalk_old": self.crosswalk("soc10", "oes10", "soc00"),
            "industry_list": self.industry_list(),
            "account_cells": [
                cell for book_id in range(-1, 5) for cell in self.book(book_id)
            ],
            "klems_responses": self.responses(self.klems_body),
            "use_responses": self.responses(self.use_body),
            "series_responses": self.responses(self.series_body),
        }

    def pick(self, typical_values, edge_cases=(None,), rate: float = 0.06):
        return self.random.choice(
            list(edge_cases if self.random.random() < rate else typical_values)
        )

    def some(self, choices, fraction: float = 0.6) -> list:
        return [choice for choice in choices if self.random.random() < fraction]

    def with_copies(self, rows: list) -> list:
        rows = rows + self.some(rows, 0.1)
        return self.random.sample(rows, len(rows))

    def survey_row(self, row_id: int) -> dict:
        year = self.random.choice(YEARS)
        paths = [
            builders.make_survey_path(year, suffix) for suffix in (".xls", "_rev1.xlsx")
        ]
        return builders.survey_row(
            row_id - 100,
            path=self.pick(paths, _EDGE_CASE_PATHS),
            released_at=builders.make_timestamp(
                self.random.choice([0, 0.25, 0.5, 120, 400]),
                self.pick([year], [1969], 0.02),
            ),
            area_id=self.pick(range(3), range(-4, 9), 0.2),
            naics=self.pick(SECTORS, (None, "54 ", "", "31MF", "541")),
            own_code=self.pick("P", (None, "", "S"), 0.3),
            occ_code=self.pick(CODES, _EDGE_CASE_CODES),
            occ_title=self.pick(["Title"], (None, "title", "", 'a,"b"\r\n')),
            tot_emp=self.pick((10, 20, 30, 120, 990), _EDGE_CASE_NUMBERS, 0.15),
            a_mean=self.pick(
                (50_000, 50_000, 51_001, 53_000, 58_000, 5_200),
                _EDGE_CASE_NUMBERS,
                0.15,
            ),
            a_median=self.pick([48_000], _EDGE_CASE_NUMBERS, 0.5),
            mean_prse=self.pick(
                (0.5, 2.25), (None, 0.0, -1.0, float("nan"), float("inf")), 0.2
            ),
        )

    def crosswalk(self, key_col: str, *other_cols: str) -> list[dict]:
        key_codes = (*CODES[:6], *self.some(CODES + _EDGE_CASE_CODES, 0.4))
        return self.with_copies(
            [
                {key_col: code}
                | {
                    name: self.pick(CODES[:-1], _EDGE_CASE_CODES, 0.3)
                    for name in other_cols
                }
                for code in key_codes
            ]
        )

    def industry_list(self) -> list[tuple]:
        entries = [(key, f"{label} (A,Q)") for key, label in INDUSTRIES.items()]
        entries += [
            ("54", "Again"),
            ("5-1x", "Services"),
            ("54151", ""),
            ("541512", " Software"),
        ]
        entries += [
            ("8", "One digit"),
            ("4A0", "None"),
            (None, "No key"),
            ("007", "\\ (a,q)\n"),
        ]
        return [
            (index, *entry) for index, entry in enumerate([("51A", None), *entries])
        ]

    def book(self, book_id: int) -> list[tuple]:
        titles = list(accounts.MEASURE_TITLES.values())
        titles = self.random.sample(titles, 5) + [self.pick(["Other", 7], titles, 0.3)]
        labels = [
            *self.some(INDUSTRIES.values()),
            *self.some(INDUSTRIES.values(), 0.15),
        ]
        labels += self.some(["  ", "services", "Unknown", 12, None])
        cells = {
            (1, 5 + i, 3): self.pick([title], rate=0.02)
            for i, title in enumerate(titles)
        }
        cells |= {
            (1, 18, 3): "Value Added",
            (2, 10, 2): "Services",
            (3, 11, 2): "Software",
        }
        for row_no, label in zip((96, *range(11, 96)), labels):
            padding = self.pick(
                [""], (" ", "\t", "\N{NO-BREAK SPACE}\N{EM SPACE}"), 0.3
            )
            cells[2, row_no, 2] = (
                f"{padding}{label}{padding}" if isinstance(label, str) else label
            )
            for sheet_index in range(2, 8):
                for col_no in range(13, 27):
                    value = self.pick(
                        range(50, 150), (None, 0, 0, -5, "12", "(D)"), 0.03
                    )
                    cells[sheet_index, row_no, col_no] = value
        return [
            (
                book_id,
                "book",
                sheet_index,
                self.pick([f"T{sheet_index}"], "SU", 0.01),
                *position,
            )
            + ((value, None) if isinstance(value, str) else (None, value))
            for (sheet_index, *position), value in cells.items()
        ]

    def responses(self, make_body) -> list[tuple]:
        return self.with_copies(
            [
                (
                    response_id,
                    builders.make_timestamp(self.random.randrange(5)),
                    self.pick([200], (None, 500)),
                    self.damaged(make_body()),
                )
                for response_id in range(70)
            ]
        )

    def damaged(self, body: str) -> str | None:
        malformed = (
            None,
            "",
            body[:-1],
            body + "x",
            body + "}",
            f"{body},{body}",
            f"{body} {body}",
        )
        nonstandard = (
            body.replace('"', "'"),
            body[:-1] + ', "n": NaN}',
            body[:-1] + ', "n": 01}',
        )
        wrong_schema = (
            "null",
            "[]",
            "7",
            f"[{body}]",
            body.replace("Results", "results"),
        )
        invalid_results = (
            '{"BEAAPI": {"Results": []}}',
            '{"BEAAPI": {"Results": {"Data": "no"}}}',
        )
        valid = (
            f" {body}\n",
            '{"x": {"Results": [1]}, ' + body[1:],
            body.replace("5", "\\u0035"),
        )
        return self.pick(
            [body],
            (*malformed, *nonstandard, *wrong_schema, *invalid_results, *valid, *valid),
            0.5,
        )

    def industry_body(self, records: list[dict]) -> str:
        for record in self.some(records, 0.06):
            field = self.random.choice([*record, "DataValue", "DataValue"])
            record[field] = self.pick(
                _EDGE_CASE_VALUES if field == "DataValue" else ["2015p", ""]
            )
        for record in self.some(records, 0.01):
            record["year"] = record.pop("Year")
        records = (
            self.some(records, 0.96)
            + self.some(records, 0.01)
            + self.some([None, 7], 0.1)
        )
        results = {"Data": records}
        variants = (
            results,
            [results],
            [results, {"Data": records[:2]}],
            [results, "other"],
        )
        return json.dumps({"BEAAPI": {"Results": self.random.choice(variants)}})

    def klems_body(self) -> str:
        if self.random.random() < 0.15:
            entries = [
                {
                    "Key": self.pick(["54", "007", ""]),
                    "Desc": self.pick(["", ' "é",\n', None]),
                }
                for _ in range(self.random.randrange(5))
            ]
            return builders.industry_body(
                entries, self.random.random() < 0.5, "ParamValue"
            )
        records = []
        for industry in self.some([*INDUSTRIES, "48-49"], 0.3):
            for year in self.some(YEARS):
                names = self.pick([[*klems.LABELS, "Name"]], [["Name"]], 0.04)
                amounts = {name: self.random.randrange(-10, 200) / 2 for name in names}
                records += builders.make_klems_records(industry, year, **amounts)
        return self.industry_body(records)

    def use_body(self) -> str:
        records = []
        for buyer in self.some([*INDUSTRIES, "G"], 0.3):
            for year in self.some(YEARS):
                totals = {
                    name: self.random.randrange(-10, 200) for name in use_table.LABELS
                }
                purchases = [
                    (supplier, self.random.randrange(-3, 20))
                    for supplier in self.some(INDUSTRIES)
                ]
                records += builders.use_records(buyer, year, purchases, **totals)
        return self.industry_body(records)

    def series_body(self) -> str:
        series_ids = (
            DEFAULTS.wage_series,
            DEFAULTS.benefit_series,
            "CMU202",
            "CMU203",
            "CMU204",
            None,
        )
        periods = ("Q01", "Q02", "Q03", "Q04", "Q04", "Q05", None)
        return builders.series_body(
            {
                series_id: [
                    (
                        self.pick([year], ["'09"], 0.02),
                        period,
                        self.pick("345", _EDGE_CASE_VALUES, 0.03),
                    )
                    for year in self.some(YEARS)
                    for period in self.some(periods, 0.9)
                ]
                for series_id in self.some(series_ids, 0.4)
            }
        )
