"""User-configurable settings for a costing run, and their defaults."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Literal, Self

SURVEY_YEARS = range(2008, 2020)

# Sectors that the survey reports as code ranges, keyed by accounts workbook code and by industry
# list key, respectively.
SECTOR_RANGES = {"31": "31-33", "44": "44-45", "48": "48-49"}
SECTOR_RANGE_KEYS = {"31MF": "31-33", "44RS": "44-45", "48TX": "48-49"}

# Keys for the same sectors in the published US industry accounts.
PUBLISHED_RANGE_KEYS = {"31G": "31-33", "44RT": "44-45", "48TW": "48-49"}


def column_number(letters: str) -> int:
    """Convert spreadsheet column letters to a 1-based index: ``A`` is 1 and ``AA`` is 27."""
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"not a spreadsheet column: {letters!r}")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


@dataclass(frozen=True)
class CellRange:
    """A rectangular cell range with 1-based, inclusive bounds."""

    first_row: int
    last_row: int
    first_col: int
    last_col: int

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a range in A1 notation, such as ``N11:Y96``."""
        match = re.fullmatch("([A-Z]+)([0-9]+):([A-Z]+)([0-9]+)", text)
        if not match:
            raise ValueError(f"not a cell range: {text!r}")
        left, top, right, bottom = match.groups()
        cell_range = cls(
            int(top), int(bottom), column_number(left), column_number(right)
        )
        if (
            cell_range.first_row > cell_range.last_row
            or cell_range.first_col > cell_range.last_col
        ):
            raise ValueError(f"cell range ends before it starts: {text!r}")
        return cell_range

    @property
    def height(self) -> int:
        return self.last_row - self.first_row + 1

    @property
    def width(self) -> int:
        return self.last_col - self.first_col + 1

    def holds(self, row: int, col: int) -> bool:
        return (
            self.first_row <= row <= self.last_row
            and self.first_col <= col <= self.last_col
        )


@dataclass(frozen=True)
class SheetRange:
    """The location and layout of a table within a worksheet.

    Attributes:
        sheet: The worksheet name or 1-based index.
        cells: The cell range containing the table.
        columns: The columns to select, each by its position within ``cells`` or by its header.
        header: The header location, if any: either the first row of ``cells``, which is then
            excluded from the data, or a separate range.
        strip_headers: Whether to strip leading and trailing whitespace from the headers.
    """

    sheet: str | int
    cells: CellRange
    columns: Mapping[str, int | str] = field(default_factory=dict)
    header: CellRange | Literal["first_row"] | None = None
    strip_headers: bool = False

    def __post_init__(self) -> None:
        for col in self.columns.values():
            if not (
                self.header if isinstance(col, str) else 1 <= col <= self.cells.width
            ):
                raise ValueError(
                    f"{col!r} is no header, nor a position up to {self.cells.width}"
                )
        if isinstance(self.header, CellRange):
            if (self.header.height, self.header.width) != (1, self.cells.width):
                raise ValueError("the headers must be one row as wide as the table")
        elif self.header not in ("first_row", None):
            raise ValueError(f"not a source of headers: {self.header!r}")

    @property
    def data(self) -> CellRange:
        """The cell range excluding the header row."""
        return replace(
            self.cells, first_row=self.cells.first_row + (self.header == "first_row")
        )

    def header_cell(self, col_no: int) -> tuple[int, int] | None:
        """Return the row and column of the header cell for a worksheet column, if any."""
        header = self.cells if self.header == "first_row" else self.header
        return header and (
            header.first_row,
            header.first_col + col_no - self.cells.first_col,
        )


CROSSWALK_RANGES = {
    "new": SheetRange(
        "OES2019 Hybrid",
        CellRange.parse("A7:I874"),
        {"oes19": 1, "title": 2, "oes18": 5, "soc10": 7},
    ),
    "old": SheetRange(
        "OES use of combined SOC data.",
        CellRange.parse("A12:F838"),
        {"oes10": 1, "soc10": 3, "soc00": 5},
    ),
}

# The same two tables, with column names taken from the workbook headers.
HEADED_CROSSWALK_RANGES = {
    "new": replace(
        CROSSWALK_RANGES["new"], header=CellRange.parse("A6:I6"), strip_headers=True
    ),
    "old": replace(
        CROSSWALK_RANGES["old"], cells=CellRange.parse("A11:F838"), header="first_row"
    ),
}


@dataclass(frozen=True)
class AccountsLayout:
    """The cell layout of an accounts workbook.

    The first sheet lists the ``titles`` of the sheets after it, the second has the industry
    ``labels``, and each titled sheet has ``values`` with a row per label and a column per year.
    """

    titles: CellRange = CellRange.parse("C5:C17")
    labels: CellRange = CellRange.parse("B11:B96")
    values: CellRange = CellRange.parse("N11:Y96")
    first_year: int = 2008

    def __post_init__(self) -> None:
        if self.titles.width != 1 or self.labels.width != 1:
            raise ValueError("titles and labels must each lie in one column")
        labels, values = self.labels, self.values
        if (labels.first_row, labels.last_row) != (values.first_row, values.last_row):
            raise ValueError("labels and values must cover the same rows")

    @property
    def years(self) -> range:
        return range(self.first_year, self.first_year + self.values.width)


@dataclass(frozen=True)
class CostSettings:
    """Parameters for both costing methods.

    Attributes:
        target: The occupation code for single-occupation jobs, in the latest vintage.
        excluded_sectors: Survey sectors to exclude; ``99`` is government.
        benchmark: The industry whose overhead the aggregate method applies to all workers.
        wage_series: The time series ID for hourly wages.
        benefit_series: The time series ID for hourly benefits of the same workers.
        periods_per_year: The number of costing periods per year; 12 gives a person-month.
        crosswalks: The worksheet ranges of the ``new`` and ``old`` crosswalks.
        layout: The cell layout of the accounts workbooks.
        sector_recodes: A mapping from accounts codes to survey codes.
        preferred_keys: Industry keys that take precedence over other keys with the same digits.
        klems_recodes: A mapping from KLEMS industry codes to survey codes.
        denominator: Whether the by-industry method averages over ``all`` workers whose sector has
            a compensation factor, or only over those with a computed cost (``costed``).
    """

    target: str = "15-1256"
    excluded_sectors: tuple[str, ...] = ("99",)
    benchmark: str = "5415"
    wage_series: str = "CMU2020000120000D"
    benefit_series: str = "CMU2030000120000D"
    periods_per_year: int = 12
    crosswalks: Mapping[str, SheetRange] = field(default_factory=CROSSWALK_RANGES.copy)
    layout: AccountsLayout = AccountsLayout()
    sector_recodes: Mapping[str, str] = field(default_factory=SECTOR_RANGES.copy)
    preferred_keys: tuple[str, ...] = ()
    klems_recodes: Mapping[str, str] = field(default_factory=dict)
    denominator: Literal["all", "costed"] = "all"

    def __post_init__(self) -> None:
        if self.denominator not in ("all", "costed"):
            raise ValueError(
                f"denominator must be 'all' or 'costed', not {self.denominator!r}"
            )
        if self.periods_per_year <= 0:
            raise ValueError("periods_per_year must be positive")

    def covering(self, range_keys: Mapping[str, str]) -> Self:
        """Return a copy of these settings that maps industry keys to the survey's sector ranges.

        Otherwise the by-industry method drops those sectors or counts their workers at zero cost.
        """
        return replace(
            self,
            preferred_keys=(*self.preferred_keys, *range_keys),
            klems_recodes={**range_keys, **self.klems_recodes},
            denominator="costed",
        )


DEFAULTS = CostSettings()
FULL_COVERAGE = DEFAULTS.covering(SECTOR_RANGE_KEYS)
