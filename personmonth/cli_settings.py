"""Command-line options that map to :class:`CostSettings`."""

from argparse import ArgumentParser, Namespace
from dataclasses import replace

from personmonth.settings import (
    DEFAULTS,
    PUBLISHED_RANGE_KEYS,
    SECTOR_RANGE_KEYS,
    AccountsLayout,
    CellRange,
    CostSettings,
)


def add_settings_arguments(parser: ArgumentParser) -> None:
    """Add an option to the parser for each setting."""
    add_argument = parser.add_argument_group("what to cost").add_argument
    add_argument(
        "--target", default=DEFAULTS.target, help="occupation code (%(default)s)"
    )
    add_argument(
        "--exclude-sectors",
        nargs="*",
        default=DEFAULTS.excluded_sectors,
        metavar="NAICS",
    )
    add_argument(
        "--benchmark", default=DEFAULTS.benchmark, help="industry key (%(default)s)"
    )
    add_argument("--wage-series", default=DEFAULTS.wage_series, metavar="ID")
    add_argument("--benefit-series", default=DEFAULTS.benefit_series, metavar="ID")
    add_argument(
        "--periods-per-year", type=int, default=DEFAULTS.periods_per_year, metavar="N"
    )

    add_argument = parser.add_argument_group("how sectors are matched").add_argument
    recode_kwargs = {"nargs": "*", "type": _parse_recode, "metavar": "KEY=NAICS"}
    add_argument(
        "--full-coverage",
        action="store_true",
        help="close the by-industry method's gaps",
    )
    add_argument(
        "--preferred-keys",
        nargs="*",
        default=(),
        metavar="KEY",
        help="win over equal digits",
    )
    add_argument(
        "--sector-recodes",
        default=DEFAULTS.sector_recodes,
        help="in the accounts",
        **recode_kwargs,
    )
    add_argument(
        "--klems-recodes",
        default=DEFAULTS.klems_recodes,
        help="in the KLEMS",
        **recode_kwargs,
    )
    add_argument(
        "--denominator", choices=["all", "costed"], default=DEFAULTS.denominator
    )

    add_argument = parser.add_argument_group(
        "where workbooks keep their tables"
    ).add_argument
    for name in DEFAULTS.crosswalks:
        add_argument(
            f"--{name}-crosswalk",
            type=_parse_sheet_range,
            default={},
            metavar="SHEET!RANGE",
        )
    for range_name in ("titles", "labels", "values"):
        default_range = getattr(DEFAULTS.layout, range_name)
        add_argument(
            f"--account-{range_name}",
            type=CellRange.parse,
            default=default_range,
            metavar="RANGE",
        )
    add_argument(
        "--first-year",
        type=int,
        default=DEFAULTS.layout.first_year,
        help="of the accounts",
    )


def read_settings(args: Namespace) -> CostSettings:
    """Build :class:`CostSettings` from the parsed arguments."""
    settings = CostSettings(
        target=args.target,
        excluded_sectors=tuple(args.exclude_sectors),
        benchmark=args.benchmark,
        wage_series=args.wage_series,
        benefit_series=args.benefit_series,
        periods_per_year=args.periods_per_year,
        crosswalks={
            name: replace(crosswalk, **getattr(args, f"{name}_crosswalk"))
            for name, crosswalk in DEFAULTS.crosswalks.items()
        },
        layout=AccountsLayout(
            args.account_titles,
            args.account_labels,
            args.account_values,
            args.first_year,
        ),
        sector_recodes=dict(args.sector_recodes),
        preferred_keys=tuple(args.preferred_keys),
        klems_recodes=dict(args.klems_recodes),
        denominator=args.denominator,
    )
    range_keys = SECTOR_RANGE_KEYS | PUBLISHED_RANGE_KEYS
    return settings.covering(range_keys) if args.full_coverage else settings


def _parse_recode(text: str) -> tuple[str, str]:
    key, naics = text.split("=")
    return key, naics


def _parse_sheet_range(text: str) -> dict:
    sheet, cell_range = text.rsplit("!", 1)
    return {"sheet": sheet, "cells": CellRange.parse(cell_range)}
