"""Edge-case tests for the scalar and aggregate SQL expressions."""

import pytest
from pyspark.errors import SparkRuntimeException

from personmonth.functions import aggregates, numbers, paths, sql, text
from tests.builders import cell, make_df

CELL_TYPE = "struct<number: double, text: string>"


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression over inputs supplied as column ``x``."""

    def evaluate_expression(expression: str, inputs, data_type: str = "string") -> list:
        df = make_df(spark, [(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_parse_survey_number_accepts_numbers_and_multi_digit_strings(evaluate):
    cases = {
        5: 5,
        -40: -40,
        "120": 120,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        -(2**63): -(2**63),
    }
    cases |= dict.fromkeys(
        [None, "5", "*", "#", "", "-12", "1,200", " 12", "12\n", "１２０", "1."]
    )
    cells = [cell(value) for value in cases]
    assert evaluate(numbers.parse_survey_number("x"), cells, CELL_TYPE) == list(
        cases.values()
    )
    assert evaluate(numbers.is_invalid_survey_number("x"), cells, CELL_TYPE) == [
        False
    ] * len(cases)


def test_fractions_and_overflows_are_invalid_survey_numbers(evaluate):
    invalid_values = [
        12.5,
        2**63,
        float("nan"),
        float("-inf"),
        "12.5",
        "480.0",
        "1.0",
        str(2**63),
    ]
    assert all(
        evaluate(
            numbers.is_invalid_survey_number("x"), map(cell, invalid_values), CELL_TYPE
        )
    )


def test_number_takes_precedence_over_text_in_same_cell(evaluate):
    cells = [{"number": 7.0, "text": "12.5"}]
    assert evaluate(numbers.parse_survey_number("x"), cells, CELL_TYPE) == [7]
    assert evaluate(numbers.is_invalid_survey_number("x"), cells, CELL_TYPE) == [False]


def test_api_values_are_parsed_strictly(evaluate):
    inputs = [
        "2015",
        "-12.5",
        "2015p",
        "1,204",
        "+4",
        " 4",
        "4\n",
        "1e3",
        ".5",
        "",
        None,
    ]
    assert evaluate(numbers.parse_year("x"), inputs) == [2015] + [None] * 10
    assert (
        evaluate(numbers.parse_integer("x"), [*inputs, "9" * 19])
        == [2015] + [None] * 11
    )
    assert evaluate(numbers.parse_decimal("x"), inputs) == [2015.0, -12.5] + [None] * 9


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_raises_on_invalid_text_regardless_of_ansi_mode(
    evaluate, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    assert evaluate(numbers.strict_cast("x", "int"), ["12", None]) == [12, None]
    with pytest.raises(SparkRuntimeException, match="cannot read as int: twelve"):
        evaluate(numbers.strict_cast("x", "int"), ["twelve"])


def test_ties_are_rounded_to_even(evaluate):
    inputs = [2.5, 3.5, -2.5, 0.49999999999999994, None, float("nan")]
    assert evaluate(numbers.round_half_even("x"), inputs, "double") == [
        2,
        4,
        -2,
        0,
        None,
        None,
    ]


def test_floor_at_zero_preserves_null(evaluate):
    assert evaluate(numbers.floor_at_zero("x"), [-0.1, 0.3, None], "double") == [
        0,
        0.3,
        None,
    ]


def test_currency_format_round_trips_across_bigint_range(evaluate):
    amounts = [18_204, 950, 0, -1_000, None, 2**63 - 1, -(2**63)]
    formatted = evaluate(numbers.format_currency("x"), amounts, "bigint")
    assert formatted[:5] == ["$18,204", "$950", "$0", "-$1,000", None]
    assert (
        evaluate(numbers.parse_currency("x"), [s and f" {s} " for s in formatted])
        == amounts
    )


@pytest.mark.parametrize("amount", ["$1,23", "12", "$1.50", "$-4"])
def test_parse_currency_rejects_malformed_amounts(evaluate, amount):
    with pytest.raises(SparkRuntimeException, match="not an amount"):
        evaluate(numbers.parse_currency("x"), [amount])


def test_industry_codes_require_at_least_two_digits(evaluate):
    cases = {
        "111CA": "111",
        "31MF": "31",
        "31-33": "31-33",
        "31-": "31",
        "a1-2-3": "1-2",
    }
    cases |= dict.fromkeys(["4A0", "6", "GDP", "１２", None])
    assert evaluate(text.extract_industry_code("x"), cases) == list(cases.values())


def test_format_industry_label_removes_only_exact_frequency_marker(evaluate):
    inputs = ["Mining (A,Q)", "a (A,Q) b  (A,Q)", "Mining (A)", "(A,Q)"]
    assert evaluate(text.format_industry_label("x"), inputs) == [
        "Mining",
        "a b ",
        "Mining (A)",
        "(A,Q)",
    ]


def test_strip_removes_only_surrounding_unicode_whitespace(evaluate):
    inputs = [
        "\t\N{NO-BREAK SPACE} a  b\N{IDEOGRAPHIC SPACE}\r\n",
        "\N{ZERO WIDTH SPACE}à",
        " ",
    ]
    assert evaluate(text.strip("x"), inputs) == ["a  b", "\N{ZERO WIDTH SPACE}à", ""]


def test_recode_preserves_unmapped_codes(evaluate):
    inputs = ["31", "311", None]
    assert evaluate(text.recode("x", {"31": "31-33"}), inputs) == ["31-33", "311", None]
    assert evaluate(text.recode("x", {}), inputs) == inputs


def test_classifies_survey_files_by_directory_filename_and_lock_prefix(evaluate):
    cases = {
        "/run-123456/oesm08in4/deep/natsector_M2008_dl (1).xls": ("selected", 2008),
        "oesm08in4/~$natsector_M2008_dl.xlsx": ("lock_file", 2008),
        "oesm08in4/natsector_M2009_dl.xlsx": ("other_file", 2009),
        "oesm08in4/natsector_M2008_dl/notes": ("other_file", None),
        "oesm08in4_old/natsector_M2008_dl.xlsx": ("other_folder", 2008),
    }
    status_and_year_expr = (
        f"struct({paths.survey_file_status('x')}, {paths.extract_file_year('x')})"
    )
    assert evaluate(status_and_year_expr, cases) == list(cases.values())


def test_name_for_year_zero_pads_year(evaluate):
    name_expr = paths.name_for_year(paths.FOLDER_NAME, "x")
    assert evaluate(name_expr, [2008, 2019], "int") == ["oesm08in4", "oesm19in4"]


@pytest.mark.parametrize(
    "value",
    ["it's", "a\\", "\\n\n", "${spark.app.name}", "%_", 0.1, 1e-300, float("-inf"), -7],
)
def test_sql_literals_round_trip(evaluate, value):
    assert evaluate(sql.literal(value), [""]) == [value]


def test_negated_is_in_keeps_nulls(evaluate):
    inputs = ["99", "54", None]
    assert evaluate(f"NOT {sql.is_in('x', ['99'])}", inputs) == [False, True, True]
    assert evaluate(f"NOT {sql.is_in('x', [])}", inputs) == [True, True, True]


def test_strict_aggregates_propagate_nulls(evaluate):
    strict_exprs = [
        aggregates.strict_sum("x"),
        aggregates.strict_mean("x"),
        aggregates.weighted_mean("x", "x"),
    ]
    struct_expr = f"struct({', '.join(strict_exprs)}, {aggregates.sum_or_zero('x')})"
    assert evaluate(struct_expr, [1, 3], "bigint") == [(4, 2.0, 2.5, 4)]
    assert evaluate(struct_expr, [1, None], "bigint") == [(None, None, None, 1)]
    assert evaluate(struct_expr, [0], "bigint") == [(0, 0.0, None, 0)]
    assert evaluate(struct_expr, [], "bigint") == [(None, None, None, 0)]


def test_weighted_mean_avoids_bigint_overflow(evaluate):
    assert evaluate(
        aggregates.weighted_mean("x", "x"), [2**40, 2**40], "bigint"
    ) == [2.0**40]
