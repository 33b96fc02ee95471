"""Test column expressions against hand-computed values. The malformed inputs are synthetic."""

import random
import re
from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import partial
from itertools import product

import pytest
from pyspark.sql import Column

from tillmark.functions import bands, parsing, text
from tillmark.functions.arithmetic import growth_pct, margin_pct
from tillmark.operators.frames import create_local_dataframe


def assert_function_results(
    spark,
    function: Callable[[str], Column],
    expected: Mapping,
    input_type: str = "string",
) -> None:
    input_df = create_local_dataframe(
        spark, [(value,) for value in expected], f"value {input_type}"
    )
    assert dict(input_df.select("value", function("value")).collect()) == expected


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parses_only_valid_dates_in_supported_formats(spark, either_ansi_mode):
    valid = dict.fromkeys(
        ["3/7/2019", " 03/07/2019  ", "2019-03-07", " 07-03-2019 "], date(2019, 3, 7)
    )
    invalid = [
        "2/29/2019",
        "14/3/2019",
        "3/7/19",
        "2019-3-7",
        "2019-03-07T00",
        "3/7/2019\n",
        "1/1/0000",
        "",
        None,
    ]
    assert_function_results(
        spark,
        parsing.read_date,
        valid | {"2/29/2020": date(2020, 2, 29)} | dict.fromkeys(invalid),
    )


def test_money_parsing_strips_commas_and_rounds_half_away_from_zero(
    spark, either_ansi_mode
):
    valid = {
        " 1,234.56 ": "1234.56",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.00004" + "9" * 60: "0",
    }
    invalid = [
        "9999999999.99995",
        "1e3",
        "+5",
        "5.",
        ".5",
        "$18",
        "(12)",
        ", 5",
        ",",
        "5\n",
        "\t5",
        "５",
        " ",
        None,
    ]
    amounts = {raw: Decimal(value) for raw, value in valid.items()}
    assert_function_results(spark, parsing.read_money, amounts | dict.fromkeys(invalid))


def test_quantity_and_rate_parsing_rejects_commas(spark, either_ansi_mode):
    integers = {" 007 ": 7, "-2": -2, "2147483647": 2147483647}
    assert_function_results(
        spark,
        parsing.read_integer,
        integers | dict.fromkeys(["2147483648", "1.0", "1,000"]),
    )
    rates = {"0.12345": Decimal("0.1235"), "0,2": None, "100": None}
    assert_function_results(
        spark, partial(parsing.read_decimal, data_type=parsing.RATE_TYPE), rates
    )


def test_parsers_match_python_reference_on_generated_strings(spark):
    def parse_money(raw: str) -> Decimal | None:
        cleaned = raw.strip(" ").replace(",", "")
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cleaned):
            return None
        amount = Decimal(cleaned).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=99)
        )
        return amount if abs(amount) < 10**10 else None

    def parse_date(raw: str) -> date | None:
        for date_format, length in (
            ("%m/%d/%Y", None),
            ("%Y-%m-%d", 10),
            ("%d-%m-%Y", 10),
        ):
            with suppress(ValueError):
                if " " not in raw.strip(" ") and length in (None, len(raw.strip(" "))):
                    return datetime.strptime(raw.strip(" "), date_format).date()
        return None

    rng = random.Random(5)
    number_tokens = [
        "0",
        "1",
        "5",
        "49",
        "99999",
        "00005",
        ".",
        ".",
        ",",
        "-",
        " ",
        "e",
        "+",
    ]
    number_strings = {
        "".join(rng.choices(number_tokens, k=rng.randint(1, 6))) for _ in range(5000)
    }
    assert_function_results(
        spark, parsing.read_money, {raw: parse_money(raw) for raw in number_strings}
    )
    date_tokens = [
        "0",
        "2",
        "02",
        "12",
        "13",
        "29",
        "31",
        " 4",
        "0000",
        "0001",
        "1582",
        "1900",
        "2020 ",
    ]
    date_strings = [
        separator.join(parts)
        for separator in "/-"
        for parts in product(date_tokens, repeat=3)
    ]
    assert_function_results(
        spark, parsing.read_date, {raw: parse_date(raw) for raw in date_strings}
    )


def test_postal_code_pads_or_truncates_to_five_characters(spark):
    assert_function_results(
        spark,
        text.postal_code,
        {"1810": "01810", " 1234567": "12345", " ": "UNKNOWN", None: "UNKNOWN"},
    )


def test_proper_name_treats_only_spaces_as_word_boundaries(spark):
    assert_function_results(
        spark,
        text.proper_name,
        {" WEST ": "West", "north  east": "North  East", "SOUTH-EAST": "South-east"},
    )


def test_masked_names_keep_only_initials(spark):
    names_df = create_local_dataframe(
        spark,
        [(name, "C-7") for name in ("Tavo Keleth", "Éva  \U0001f600x", "", None)],
        "name string, id string",
    )
    masked_names = [
        row[0] for row in names_df.select(text.mask_name("name", "id")).collect()
    ]
    assert masked_names == ["T. K. (C-7)", "É. . \U0001f600. (C-7)", None, None]


@pytest.mark.parametrize(
    ("band", "expected"),
    [
        (
            bands.nearest_band,
            {"0.0249": "0.00", "0.125": "0.15", "0.149": "0.15", "1": "1.00"},
        ),
        (
            bands.floor_band,
            {"0.0499": "0.00", "0.149": "0.10", "0.15": "0.15", "0.35": "0.35"},
        ),
        (
            bands.ten_point_band,
            {"0": "00%", "0.0001": "00-9%", "0.3": "30-39%", "1": "100-109%"},
        ),
        (
            bands.mix_band,
            {
                "0": "1 0%",
                "0.0001": "2 1-19%",
                "0.2": "3 20-29%",
                "0.4999": "4 30-49%",
                "0.5": "5 50%+",
            },
        ),
        (
            bands.policy_level,
            {
                "0": "a under 20%",
                "0.3999": "c 30-39%",
                "0.4": "d 40-49%",
                "1": "e 50%+",
            },
        ),
    ],
)
def test_discount_band_boundaries(spark, band, expected):
    label_by_discount = {
        Decimal(discount): label for discount, label in expected.items()
    } | {None: None}
    assert_function_results(
        spark,
        lambda column: band(column).cast("string"),
        label_by_discount,
        parsing.RATE_TYPE,
    )


def test_margin_pct_is_identical_for_equal_ratios_and_null_for_zero_revenue(spark):
    pairs = [("0.1", "0.3"), ("0.7", "2.1"), ("1234.5679", "3703.7037"), ("5", "0")]
    schema = "profit decimal(28,4), revenue decimal(28,4)"
    amounts_df = create_local_dataframe(
        spark, [map(Decimal, pair) for pair in pairs], schema
    )
    assert [row[0] for row in amounts_df.select(margin_pct()).collect()] == [
        100 / 3
    ] * 3 + [None]


def test_growth_pct_divides_by_signed_prior_value(spark):
    changes_df = create_local_dataframe(
        spark, [(150, 100), (-50, -100), (5, 0)], "now int, before int"
    )
    assert [
        row[0] for row in changes_df.select(growth_pct("now", "before")).collect()
    ] == [50, -50, None]
