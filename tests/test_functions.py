"""Test column expressions on hand-picked values. Malformed inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyshelf.functions import labels, numbers, pricing, text, times
from tests.helpers import create_df, settings, values

DECIMAL_TYPE = "decimal(18,4)"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    """Evaluate a column expression on rows of arguments, with ANSI mode on and off."""

    def evaluate(function, data_type: str, rows: list) -> list:
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        column_names = [f"c{n}" for n in range(len(rows[0]))]
        schema = ", ".join(["n int", *(f"{name} {data_type}" for name in column_names)])
        df = create_df(spark, schema, [(n, *row) for n, row in enumerate(rows)])
        return [
            value
            for _, value in values(df.select("n", function(*map(F.col, column_names))))
        ]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def to_decimals(*row) -> tuple:
    return tuple(None if value is None else Decimal(str(value)) for value in row)


TEXT_CASES = {
    numbers.parse_sku: {
        "7": 7,
        " 007": 7,
        "7.00\xa0": 7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "7.5", "-7", "7e0", "٧", "7\n8", "", None]
        ),
    },
    numbers.parse_number: {
        "\t-1.50 ": -1.5,
        "+.5": 0.5,
        "1.": 1.0,
        **dict.fromkeys(["1e3", "NaN", "1,5", "1d", ".", "-", "1.2.3", "", None]),
    },
    numbers.parse_plain_number: {
        "12": 12.0,
        ".5": 0.5,
        "1.": 1.0,
        **dict.fromkeys(["-1", "1e3", "1.2.3", " 1", "1\n", "-", None]),
    },
    numbers.parse_money: {
        "$1,234.50": 1234.5,
        "-$2": -2.0,
        "$": 0.0,
        " ": 0.0,
        None: 0.0,
        "#N/A": None,
    },
    numbers.parse_number_or_zero: {
        "": 0.0,
        "\xa0": 0.0,
        None: 0.0,
        "3": 3.0,
        "$3": None,
    },
    times.parse_day: {
        " 2024-02-29\n": date(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2025-3-1", "2025-03-01 00:00:00", "2025", "", None]
        ),
    },
    times.parse_time: {
        "2024-01-01T23:30:00-03:00": datetime(2024, 1, 1, 23, 30),
        " 2025-03-09 02:30:00.25Z": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        **dict.fromkeys(
            ["2025-03-01", "2025-03-01 24:00:00", "2025-03-01 10:00", "soon", None]
        ),
    },
    text.normalize_id: {
        "\t AB-1\xa0\n": "ab-1",
        "a \nB": "a \nb",
        " \u3000": None,
        None: None,
    },
    text.is_blank: {
        None: True,
        "": True,
        " \t\xa0": True,
        "\u200b": False,
        " a ": False,
    },
    text.escape_html: {
        '<a href="x">S&M\'s</a>': "&lt;a href=&quot;x&quot;&gt;S&amp;M's&lt;/a&gt;",
        None: "",
    },
    text.decode_base64url: {
        "-_-_": b"\xfb\xff\xbf",
        "YQ": b"a",
        "*** removed ***": None,
    },
    text.parse_id_list: {
        "['1', \"02\" ,9100000000000000001]": ["1", "02", "9100000000000000001"],
        **dict.fromkeys(["[]", "['1', '2", "['1\"]", "('1',)", "[1,,2]", "1", None]),
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_functions_return_expected_values(apply, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, apply(function, "string", list(cases)))) == cases


def test_long_strings_are_not_truncated(apply):
    ids = [str(n) for n in range(30_000)]
    assert apply(text.parse_id_list, "string", [f"[{', '.join(ids)}]"]) == [ids]
    padded = " " * 100_000 + "A" + " " * 100_000 + "B" + " " * 100_000
    assert apply(text.normalize_id, "string", [padded]) == [padded.strip().lower()]


def test_rounded_ratio_rounds_half_away_from_zero(apply):
    rows = [
        to_decimals(1, 4),
        to_decimals(-1, 4),
        to_decimals("2499.9999", 10_000),
        to_decimals(1, 0),
    ]
    assert apply(numbers.rounded_ratio, DECIMAL_TYPE, rows) == list(
        to_decimals("0.3", "-0.3", "0.2", None)
    )


def test_days_of_cover_treats_null_stock_as_zero(apply):
    rows = [
        to_decimals(4, 20, None, 6),
        to_decimals(0, 20, 0, 0),
        to_decimals(None, 20, 0, 0),
    ]
    assert apply(pricing.days_of_cover, DECIMAL_TYPE, rows) == [
        Decimal("6.5"),
        None,
        None,
    ]


def test_last_mile_fee_is_clamped_to_bounds(apply):
    rows = [to_decimals(price) for price in (100, 1000, 10_000, None)]
    assert apply(pricing.last_mile_fee, DECIMAL_TYPE, rows) == [20, 55, 500, None]


def test_margins_match_exact_rational_arithmetic(apply):
    def round_to_tenths(percent: Fraction) -> Decimal:
        return (Decimal(int(abs(percent) * 10 + Fraction(1, 2))) / 10).copy_sign(
            percent.numerator
        )

    rng = random.Random(1)
    rows = [
        to_decimals(1000, 20, "0.5", -100, "0.2", "0.8"),
        to_decimals(1000, 0, "0.3745", 0, 0, 1),
    ]
    limits = (10**10, 999_999, 10**4, 10**8, 10**4, 10**4)
    rows += [
        tuple(Decimal(rng.randint(1, limit)).scaleb(-4) for limit in limits)
        for _ in range(300)
    ]

    extreme_limits = (10**18 - 1, 999_999, 10**18 - 1, 10**18 - 1, 10**18 - 1, 10**15)
    rows += [to_decimals(100, 0, 100_000_000, 0, 0, 1)]
    rows += [
        tuple(Decimal(rng.randint(-n, n)).scaleb(-4) for n in extreme_limits)
        for _ in range(99)
    ]
    rows += [
        tuple(Decimal(rng.choice([-8, -3, 1, 5])) / 400 for _ in extreme_limits)
        for _ in range(200)
    ]

    def compute_wb_margin(price, discount, a, b, *_):
        return pricing.linear_margin(pricing.discounted_price(price, discount), a, b)

    def compute_ozon_margin(price, fee_savings, a, b, returns, buyouts):
        return pricing.fee_adjusted_margin(price, a, b, fee_savings, returns, buyouts)

    fraction_rows = [tuple(map(Fraction, row)) for row in rows]
    expected_wb = [
        round_to_tenths((a + b / (p - p * d / 100)) * 100)
        for p, d, a, b, *_ in fraction_rows
    ]
    expected_ozon = [
        round_to_tenths((a + (b + s * (1 + r / o)) / p) * 100)
        for p, s, a, b, r, o in fraction_rows
    ]
    assert expected_wb[:2] == [Decimal("37.5")] * 2
    assert apply(compute_wb_margin, DECIMAL_TYPE, rows) == expected_wb
    assert apply(compute_ozon_margin, DECIMAL_TYPE, rows) == expected_ozon


def test_large_decimals_stay_exact_or_raise(apply):
    max_value = Decimal("99999999999999.9999")
    (price,) = apply(pricing.discounted_price, DECIMAL_TYPE, [(max_value, -max_value)])
    assert price == Fraction(max_value) * (1 + Fraction(max_value) / 100)
    with pytest.raises(Exception, match="too large"):
        apply(
            pricing.fee_adjusted_margin,
            DECIMAL_TYPE,
            [to_decimals(1, 1, max_value, 1, 1, max_value)],
        )


def test_formats_numbers_as_strings(apply):
    rows = [
        to_decimals(value)
        for value in ("4.0000", "6.5000", "1200", "0", "-0.0001", None)
    ]
    assert apply(numbers.plain_decimal, DECIMAL_TYPE, rows) == [
        "4",
        "6.5",
        "1200",
        "0",
        "-0.0001",
        None,
    ]
    assert apply(labels.percent_label, "decimal(9,1)", [Decimal("37.0"), None]) == [
        "37.0%",
        "%",
    ]


def test_maps_values_to_labels(apply):
    assert apply(labels.yes_no, "boolean", [True, False, None]) == ["Да", "Нет", None]
    trends = apply(labels.trend_label, "int", [3, -1, 0, None])
    assert trends == ["Рост", "Падение", "Нейтрально", "Нейтрально"]
    recoded = apply(
        lambda code: labels.recode(code, {"ok": "да"}), "string", ["ok", "OK", None]
    )
    assert recoded == ["да", "OK", None]


def test_days_missing_label(apply):
    def build_label(ship_date):
        return labels.days_missing_label(
            F.day(ship_date) == 1, ship_date, date(2025, 1, 10), "there"
        )

    ship_dates = [date(2025, 1, day) for day in (1, 7, 10, 12)]
    assert apply(build_label, "date", ship_dates) == [
        "there",
        "3",
        "0",
        "Еще не отгружен",
    ]


def test_timestamp_ntz_functions_ignore_session_timezone_dst_gap(apply):
    in_gap = datetime(2025, 3, 9, 2, 30, 1, 900_000)
    before_gap = datetime(2025, 3, 9, 1, 30, 0, 950_000)
    ntz = "timestamp_ntz"
    assert apply(times.truncate_to_second, ntz, [in_gap]) == [
        in_gap.replace(microsecond=0)
    ]
    assert apply(lambda t: times.period_start(t, 2), ntz, [in_gap]) == [
        datetime(2025, 3, 9, 2)
    ]
    timestamp_pairs = [(before_gap, in_gap), (in_gap, before_gap)]
    assert apply(times.seconds_between, ntz, timestamp_pairs) == [3601, -3601]
    assert apply(times.week_start, ntz, [in_gap]) == [date(2025, 3, 3)]
