"""Tests for the column-level parsing, normalization and rounding functions."""

import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from caderneta.functions import parsing, text
from caderneta.functions.dates import day_period, epoch_seconds, weekday_name
from caderneta.functions.money import rounded_ratio
from tests.plain_exports import is_time
from tests.support import create_dataframe


def assert_maps(spark, function, cases: dict, data_type: str = "string") -> None:
    df = create_dataframe(
        spark, f"value {data_type}", [(value,) for value in cases]
    ).repartition(1)
    assert dict(df.select("value", function(F.col("value"))).collect()) == cases


def test_phone_key_keeps_ascii_digits_only(spark):
    cases = {
        "(11) 90000-0001": "11900000001",
        "+55 011.0": "550110",
        "２０９": "",
        "sem telefone": "",
        None: None,
    }
    assert_maps(spark, text.phone_key, cases)


def test_unicode_spaces_match_zs_category():
    spaces = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Zs"
    ]
    assert list(text.UNICODE_SPACES) == spaces


def test_trimming_preserves_tabs_line_breaks_and_inner_spaces(spark):
    cases = {
        f"{text.UNICODE_SPACES}são  joão{text.UNICODE_SPACES}": "SÃO  JOÃO",
        " \tana\n ": "\tANA\n",
        "  ": "",
    }
    assert_maps(spark, text.client_text, cases)


def test_try_date_parses_day_first_with_literal_year(spark):
    valid = {
        "06/03/1990": date(1990, 3, 6),
        "\t6/3/1990 \n": date(1990, 3, 6),
        "29/02/2000": date(2000, 2, 29),
        "1/2/94": date(94, 2, 1),
        "1/2/0007": date(7, 2, 1),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid = [
        "29/02/1900",
        "31/04/2020",
        "0/1/2020",
        "1/13/2020",
        "001/1/2020",
        "1/1/20201",
        "1990-03-06",
    ]
    invalid += [
        "1/1/2020 10:00:00",
        "1 /1/2020",
        "１/1/2020",
        "\N{NO-BREAK SPACE}1/1/2020",
        "1/1/+2020",
        "",
        None,
    ]
    assert_maps(spark, parsing.try_date, valid | dict.fromkeys(invalid))


def test_try_time_requires_all_six_fields_and_is_timezone_naive(either_spark):
    valid = {
        "17/06/2026 14:05:09": datetime(2026, 6, 17, 14, 5, 9),
        " 7/6/26 \t 4:5:9\n": datetime(26, 6, 7, 4, 5, 9),
        "08/03/2026 02:30:00": datetime(2026, 3, 8, 2, 30),
        "31/12/0999 23:59:59": datetime(999, 12, 31, 23, 59, 59),
    }
    time_suffixes = [
        " 14:05",
        " 24:00:00",
        " 23:60:00",
        " 23:59:60",
        " 14:05:09.5",
        " 14:05:09Z",
        "T14:05:09",
        " 014:05:09",
    ]
    invalid = [
        *(f"17/06/2026{suffix}" for suffix in time_suffixes),
        "17/06/2026",
        "31/06/2026 10:00:00",
        None,
    ]
    assert_maps(either_spark, parsing.try_time, valid | dict.fromkeys(invalid))


def test_try_time_rejects_malformed_zero_padded_timestamps(spark):
    original = "17/06/2026 14:05:09"
    replacement_chars = "0 9/-:.+TZé"
    mutated = {
        original[:i]
        + first_char
        + original[i + 1 : j]
        + second_char
        + original[j + 1 :]
        for i, j in combinations(range(len(original)), 2)
        for first_char, second_char in product(replacement_chars, repeat=2)
    }
    assert_maps(
        spark,
        lambda col: parsing.try_time(col).isNotNull(),
        {value: is_time(value) for value in mutated},
    )


def test_sale_time_raises_on_invalid_input_but_allows_null(spark):
    assert_maps(spark, parsing.sale_time, {None: None})
    with pytest.raises(Exception, match="unreadable sale time: ontem"):
        assert_maps(spark, parsing.sale_time, {"ontem": None})


def test_try_price_accepts_either_decimal_separator_and_rounds_half_away_from_zero(
    spark,
):
    valid = {
        "42,00": "42",
        " 28 ": "28",
        "27,895": "27.90",
        "-0.005": "-0.01",
        "+.5": "0.5",
        "5.": "5",
    }
    valid |= {"99999999.994": "99999999.99", "1e2": "100", "1e-999999999": "0"}
    valid |= {"0" * 60 + "1.5": "1.5", "0." + "4" * 60: "0.44"}
    invalid = [
        "R$ 67,00",
        "1.250,00",
        "99999999.995",
        "1e999999999",
        "NaN",
        "Infinity",
        "1d",
        "1 0",
        "１",
    ]
    invalid += [".", "", None]
    cases = {raw: Decimal(value) for raw, value in valid.items()}
    assert_maps(spark, parsing.try_price, cases | dict.fromkeys(invalid))


def test_try_amount_rejects_decimal_comma(spark):
    assert_maps(
        spark, parsing.try_amount, {"6200,50": None, "6200.505": Decimal("6200.51")}
    )


def test_try_whole_number_rounds_and_rejects_int32_overflow(spark):
    cases = {
        "06": 6,
        "7.0": 7,
        "2.5": 3,
        "-2.5": -3,
        "0.49": 0,
        "2e3": 2000,
        "2147483647.4": 2**31 - 1,
    }
    assert_maps(
        spark,
        parsing.try_whole_number,
        cases | dict.fromkeys(["2147483647.5", "junho", ""]),
    )


def test_weekday_name_starts_on_sunday_and_preserves_null(spark):
    cases = {
        date(2026, 6, 14): "Domingo",
        date(2026, 6, 16): "Terça",
        date(2026, 6, 20): "Sábado",
        None: None,
    }
    assert_maps(spark, lambda day: weekday_name(F.dayofweek(day)), cases, "date")


def test_day_period_buckets_hours_and_maps_null_to_evening(spark):
    cases = {
        0: "Manhã",
        11: "Manhã",
        12: "Tarde",
        17: "Tarde",
        18: "Noite",
        None: "Noite",
    }
    assert_maps(spark, day_period, cases, "int")


def test_epoch_seconds_uses_wall_clock_time(shuffling_spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 11, 1, 1, 30),
        datetime(94, 1, 1),
    ]
    cases = {
        timestamp: int((timestamp - datetime(1970, 1, 1)).total_seconds())
        for timestamp in timestamps
    }
    assert_maps(shuffling_spark, epoch_seconds, cases, "timestamp_ntz")


def test_rounded_ratio_avoids_double_rounding_with_large_denominator(spark):
    sale_count = F.lit(2 * 10**13).cast("decimal(16,0)")
    cases = {
        "100000000000.00": "0.01",
        "99999999999.99": "0.00",
        "-100000000000.00": "-0.01",
    }
    cases = {Decimal(total): Decimal(mean) for total, mean in cases.items()}
    assert_maps(
        spark, lambda total: rounded_ratio(total, sale_count, 2), cases, "decimal(38,2)"
    )
