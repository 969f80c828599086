"""Test column expressions on inputs where their behavior differs from Spark's defaults."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from beaconframe.functions import days, text, usage
from beaconframe.functions.crypto import PartnerKey
from beaconframe.runtime import create_local_df
from tests.support.cipher import KEY, RETIRED_KEY, encrypt
from tests.support.compare import collect_records
from tests.support.plain import parse_valid_day


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function's output for each input; null maps to null unless overridden."""

    def assert_results(
        column_fn, expected: dict, input_type: str = "string", name: str = "value"
    ):
        expected = {None: None} | expected
        input_df = create_local_df(
            spark, [(value,) for value in expected], f"{name} {input_type}"
        )
        results = [
            row["result"]
            for row in collect_records(
                input_df.select(column_fn(F.col(name)).alias("result"))
            )
        ]
        assert dict(zip(expected, results)) == expected

    return assert_results


def test_parse_day_requires_valid_eight_digit_date(check):
    invalid = [
        "20170229",
        "20171341",
        "2017211",
        "2017-02-11",
        "20170211\n",
        " 20170211",
        "",
        "２０１７０２１１",
    ]
    check(days.parse_day, {"20160229": date(2016, 2, 29), **dict.fromkeys(invalid)})
    check(
        lambda day: days.format_day(days.parse_day(day)),
        {"20170211": "20170211", "00990101": "00990101"},
    )


def test_is_valid_day_matches_calendar_for_every_month_and_day(check):
    day_strings = [
        f"{year}{month_day:04}"
        for year in ("1900", "2000", "2016", "2017")
        for month_day in range(1400)
    ]
    day_strings += [None, "", "2017211", "20170211\n", "+2017011"]
    check(
        days.is_valid_day,
        {day: parse_valid_day(day) is not None for day in day_strings},
    )


def test_parse_client_time_requires_exact_format(check):
    invalid = ["2017-02-11T09:30:00Z", "2017-02-11 09:30:00.000Z"]
    invalid += ["2017-02-11T24:00:00.000Z", "2017-02-11T09:30:60.000Z"]
    valid = {
        "2017-02-11T09:30:00.250Z": datetime(
            2017, 2, 11, 9, 30, 0, 250_000, timezone.utc
        )
    }
    check(days.parse_client_time, valid | dict.fromkeys(invalid))


def test_timestamps_convert_to_utc_dates(check):
    expected = {
        "2017-02-11T00:00:00.000Z": date(2017, 2, 11),
        "1969-12-31T23:59:59.999Z": date(1969, 12, 31),
    }
    check(lambda timestamp: days.utc_date(days.parse_client_time(timestamp)), expected)


def test_export_day_requires_valid_timestamp(check):
    invalid = [
        "2017-02-30 00:00:00",
        "2017-02-11 09:30",
        "11.02.2017 09:30",
        "20170211",
    ]
    check(
        days.export_day, {"2017-03-12 02:30:00": "20170312", **dict.fromkeys(invalid)}
    )


def test_yesterday_handles_year_boundary():
    assert days.yesterday(date(2017, 1, 1)) == "20161231"


@pytest.mark.parametrize("day", ["2017-02-11", "20170230", "../other", ""])
def test_validate_day_rejects_invalid_input(day):
    with pytest.raises(ValueError):
        days.validate_day(day)


def test_to_integer_accepts_only_signed_64_bit_ascii_integers(check):
    invalid = [
        "1.5",
        "3.0",
        "1e3",
        "1_000",
        "12L",
        "",
        " ",
        "+",
        "- 1",
        "\x0012",
        " 12",
        str(2**63),
    ]
    check(
        text.to_integer,
        {
            " 12 ": 12,
            "+5": 5,
            "\x0b-7\r\n": -7,
            "0" * 30 + "1": 1,
            str(-(2**63)): -(2**63),
        },
    )
    check(text.to_integer, dict.fromkeys(invalid))


def test_flags_and_comparisons_are_never_null(check):
    check(text.is_filled, {None: False, "": False, "false": True, "0": True, " ": True})
    check(
        lambda value: text.is_one_of(value, "query", "click"),
        {None: False, "click": True, "Click": False},
    )


def test_partner_id_ends_at_the_first_separator(check):
    check(text.partner_id, {"a|b|c": "a", "ab": "ab", "|b": "", "": ""})
    check(
        lambda udid: text.partner_id(udid, separator="\\|"),
        {"a|b": "a|b", "a\\|b": "a"},
    )


@pytest.mark.parametrize("key", [KEY, KEY + "12345678", KEY * 2, "ü" * 8])
def test_encrypt_decrypt_round_trip(spark, check, key):
    udids = [
        "",
        "abc|def",
        "x" * 16,
        "ends like padding" + "\x0f" * 15,
        "größe|探路",
        "inner\0zero",
        "y" * 1000,
    ]
    check(PartnerKey(spark, key).decrypt, {encrypt(udid, key): udid for udid in udids})


def test_decrypt_returns_null_for_corrupt_ciphertext(spark, check):
    valid = encrypt("abc|def")
    # Synthetic inputs: one valid ciphertext, deliberately corrupted in several ways.
    corrupted = [
        "!!" + valid[2:],
        valid[:-2],
        valid[4:],
        f"{valid}\n",
        f"{valid[:8]}    {valid[8:]}",
        "====",
        "YWJj",
    ]
    check(
        PartnerKey(spark, KEY).decrypt,
        dict.fromkeys([*corrupted, encrypt("abc|def", RETIRED_KEY)]),
    )


@pytest.mark.parametrize("key", ["", "short", KEY + " ", "ü" * 15])
def test_partner_key_rejects_invalid_length(spark, key):
    with pytest.raises(ValueError, match="16, 24 or 32 bytes"):
        PartnerKey(spark, key)


def test_row_searches_counts_only_last_entry_per_engine_and_source(check):
    expected = {
        None: 0,
        (): 0,
        (None,): 0,
        (("g", "u", None), None, ("g", "v", 2)): 2,
        (("g", "u", 1), ("b", "u", 2), ("g", "u", 4)): 6,
        (("g", "u", 5), ("g", "u", None)): 0,
        ((None, None, 3), None, ("g", None, -1)): 2,
        ((None, None, 3), (None, None, 7)): 7,
        tuple((f"e{i % 100}", "u", i) for i in range(500)): sum(range(400, 500)),
    }
    array_type = "array<struct<engine: string, source: string, count: bigint>>"
    check(lambda _: usage.row_searches(), expected, array_type, name="search_counts")


def test_boolean_mode_counts_nulls_and_breaks_ties(check):
    expected = {(1, 0, 2): None, (1, 1, 1): True, (0, 1, 1): False, (1, 2, 0): False}
    check(
        lambda counts: usage.boolean_mode(counts[0], counts[1], counts[2]),
        expected,
        "array<int>",
    )
