import math

import pytest
from pyspark.sql import functions as F

from tests.support import utc_timestamp
from tidemark.functions.lineage import content_hash, load_id
from tidemark.functions.numbers import (
    confidence_tier,
    parse_number,
    percent,
    round_half_even,
    rounded_percent,
    temperature_band,
)
from tidemark.functions.text import capitalize, snake_case, trim_spaces
from tidemark.functions.times import (
    parse_instant,
    utc_date,
    pack_verdict,
    unpack_verdict_severity,
    unpack_verdict_time,
)
from tidemark.operators.relational import create_literal_df


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on column ``x`` for each input value."""

    def evaluate(expression, data_type: str, values) -> list:
        df = create_literal_df(spark, f"x {data_type}", [(value,) for value in values])
        return df.select(expression(F.col("x"))).toArrow().column(0).to_pylist()

    return evaluate


def test_parse_number_accepts_decimal_and_scientific_notation(apply):
    valid = {
        "17.5": 17.5,
        " 17\t\n": 17.0,
        "-.5": -0.5,
        "1.": 1.0,
        "1E2": 100.0,
        "-INFINITY": -math.inf,
    }
    invalid = [
        "17,5",
        "",
        " ",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "17 °C",
        "\u00a017",
        "1e",
        "٣",
        None,
    ]
    assert apply(parse_number, "string", valid) == list(valid.values())
    assert apply(parse_number, "string", invalid) == [None] * len(invalid)
    assert math.isnan(*apply(parse_number, "string", ["nan"]))


def test_parse_instant_requires_time_and_timezone(apply):
    noon = [
        "2025-07-01T12:00:00Z",
        "2025-07-01T14:00:00+02:00",
        "2025-07-01T10:30:00.000-0130",
        "2025-07-01T12:00Z",
    ]
    invalid = [
        "2025-07-01",
        "2025-07-01T12:00:00",
        "2025-07-01 12:00:00Z",
        "2025-02-30T12:00:00Z",
        f"{noon[0]}\n",
        "",
    ]
    assert (
        apply(parse_instant, "string", noon) == [utc_timestamp("2025-07-01T12:00")] * 4
    )
    assert apply(parse_instant, "string", invalid) == [None] * len(invalid)


def test_utc_date_rolls_over_at_midnight_utc(apply):
    timestamps = [
        utc_timestamp("2024-06-30T23:59:59.999999"),
        utc_timestamp("2024-07-01T00:00"),
        utc_timestamp("1969-12-31T23:59:59.5"),
    ]
    assert apply(utc_date, "timestamp", timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_trim_spaces_strips_unicode_spaces_but_not_tabs_or_newlines(apply):
    names = ["\u00a0 Övre Ås\u2003", "\tÅs ", "Ås \n", "  "]
    assert apply(trim_spaces, "string", names) == ["Övre Ås", "\tÅs", "Ås \n", ""]


def test_only_the_first_word_is_capitalized(apply):
    assert apply(capitalize, "string", ["open SEA", "", None]) == ["Open sea", "", None]


def test_snake_case():
    keys = [
        "waterTypeId",
        "siteURL",
        "pm10Level",
        "HTTPCode",
        "årÄndrad",
        "already_snake",
    ]
    assert list(map(snake_case, keys)) == [
        "water_type_id",
        "site_url",
        "pm10_level",
        "httpcode",
        "år_ändrad",
        keys[-1],
    ]


def test_rounded_percent_rounds_the_scaled_double_half_up(apply):
    assert apply(
        lambda n: rounded_percent(n, F.lit(4000), 2), "bigint", [23, 5, 0]
    ) == [0.57, 0.13, 0.0]
    assert apply(lambda d: rounded_percent(F.lit(1), d, 1), "bigint", [0, 16]) == [
        None,
        6.3,
    ]


def test_round_half_even_uses_the_exact_double_value(apply):
    rounded = apply(
        lambda n: round_half_even(percent(n, F.lit(4000)), 2), "bigint", range(4001)
    )
    assert rounded == [round(100 * n / 4000, 2) for n in range(4001)]


def test_confidence_thresholds(apply):
    assert apply(confidence_tier, "bigint", [19, 20, 49, 50]) == [
        "low",
        "medium",
        "medium",
        "high",
    ]


def test_temperature_bands(apply):
    assert apply(
        temperature_band, "double", [17.5, -0.5, -2.0, 40.0, 40.1, math.nan]
    ) == [16, -2, -2, 40, None, None]


def test_packed_verdicts_round_trip_before_and_after_the_epoch(apply):
    timestamps = [
        utc_timestamp("1965-01-01T00:00:00.000001"),
        utc_timestamp("2025-07-01T12:00"),
    ]
    assert (
        apply(
            lambda x: unpack_verdict_time(pack_verdict(x, F.lit(2))),
            "timestamp",
            timestamps,
        )
        == timestamps
    )
    assert apply(
        lambda x: unpack_verdict_severity(pack_verdict(x, F.lit(2))),
        "timestamp",
        timestamps,
    ) == [2, 2]


def test_load_id_distinguishes_loads_within_the_same_second(apply):
    load_timestamps = [
        utc_timestamp("2025-07-13T02:00"),
        utc_timestamp("2025-07-13T02:00:00.000001"),
        None,
    ]
    assert apply(lambda _: load_id("x"), "timestamp", load_timestamps) == [
        "20250713T020000Z",
        "20250713T020000.000001Z",
        None,
    ]


def test_content_hash_distinguishes_nulls_empty_strings_and_column_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("a", None)]
    hashes = (
        create_literal_df(spark, "x string, y string", rows)
        .select(content_hash("x", "y"))
        .collect()
    )
    assert hashes[0] == hashes[-1] and len(set(hashes)) == 5
