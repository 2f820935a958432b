"""Column expressions match reference results computed in plain Python."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tallyvault.functions.dates import truncate_to_hour
from tallyvault.functions.money import floor_at_zero, rounded_ratio, to_wide_decimal
from tallyvault.functions.pairs import unpack_major, unpack_minor, pack_pair
from tallyvault.functions.text import to_date, to_integer


def evaluate(spark, build_expr, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(build_expr(F.col("value"))).collect()]


@pytest.mark.parametrize("places", [1, 2, 4])
def test_ratio_matches_decimal_half_up_rounding(spark, places):
    pairs = list(
        product([*range(-205, 206), 10**11 + 5], [1, 3, 8, 20, 30, 200, 20_000])
    )
    df = spark.createDataFrame(pairs, "n long, d long")
    actual = df.select(
        "n", "d", rounded_ratio(F.col("n"), F.col("d"), places)
    ).collect()
    for n, d, value in actual:
        assert value == float(
            (Decimal(n) / d).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
        )
        assert str(value) != "-0.0"


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    assert (
        evaluate(
            spark, lambda value: rounded_ratio(F.lit(1), value, 2), [0, None], "long"
        )
        == [None] * 2
    )


def test_ratio_supports_numerators_beyond_64_bits(spark):
    mean = evaluate(
        spark,
        lambda value: rounded_ratio(to_wide_decimal(value) * 1000, 1000, 2),
        [2**62],
        "long",
    )
    assert mean == [float(2**62)]


def test_floor_at_zero_preserves_null(spark):
    assert evaluate(spark, floor_at_zero, [-1, 0, 7, None], "long") == [0, 0, 7, None]


def test_packed_pairs_preserve_sort_order_and_round_trip(spark):
    pairs = sorted(product([-(2**31), -1, 0, 1, 2**31 - 1], repeat=2))
    packed = pack_pair(F.col("a"), F.col("b"))
    df = spark.createDataFrame(pairs[::-1], "a int, b int").orderBy(packed)
    assert df.select(unpack_major(packed), unpack_minor(packed)).collect() == pairs


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    dst_gap_timestamp = F.lit("2023-03-12 02:59:59.999").cast("timestamp_ntz")
    assert spark.range(1).select(truncate_to_hour(dst_gap_timestamp)).first()[
        0
    ] == datetime(2023, 3, 12, 2)


def test_to_integer_accepts_only_in_range_ascii_integers(spark):
    # The invalid strings are synthetic test data.
    expected = {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "0" * 40 + "1": 1,
        **dict.fromkeys(
            ["2147483648", "1.0", "1e2", "1,000", "１", "", "-", "5\n", "\t5", None]
        ),
    }
    actual = evaluate(
        spark, lambda text: to_integer(text, IntegerType()), expected, "string"
    )
    assert actual == list(expected.values())
    boundary_values = [str(2**63 - 1), str(2**63)]
    actual = evaluate(
        spark, lambda text: to_integer(text, LongType()), boundary_values, "string"
    )
    assert actual == [2**63 - 1, None]


def test_to_date_accepts_only_valid_full_iso_dates(spark):
    # The invalid strings are synthetic test data.
    invalid = [
        "2023-02-29",
        "2024-2-3",
        "2024-02",
        "0999-12-31",
        "2024-02-03 00:00",
        "2024-02-03\n",
    ]
    expected = {
        " 2024-02-29 ": date(2024, 2, 29),
        "9999-12-31": date.max,
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark, to_date, expected, "string") == list(expected.values())
