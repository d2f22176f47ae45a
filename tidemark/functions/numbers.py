"""Expressions for parsing manually entered numbers, computing percentages and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = (
    r"(?i)\A\s*(?:[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:e[+-]?\d++)?|infinity)|nan)\s*\z"
)

# Water temperatures (°C) outside this range are data entry errors or sentinel values such as -99.
COLDEST_WATER, WARMEST_WATER = -2.0, 40.0

# Minimum number of distinct sites for each confidence tier of a rate.
HIGH_CONFIDENCE_SITES = 50
MEDIUM_CONFIDENCE_SITES = 20


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Anything else, such as ``17,5``, returns null.

    A plain cast would also accept Java literals such as ``1d`` and ``0x1p3``, and throws internally for
    every value that it rejects.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def plausible_temperature(celsius: Column) -> Column:
    """Return the water temperature, or null if it is out of range or NaN."""
    return F.when(celsius.between(COLDEST_WATER, WARMEST_WATER), celsius)


def temperature_band(celsius: Column) -> Column:
    """Bucket a plausible temperature by rounding it down to a multiple of two."""
    return (F.floor(plausible_temperature(celsius) / 2) * 2).cast("int")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null when ``denominator`` is zero."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def rounded_percent(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    """Return a percentage rounded for reporting. The double is scaled first and then rounded half up."""
    scale = 10.0**digits
    return F.round(percent(numerator, denominator) * scale) / scale


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double half to even using its exact binary value; ``bround`` uses its shortest decimal representation."""
    return F.replace(F.format_number(value, digits), F.lit(",")).cast("double")


def confidence_tier(n_sites: Column) -> Column:
    """Classify a rate's confidence as high, medium or low by its number of distinct sites."""
    return (
        F.when(n_sites >= HIGH_CONFIDENCE_SITES, "high")
        .when(n_sites >= MEDIUM_CONFIDENCE_SITES, "medium")
        .otherwise("low")
    )
