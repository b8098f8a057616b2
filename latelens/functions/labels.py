"""Delivery labels and derived measures, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from latelens.functions.rounding import round_binary_half_even, round_scaled_half_even


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Sales regions of the shipment extract; any other (or missing) state is Midwest.
WEST_STATES = ("CA", "OR", "WA")
NORTHEAST_STATES = ("NY", "MA", "PA", "MD")
SOUTH_STATES = ("TX", "FL", "GA", "NC", "TN", "LA")

# Sales tax added to an order value.
TAX_RATE = 0.085


def delivery_status(days_late) -> Column:
    """'Late' if days_late > 0, 'On Time' if 0, otherwise (also null) 'Early'."""
    d = _col(days_late)
    return F.when(d > 0, "Late").when(d == 0, "On Time").otherwise("Early")


def breach_severity(days_late) -> Column:
    """'Critical' > 7, 'Moderate' > 3, 'Minor' > 0, otherwise the text 'None'."""
    d = _col(days_late)
    return (F.when(d > 7, "Critical").when(d > 3, "Moderate").when(d > 0, "Minor")
            .otherwise("None"))


def payment_freight_ratio(freight, payment) -> Column:
    """Freight as a percentage of the payment, rounded half-even at 2 places.

    0 unless the payment is positive; null when a positive payment meets a
    missing freight. This is the value before the cap at 100.
    """
    f, p = _col(freight), _col(payment)
    return F.when(p > 0, round_scaled_half_even(f / p * 100, 2)).otherwise(F.lit(0.0))


def freight_flag(ratio) -> Column:
    """'Review' when the uncapped ratio exceeds 100, otherwise 'OK'."""
    return F.when(_col(ratio) > 100, "Review").otherwise("OK")


def cap_ratio(ratio, cap: float = 100.0) -> Column:
    """Cap at ``cap``; null stays null (unlike ``least``)."""
    r = _col(ratio)
    return F.when(r > cap, F.lit(cap)).otherwise(r)


def shipment_freight_ratio(freight, order_value) -> Column:
    """100 * freight / value rounded half-even at 2 places; 0 when the value is
    0 or either input is missing."""
    f, v = _col(freight), _col(order_value)
    return F.coalesce(round_scaled_half_even(f / F.nullif(v, F.lit(0.0)) * 100, 2),
                      F.lit(0.0))


def cost_category(delivery_cost) -> Column:
    c = _col(delivery_cost)
    return F.when(c > 20, "High").when(c > 10, "Medium").otherwise("Low")


# States of each region of the country.
COUNTRY_REGIONS = {
    "North": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Northeast": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Central-West": ("DF", "GO", "MS", "MT"),
    "Southeast": ("ES", "MG", "RJ", "SP"),
    "South": ("PR", "RS", "SC"),
}


def country_region(state) -> Column:
    """Region of a two-letter customer state; 'Unknown' for anything else and null."""
    found = F.lit("Unknown")
    for region, states in COUNTRY_REGIONS.items():
        found = F.when(F.col(state).isin(*states), region).otherwise(found)
    return found


def sales_region(state) -> Column:
    s = _col(state)
    return (F.when(s.isin(*WEST_STATES), "West")
            .when(s.isin(*NORTHEAST_STATES), "Northeast")
            .when(s.isin(*SOUTH_STATES), "South")
            .otherwise("Midwest"))


def value_with_tax(order_value, rate: float = TAX_RATE) -> Column:
    v = _col(order_value)
    return round_binary_half_even(v + v * F.lit(rate), 2)


def cost_per_kilogram(delivery_cost, weight_kg) -> Column:
    """Cost / weight at 2 places; null for a zero or missing weight."""
    w = _col(weight_kg)
    return round_binary_half_even(_col(delivery_cost) / F.nullif(w, F.lit(0.0)), 2)


def cost_band(delivery_cost) -> Column:
    """'High Cost' > 800; 'Medium Cost' strictly between 400 and 800; else 'Low Cost'."""
    c = _col(delivery_cost)
    return (F.when(c > 800, "High Cost")
            .when((c > 400) & (c < 800), "Medium Cost")
            .otherwise("Low Cost"))
