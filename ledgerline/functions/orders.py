"""Column rules of order curation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import HIGH_VALUE_THRESHOLD

# ISO-8601 date, or date and time with T or a space, optional fraction and zone.
_ISO_TS = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return line.rlike(r"^\s*$")


def parse_order_ts(text: Column) -> Column:
    """ISO-8601 text to a timestamp; no zone means UTC, whatever the session zone.

    Other shapes, impossible dates and NULL give NULL. The zone is made explicit
    before the cast, so the session time zone never changes the instant.
    """
    date_only = F.length(text) == 10
    explicit = (
        F.when(date_only, F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(_HAS_ZONE), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(_ISO_TS), F.try_to_timestamp(explicit))


def normalize_status(text: Column) -> Column:
    """Upper-cases by full Unicode mapping; no trimming or validation."""
    return F.upper(text)


def order_amount(quantity: Column, unit_price: Column) -> Column:
    """Unrounded quantity x unit price, in double."""
    return quantity.cast("double") * unit_price.cast("double")


def gross_revenue(quantity: Column, unit_price: Column) -> Column:
    """Amount rounded half away from zero to two places, on the double's shortest decimal form."""
    return F.round(order_amount(quantity, unit_price), 2)


def is_high_value(quantity: Column, unit_price: Column, threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Inclusive test on the unrounded amount, never on the rounded revenue."""
    return order_amount(quantity, unit_price) >= F.lit(threshold)


def exact_revenue_sum(revenue: Column) -> Column:
    """Order-independent sum of rounded revenue: summed as decimal(38,2), returned as double.

    A double sum depends on how rows are partitioned; cents summed as decimals do not.
    Falls back to the double sum if a decimal cannot hold one of the values or their sum.
    """
    dec = revenue.try_cast("decimal(38,2)")
    exact = F.when(F.count(dec) == F.count(revenue), F.try_sum(dec).cast("double"))
    return F.coalesce(exact, F.sum(revenue))
