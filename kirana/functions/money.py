"""Money expressions: the value of an order line and catalogue price tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tier bounds in rupees: below the first is Budget, up to and including
# the second is Mid-Range, anything else (a missing price included) Premium.
BUDGET_BELOW = 1000
MID_RANGE_UP_TO = 3000


def line_value(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    discount_pct: Column | str = "discount_pct",
) -> Column:
    """quantity x unit_price x (1 - discount_pct / 100).

    A missing discount counts as no discount; a missing quantity gives no value.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount_pct) if isinstance(discount_pct, str) else discount_pct
    return q.cast("double") * p * (F.lit(1.0) - F.coalesce(d, F.lit(0.0)) / F.lit(100.0))


def price_tier(
    price: Column | str = "unit_price",
    budget_below: float = BUDGET_BELOW,
    mid_up_to: float = MID_RANGE_UP_TO,
) -> Column:
    """'Budget', 'Mid-Range' or 'Premium' for a price; a null price is Premium."""
    p = F.col(price) if isinstance(price, str) else price
    return (
        F.when(p < budget_below, F.lit("Budget"))
        .when(p <= mid_up_to, F.lit("Mid-Range"))
        .otherwise(F.lit("Premium"))
    )
