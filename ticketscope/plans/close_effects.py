"""How many extra tickets go along with fund closes: a regression over partners and months.

Every partner has a level of its own, and so has every month.  As each partner has a cell in each month, taking
away both means (and adding back the overall one) removes these levels exactly, and what is left of tickets and drivers
is fitted by least squares.  Spark reduces all cells to one row of sums of products; only that is solved on
the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions import month_start

DRIVERS = ("closes", "cancelled_closes", "capital")
CAPITAL_UNIT = 100_000_000  # pounds


def close_cells(monthly: DataFrame, closes: DataFrame, partners: DataFrame) -> DataFrame:
    """Tickets and drivers of each partner in each month from the first to the last ticket, empty cells too.

    `monthly` has the columns partner_id (null for tickets without a partner), month and tickets.
    """
    span = monthly.agg(F.min("month").cast("date").alias("first"), F.max("month").cast("date").alias("last"))
    months = span.where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("day")
    ).select(F.col("day").cast("timestamp_ntz").alias("month"))
    cancelled = F.col("close_status") == "cancelled"
    scheduled = closes.groupBy("partner_id", month_start("scheduled_close_date").alias("month")).agg(
        F.count_if(~cancelled).alias("closes"),
        F.count_if(cancelled).alias("cancelled_closes"),
        (F.coalesce(F.sum("total_committed_aum"), F.lit(0)) / CAPITAL_UNIT).cast("double").alias("capital"),
    )
    # One row for each partner and month: both are short lists.
    cells = partners.select("partner_id").distinct().crossJoin(F.broadcast(months))
    return cells.join(monthly, ["partner_id", "month"], "left").join(scheduled, ["partner_id", "month"], "left").select(
        "partner_id", "month", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("tickets", *DRIVERS)]
    )


def _error(products: np.ndarray, drivers: list[int]) -> float:
    """Least squared error of the first variable, explained by these others; `products` are sums of products."""
    if not drivers:
        return products[0, 0]
    own = products[np.ix_(drivers, drivers)]
    effects = np.linalg.lstsq(own, products[drivers, 0], rcond=1e-10)[0]
    return max(0.0, products[0, 0] - products[drivers, 0] @ effects)


def close_effects(cells: DataFrame) -> DataFrame:
    """(driver, extra_tickets, explained): each driver's effect, and its share of what the others leave unexplained.

    The effect is null if the fit leaves it undetermined, as for a driver that never differs from its levels.
    """
    names = ("tickets", *DRIVERS)
    by_partner, by_month, overall = (Window.partitionBy(*keys) for keys in (["partner_id"], ["month"], [F.lit(0)]))
    rest = [F.col(c) - F.avg(c).over(by_partner) - F.avg(c).over(by_month) + F.avg(c).over(overall) for c in names]
    rest = cells.select(*[value.alias(name) for value, name in zip(rest, names)])
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rest.agg(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).first()
    size = cells.agg(*[F.sum(F.col(c) * F.col(c)) for c in names]).first()
    products = np.zeros((len(names), len(names)))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total or 0.0
    # On one scale, what is left of a driver by rounding alone can be told from a real remainder.
    scale = np.array([np.sqrt(products[i, i]) if products[i, i] > 1e-18 * (size[i] or 0) else 0.0 for i in range(len(names))])
    used = scale > 0
    products = np.where(np.outer(used, used), products, 0.0) / np.outer(np.where(used, scale, 1), np.where(used, scale, 1))
    places = list(range(1, len(names)))
    effects = np.linalg.lstsq(products[1:, 1:], products[1:, 0], rcond=1e-10)[0]
    error, rows = _error(products, places), []
    for i, driver in zip(places, DRIVERS):
        others = [j for j in places if j != i]
        # What is left of the driver itself once the others are known; nothing left means no effect can be told.
        own = np.linalg.lstsq(products[np.ix_(others, others)], products[others, i], rcond=1e-10)[0]
        determined = products[i, i] - products[others, i] @ own > 1e-9
        without = _error(products, others)
        effect = float(effects[i - 1] * scale[0] / scale[i]) if determined else None
        rows.append((driver, effect, float(min(1.0, max(0.0, 1 - error / without))) if without > 1e-12 else 0.0))
    return cells.sparkSession.createDataFrame(rows, "driver string, extra_tickets double, explained double")
