"""The three analyst tables and their building blocks.

* investor summary - one row per investor: who raises the most tickets;
* volume against closes - one row per month x partner cell: when will the
  team be under pressure;
* exploded tags - one row per resolved ticket row per tag: topics.

Aggregations run before joins (partial aggregates on the map side), so the
joins see one row per investor or per cell rather than one per ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions import month_start, space_trim, tag_list
from ticketscope.operators.joins import hot_keys, join_hot_spread, left_join_spread


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def investor_ticket_metrics(resolved: DataFrame) -> DataFrame:
    """Twelve measures per investor over investor-attributed rows (repeats count)."""
    rows = resolved.where(F.col("investor_resolved"))
    return rows.groupBy("investor_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        _count_if(F.col("status") == "open").alias("tickets_open"),
        _count_if(F.col("status") == "pending").alias("tickets_pending"),
        _count_if(F.col("status").isin("resolved", "closed")).alias("tickets_resolved_closed"),
        _count_if(F.col("priority") == "urgent").alias("tickets_urgent"),
        _count_if(F.col("priority") == "high").alias("tickets_high"),
        _count_if(F.col("priority") == "medium").alias("tickets_medium"),
        _count_if(F.col("priority") == "low").alias("tickets_low"),
        F.min("created_at").alias("first_ticket_at"),
        F.max("created_at").alias("last_ticket_at"),
        F.avg(F.when(F.col("is_resolved"), F.col("resolution_hours"))).alias("avg_resolution_hours"),
        F.max("resolution_hours").alias("max_resolution_hours"),
    )


SUMMARY_COUNTS = (
    "total_tickets",
    "tickets_open",
    "tickets_pending",
    "tickets_resolved_closed",
    "tickets_urgent",
    "tickets_high",
    "tickets_medium",
    "tickets_low",
)


def investor_summary(
    investors: DataFrame,
    entities: DataFrame,
    partners: DataFrame,
    managers: DataFrame,
    metrics: DataFrame,
) -> DataFrame:
    """One row per investor whose entity and partner exist, measures zero-filled.

    `is_rm_managed` tests the investor's manager reference, so a dangling
    reference still counts as managed while rm_id and rm_name stay null.
    """
    inv = investors.select(
        "investor_id",
        F.col("full_name").alias("investor_name"),
        F.col("email").alias("investor_email"),
        "country",
        F.col("created_at").alias("investor_registered_at"),
        F.col("entity_id").alias("__entity"),
        "relationship_manager_id",
    )
    ent = entities.select(
        "entity_id", "entity_name", "entity_type", "kyc_status", F.col("partner_id").alias("__partner")
    )
    par = partners.select("partner_id", "partner_name", "partner_type")
    base = inv.join(ent, F.col("__entity") == F.col("entity_id"), "inner").join(
        par, F.col("__partner") == F.col("partner_id"), "inner"
    )
    base = left_join_spread(
        base, managers.select("rm_id", "rm_name"), "relationship_manager_id", "rm_id", ["investor_id"], keep_right_key=True
    )
    m = metrics.withColumnRenamed("investor_id", "__mid")
    full = base.join(m, F.col("investor_id") == F.col("__mid"), "left")
    return full.select(
        "investor_id",
        "investor_name",
        "investor_email",
        "country",
        "investor_registered_at",
        "entity_id",
        "entity_name",
        "entity_type",
        "kyc_status",
        "partner_id",
        "partner_name",
        "partner_type",
        "rm_id",
        "rm_name",
        F.col("relationship_manager_id").isNotNull().alias("is_rm_managed"),
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in SUMMARY_COUNTS],
        "first_ticket_at",
        "last_ticket_at",
        F.round("avg_resolution_hours", 1).alias("avg_resolution_hours"),
        "max_resolution_hours",
        (F.coalesce(F.col("total_tickets"), F.lit(0)) == 0).alias("has_no_tickets"),
    )


TICKET_CELL_MEASURES = (
    "total_tickets",
    "tickets_from_investors",
    "tickets_from_rms",
    "tickets_from_internal",
    "high_or_urgent_tickets",
    "tickets_still_open",
    "avg_resolution_hours",
)

CLOSE_CELL_MEASURES = (
    "closes_in_month",
    "total_aum_closing",
    "earliest_close_date",
    "latest_close_date",
    "upcoming_closes",
    "completed_closes",
    "cancelled_closes",
    "funds_with_closes",
)


def monthly_tickets(resolved: DataFrame) -> DataFrame:
    """Workload per creation month and partner (a null partner is its own cell)."""
    return resolved.groupBy(month_start("created_at").alias("ticket_month"), "partner_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        _count_if(F.col("requester_type") == "investor").alias("tickets_from_investors"),
        _count_if(F.col("requester_type") == "rm").alias("tickets_from_rms"),
        _count_if(F.col("requester_type") == "internal_staff").alias("tickets_from_internal"),
        _count_if(F.col("priority").isin("high", "urgent")).alias("high_or_urgent_tickets"),
        _count_if(F.col("resolved_at").isNull()).alias("tickets_still_open"),
        F.avg(F.when(F.col("resolved_at").isNotNull(), F.col("resolution_hours"))).alias("avg_resolution_hours"),
    )


def distinct_joined(values) -> F.Column:
    """Distinct non-null strings sorted by code point, joined with ' | '; null if none."""
    names = F.array_sort(F.collect_set(values))
    return F.when(F.size(names) > 0, F.array_join(names, " | "))


def monthly_closes(closes: DataFrame) -> DataFrame:
    """Fund-close activity per scheduled month and partner, any status."""
    return closes.groupBy(month_start("scheduled_close_date").alias("close_month"), "partner_id").agg(
        F.count(F.lit(1)).alias("closes_in_month"),
        F.sum("total_committed_aum").cast("long").alias("total_aum_closing"),
        F.min("scheduled_close_date").alias("earliest_close_date"),
        F.max("scheduled_close_date").alias("latest_close_date"),
        _count_if(F.col("close_status") == "upcoming").alias("upcoming_closes"),
        _count_if(F.col("close_status") == "completed").alias("completed_closes"),
        _count_if(F.col("close_status") == "cancelled").alias("cancelled_closes"),
        distinct_joined(F.col("fund_name")).alias("funds_with_closes"),
    )


def month_partner_spine(tickets_cells: DataFrame, close_cells: DataFrame) -> DataFrame:
    """Full outer match of ticket and close cells; a null partner never matches."""
    t = tickets_cells.withColumnRenamed("partner_id", "__tp")
    c = close_cells.withColumnRenamed("partner_id", "__cp")
    cond = (F.col("ticket_month") == F.col("close_month")) & (F.col("__tp") == F.col("__cp"))
    return t.join(c, cond, "full").select(
        F.coalesce("ticket_month", "close_month").alias("month"),
        F.coalesce("__tp", "__cp").alias("partner_id"),
        *TICKET_CELL_MEASURES,
        *CLOSE_CELL_MEASURES,
    )


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast("long"))


def pressure_condition(spine: DataFrame) -> F.Column:
    """Cell tickets above the mean of cells with tickets, or any close in the cell.

    The mean is an uncorrelated scalar subquery over the same spine, so it stays
    inside one plan; a missing mean compares as false, never null.
    """
    mean = spine.where(F.col("total_tickets") > 0).select(F.avg("total_tickets")).scalar()
    above = F.coalesce(_zero("total_tickets") > mean, F.lit(False))
    return above | (_zero("closes_in_month") > 0)


def pressure_flag(spine: DataFrame) -> DataFrame:
    return spine.select(
        "month",
        "partner_id",
        _zero("total_tickets").alias("total_tickets"),
        _zero("closes_in_month").alias("closes_in_month"),
        pressure_condition(spine).alias("is_pressure_month"),
    )


def volume_vs_closes(spine: DataFrame, partners: DataFrame, ordered: bool = True) -> DataFrame:
    """Monthly ticket volume against fund closes per partner, with the pressure flag."""
    par = partners.select(F.col("partner_id").alias("__pid"), "partner_name", "partner_type")
    flagged = spine.withColumn("__pressure", pressure_condition(spine))
    out = flagged.join(par, F.col("partner_id") == F.col("__pid"), "left").select(
        F.col("month").alias("ticket_month"),
        "partner_id",
        "partner_name",
        "partner_type",
        *[_zero(c).alias(c) for c in TICKET_CELL_MEASURES[:-1]],
        F.round("avg_resolution_hours", 1).alias("avg_resolution_hours"),
        _zero("closes_in_month").alias("closes_in_month"),
        _zero("total_aum_closing").alias("total_aum_closing_gbp"),
        "earliest_close_date",
        "latest_close_date",
        _zero("upcoming_closes").alias("upcoming_closes"),
        _zero("completed_closes").alias("completed_closes"),
        _zero("cancelled_closes").alias("cancelled_closes"),
        "funds_with_closes",
        F.col("__pressure").alias("is_pressure_month"),
    )
    if ordered:
        out = out.orderBy(F.col("ticket_month").asc_nulls_last(), F.col("partner_name").asc_nulls_last())
    return out


# Columns of the resolved tickets that the tag table takes.
TAG_COLUMNS = (
    "ticket_id",
    "created_at",
    "status",
    "priority",
    "requester_type",
    "investor_id",
    "rm_id",
    "partner_id",
    "investor_resolved",
    "is_resolved",
    "resolution_hours",
    "tags",
)


def explode_tags(
    resolved: DataFrame, investors: DataFrame, partners: DataFrame, managers: DataFrame
) -> DataFrame:
    """One row per resolved row per comma-separated tag, with context columns.

    Lookups run before the explode, on the narrow resolved rows.  A ticket is raised by an investor or by a
    manager, never both, so both are looked up by one requester key and the rows are shuffled once.  Rows
    without either, and those of a busy one, are spread over many tasks.  `resolved` is read twice, so pass
    a stored table.
    """
    key = ["requester_id", "is_investor"]
    rows = resolved.where(F.col("tags").isNotNull()).select(
        *[c for c in TAG_COLUMNS if c not in ("investor_id", "rm_id")],
        F.coalesce("investor_id", "rm_id").alias("requester_id"),
        F.col("investor_id").isNotNull().alias("is_investor"),
    )
    none = F.lit(None).cast("string")
    inv = investors.select(
        F.col("investor_id").alias("requester_id"), F.lit(True).alias("is_investor"),
        F.col("full_name").alias("investor_name"), "country", none.alias("rm_name"),
    )
    mgr = managers.select(
        F.col("rm_id").alias("requester_id"), F.lit(False).alias("is_investor"),
        none.alias("investor_name"), none.alias("country"), "rm_name",
    )
    par = partners.select(F.col("partner_id").alias("__pid"), "partner_name", "partner_type")
    counted = rows.where(F.col("requester_id").isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    rows = join_hot_spread(rows, inv.unionByName(mgr), key, hot_keys(counted, key), "ticket_id", "left")
    rows = rows.join(par, F.col("partner_id") == F.col("__pid"), "left")
    return rows.select(
        "ticket_id",
        "created_at",
        "status",
        "priority",
        "requester_type",
        F.when(F.col("is_investor"), F.col("requester_id")).alias("investor_id"),
        F.when(~F.col("is_investor"), F.col("requester_id")).alias("rm_id"),
        "partner_id",
        "investor_resolved",
        "is_resolved",
        "resolution_hours",
        F.explode(tag_list("tags")).alias("tag"),
        "investor_name",
        "country",
        "partner_name",
        "partner_type",
        "rm_name",
    )
