"""The model's relational building blocks, each as a job over the source tables.

Every step of the support model is made of a handful of relational operations
(projections, filters, joins, aggregations, scalar functions).  The functions
here run each one on its own, on the real tables and at the place the model
uses it, so each can be checked and timed in isolation.  They are thin by
design: the work is Spark's built-in operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions import hour_boundaries, is_staff_email, month_start, norm, space_trim, split_literal
from ticketscope.operators.labels import first_rule_match
from ticketscope.plans.marts import distinct_joined
from ticketscope.plans.model import SupportModel


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


# ---- projections, filters, predicates ----------------------------------------------


def project(m: SupportModel) -> DataFrame:
    """Managers projected into the shape of a match row: renames, constants, null padding."""
    none = F.lit(None).cast("string")
    return m.managers.select(
        F.col("email").alias("requester_email"),
        F.lit("rm").alias("requester_type"),
        none.alias("investor_id"),
        none.alias("relationship_manager_id"),
        none.alias("entity_id"),
        "partner_id",
        "rm_id",
        F.lit(False).alias("investor_resolved"),
        F.lit(False).alias("is_ambiguous_match"),
    )


SLOW_HOURS = 72


def slow_or_urgent(tickets: DataFrame) -> DataFrame:
    """Investors' tickets that took over SLOW_HOURS, and urgent ones.  A null passes no comparison."""
    slow = (F.col("investor_resolved") == F.lit(True)) & (F.col("resolution_hours") > SLOW_HOURS)
    return tickets.where(slow | (F.col("priority") == "urgent"))


def filter_compare(m: SupportModel) -> DataFrame:
    """Resolved rows that were slow or urgent (comparisons joined by AND and OR)."""
    return slow_or_urgent(m.resolved_faithful)


def filter_null(m: SupportModel) -> DataFrame:
    """Tickets with their resolution flag: resolved_at is not null, and label presence."""
    return m.tickets.select(
        "ticket_id",
        F.col("resolved_at").isNotNull().alias("is_resolved"),
        F.col("partner_label").isNull().alias("has_no_label"),
    )


def filter_in(m: SupportModel) -> DataFrame:
    """Staged ticket rows whose priority is high or urgent, or whose status is closed out."""
    return m.tickets.where(
        F.col("priority").isin("high", "urgent") | F.col("status").isin("resolved", "closed")
    ).select("ticket_id", "status", "priority")


def filter_like(m: SupportModel) -> DataFrame:
    """Ticket rows raised from a staff domain (suffix match on the normalised email)."""
    staff = F.coalesce(is_staff_email(F.col("requester_email"), m.staff_domains), F.lit(False))
    return m.tickets.where(staff).select("ticket_id", "requester_email")


def case_when(m: SupportModel) -> DataFrame:
    """Each distinct label with the canonical name of the first rule that fires."""
    return (
        m.tickets.where(F.col("partner_label").isNotNull())
        .select("partner_label")
        .distinct()
        .select("partner_label", first_rule_match(F.col("partner_label"), m.label_rules).alias("canonical_partner_name"))
    )


def scalar_subquery(m: SupportModel) -> DataFrame:
    """Month x partner cells whose ticket count is above the mean of cells with tickets."""
    spine = m.spine
    mean = spine.where(F.col("total_tickets") > 0).select(F.avg("total_tickets")).scalar()
    return spine.where(F.col("total_tickets") > mean).select("month", "partner_id", "total_tickets")


# ---- joins ---------------------------------------------------------------------------


def join_inner(m: SupportModel) -> DataFrame:
    """Investors with their entity and the entity's partner (both must exist)."""
    ent = m.entities.select(F.col("entity_id").alias("__e"), F.col("partner_id").alias("__p"), "entity_name")
    par = m.partners.select("partner_id", "partner_name")
    return (
        m.investors.join(ent, F.col("entity_id") == F.col("__e"), "inner")
        .join(par, F.col("__p") == F.col("partner_id"), "inner")
        .select("investor_id", "entity_id", "entity_name", "partner_id", "partner_name")
    )


def join_left(m: SupportModel) -> DataFrame:
    """Every investor with the name of their relationship manager, if any."""
    mgr = m.managers.select(F.col("rm_id").alias("__r"), "rm_name")
    return m.investors.join(mgr, F.col("relationship_manager_id") == F.col("__r"), "left").select(
        "investor_id", "relationship_manager_id", "rm_name"
    )


def join_anti(m: SupportModel) -> DataFrame:
    """Ticket rows whose email belongs to no investor and no manager."""
    inv = m.investors.where(F.col("email").isNotNull()).select(F.col("email").alias("__e"))
    mgr = m.managers.where(F.col("email").isNotNull()).select(F.col("email").alias("__e"))
    rows = m.tickets.where(F.col("requester_email").isNotNull())
    return (
        rows.join(inv, F.col("requester_email") == F.col("__e"), "left_anti")
        .join(mgr, F.col("requester_email") == F.col("__e"), "left_anti")
        .select("ticket_id", "requester_email")
    )


def join_unnest(m: SupportModel) -> DataFrame:
    """One row per ticket row per raw comma-separated tag piece (null tags give none)."""
    return m.tickets.select("ticket_id", F.explode(split_literal("tags", ",")).alias("tag"))


# ---- aggregations ----------------------------------------------------------------------


def avg_filtered(m: SupportModel) -> DataFrame:
    """Mean resolution hours per partner over resolved rows only (null if none)."""
    return m.resolved_faithful.groupBy("partner_id").agg(
        F.avg(F.when(F.col("is_resolved"), F.col("resolution_hours"))).alias("avg_resolution_hours")
    )


def min_max(m: SupportModel) -> DataFrame:
    """First and last ticket, and longest resolution, per partner."""
    return m.resolved_faithful.groupBy("partner_id").agg(
        F.min("created_at").alias("first_ticket_at"),
        F.max("created_at").alias("last_ticket_at"),
        F.max("resolution_hours").alias("max_resolution_hours"),
    )


def group_sum(m: SupportModel) -> DataFrame:
    """Committed capital per partner, nulls ignored (null when all are null)."""
    return m.closes.groupBy("partner_id").agg(F.sum("total_committed_aum").cast("long").alias("total_aum"))


def distinct_rows(m: SupportModel) -> DataFrame:
    """The export with exact repeated rows removed."""
    return m.sources.tickets.distinct()


def string_agg_distinct(m: SupportModel) -> DataFrame:
    """Distinct fund names per partner, sorted and joined with ' | '."""
    return m.closes.groupBy("partner_id").agg(distinct_joined(F.col("fund_name")).alias("funds"))


def union_all(m: SupportModel) -> DataFrame:
    """The four kinds of match rows stacked into one bag, per ticket row."""
    r = m.resolver
    cols = ["ticket_id", "requester_type", "investor_id", "relationship_manager_id", "entity_id",
            "partner_id", "rm_id", "investor_resolved", "is_ambiguous_match"]
    sigs = r.store(r.signatures(), "signatures")
    return r.attach(m.tickets, r.signature_matches(sigs), sigs).select(*cols)


# ---- scalar functions ------------------------------------------------------------------


def trim_text(m: SupportModel) -> DataFrame:
    return m.sources.tickets.select("ticket_id", space_trim("requester_name").alias("requester_name"))


def lower_text(m: SupportModel) -> DataFrame:
    return m.sources.tickets.select("ticket_id", norm("requester_email").alias("requester_email"))


def split_text(m: SupportModel) -> DataFrame:
    return m.sources.tickets.select("ticket_id", split_literal("tags", ",").alias("tag_pieces"))


def cast_temporal(m: SupportModel) -> DataFrame:
    return m.sources.closes.select(
        "close_id", F.col("scheduled_close_date").cast("date").alias("scheduled_close_date")
    )


def truncate_month(m: SupportModel) -> DataFrame:
    return m.tickets.select("ticket_id", month_start("created_at").alias("ticket_month"))


def hour_difference(m: SupportModel) -> DataFrame:
    return m.tickets.select("ticket_id", hour_boundaries("created_at", "resolved_at").alias("resolution_hours"))


def round_number(m: SupportModel) -> DataFrame:
    """Mean resolution hours per partner rounded to one place, halves away from zero."""
    return avg_filtered(m).select("partner_id", F.round("avg_resolution_hours", 1).alias("avg_resolution_hours"))


def coalesce_default(m: SupportModel) -> DataFrame:
    """Every investor with a zero-filled count of attributed ticket rows."""
    counts = m.investor_metrics.select(F.col("investor_id").alias("__i"), "total_tickets")
    return m.investors.join(counts, F.col("investor_id") == F.col("__i"), "left").select(
        "investor_id", F.coalesce(F.col("total_tickets"), F.lit(0).cast("long")).alias("total_tickets")
    )
