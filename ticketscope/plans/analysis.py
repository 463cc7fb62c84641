"""Analyst queries over the model's tables.

Each function takes the DataFrames it reads and returns a DataFrame.  Most are
aggregations of a mart; a few join two small aggregates.  None collects data to
the driver; the only global values (means, totals) are scalar subqueries that
Spark evaluates inside the same plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions import (
    date_lit,
    days_between,
    email_domain,
    iso_weekday,
    month_start,
    next_month_start,
    tag_list,
)
from ticketscope.operators.labels import first_rule_match
from ticketscope.sources.readers import LabelRule

AS_OF = dt.date(2026, 7, 1)


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _ratio(num, den) -> F.Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top `k` rows by `order` with rank 1..k; the sort is a bounded top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---- investor summary --------------------------------------------------------


def top_investors(summary: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("total_tickets").desc(), F.col("investor_id").asc()]
    return _ranked(summary, order, k).select(
        "rank", "investor_id", "investor_name", "partner_name", "total_tickets", "tickets_urgent", "avg_resolution_hours"
    )


def investor_patterns(summary: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    s = summary.where(F.col("total_tickets") > 0)
    total = F.col("total_tickets")
    return s.select(
        "investor_id",
        "total_tickets",
        _ratio(F.col("tickets_urgent"), total).alias("urgent_share"),
        _ratio(F.col("tickets_high"), total).alias("high_share"),
        _ratio(F.col("tickets_medium"), total).alias("medium_share"),
        _ratio(F.col("tickets_low"), total).alias("low_share"),
        "avg_resolution_hours",
        "max_resolution_hours",
        days_between(F.col("last_ticket_at"), date_lit(as_of)).alias("days_since_last_ticket"),
        days_between("first_ticket_at", "last_ticket_at").alias("active_days"),
    )


def _investor_groups(summary: DataFrame, key: str) -> DataFrame:
    return summary.groupBy(key).agg(
        F.count(F.lit(1)).alias("investors"),
        _count_if(F.col("total_tickets") > 0).alias("investors_with_tickets"),
        F.sum("total_tickets").cast("long").alias("total_tickets"),
    ).withColumn("tickets_per_investor", _ratio(F.col("total_tickets"), F.col("investors")))


def tickets_by_kyc(summary: DataFrame) -> DataFrame:
    return _investor_groups(summary, "kyc_status")


def tickets_by_rm_managed(summary: DataFrame) -> DataFrame:
    return _investor_groups(summary, "is_rm_managed")


def tickets_by_country(summary: DataFrame) -> DataFrame:
    return _investor_groups(summary, "country")


def tickets_per_investor_by_partner(summary: DataFrame) -> DataFrame:
    return (
        summary.groupBy("partner_id")
        .agg(
            F.first("partner_name").alias("partner_name"),
            F.count(F.lit(1)).alias("investors"),
            _count_if(F.col("total_tickets") > 0).alias("investors_with_tickets"),
            F.sum("total_tickets").cast("long").alias("total_tickets"),
            _count_if(F.col("is_rm_managed")).alias("__managed"),
        )
        .select(
            "partner_id",
            "partner_name",
            "investors",
            "investors_with_tickets",
            "total_tickets",
            _ratio(F.col("total_tickets"), F.col("investors")).alias("tickets_per_investor"),
            _ratio(F.col("__managed"), F.col("investors")).alias("rm_managed_share"),
        )
    )


def registration_to_first_ticket(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("total_tickets") > 0).select(
        "investor_id",
        month_start("investor_registered_at").alias("registered_month"),
        days_between("investor_registered_at", "first_ticket_at").alias("days_to_first_ticket"),
        "total_tickets",
    )


# ---- volume against closes ---------------------------------------------------


def pressure_months(volume: DataFrame) -> DataFrame:
    return volume.where(F.col("is_pressure_month")).select(
        "ticket_month",
        "partner_id",
        "partner_name",
        "total_tickets",
        "closes_in_month",
        "upcoming_closes",
        "cancelled_closes",
        "total_aum_closing_gbp",
    )


def top_capital_closes(volume: DataFrame, k: int = 10) -> DataFrame:
    order = [
        F.col("total_aum_closing_gbp").desc(),
        F.col("ticket_month").asc(),
        F.col("partner_id").asc_nulls_last(),
        F.col("total_tickets").asc(),
    ]
    return _ranked(volume, order, k).select(
        "rank", "ticket_month", "partner_id", "partner_name", "total_aum_closing_gbp", "closes_in_month", "total_tickets"
    )


def cancellations_vs_tickets(volume: DataFrame) -> DataFrame:
    return volume.groupBy("cancelled_closes").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("total_tickets").alias("avg_total_tickets"),
        F.avg("high_or_urgent_tickets").alias("avg_high_or_urgent"),
        _count_if(F.col("is_pressure_month")).alias("pressure_cells"),
    )


def partner_volume_anomalies(volume: DataFrame, threshold_sd: float = 2.0) -> DataFrame:
    """Cells whose tickets exceed the partner's own mean by more than 2 population SDs."""
    cells = volume.where(F.col("partner_id").isNotNull())
    stats = cells.groupBy("partner_id").agg(
        F.avg("total_tickets").alias("partner_mean"), F.stddev_pop("total_tickets").alias("partner_sd")
    ).withColumnRenamed("partner_id", "__pid")
    joined = cells.join(stats, F.col("partner_id") == F.col("__pid"), "inner")
    hit = (F.col("partner_sd") > 0) & (F.col("total_tickets") > F.col("partner_mean") + threshold_sd * F.col("partner_sd"))
    return joined.where(hit).select(
        "ticket_month",
        "partner_id",
        "total_tickets",
        "partner_mean",
        "partner_sd",
        ((F.col("total_tickets") - F.col("partner_mean")) / F.col("partner_sd")).alias("z"),
        "closes_in_month",
    )


def pressure_score(volume: DataFrame, weights: Sequence[float] = (0.4, 0.3, 0.3)) -> DataFrame:
    """Weighted 0-1 score from relative volume, upcoming closes and capital closing.

    Each signal is min-max scaled over all cells (0 when constant).  The global
    mean, minima and maxima are scalar subqueries of the same (small) table.
    """
    w_vol, w_up, w_aum = weights
    mean = volume.where(F.col("total_tickets") > 0).select(F.avg("total_tickets")).scalar()
    vol = F.coalesce(F.try_divide(F.col("total_tickets").cast("double"), mean), F.lit(0.0))
    signals = volume.select(
        "ticket_month",
        "partner_id",
        "is_pressure_month",
        vol.alias("__vol"),
        F.col("upcoming_closes").cast("double").alias("__up"),
        F.col("total_aum_closing_gbp").cast("double").alias("__aum"),
    )

    def scaled(c: str) -> F.Column:
        lo = signals.select(F.min(c)).scalar()
        hi = signals.select(F.max(c)).scalar()
        return F.coalesce(F.when(hi > lo, (F.col(c) - lo) / (hi - lo)), F.lit(0.0))

    out = signals.select(
        "ticket_month",
        "partner_id",
        scaled("__vol").alias("volume_scaled"),
        scaled("__up").alias("upcoming_scaled"),
        scaled("__aum").alias("aum_scaled"),
        "is_pressure_month",
    )
    score = w_vol * F.col("volume_scaled") + w_up * F.col("upcoming_scaled") + w_aum * F.col("aum_scaled")
    return out.select(
        "ticket_month", "partner_id", "volume_scaled", "upcoming_scaled", "aum_scaled",
        score.alias("pressure_score"), "is_pressure_month",
    )


def monthly_workload(volume: DataFrame) -> DataFrame:
    months = volume.groupBy("ticket_month").agg(
        F.sum("total_tickets").cast("long").alias("total_tickets"),
        F.sum("high_or_urgent_tickets").cast("long").alias("high_or_urgent_tickets"),
        F.sum("closes_in_month").cast("long").alias("closes_in_month"),
        F.sum("upcoming_closes").cast("long").alias("upcoming_closes"),
        F.sum("total_aum_closing_gbp").cast("long").alias("total_aum_closing_gbp"),
        _count_if(F.col("is_pressure_month")).alias("pressure_cells"),
    )
    mean = months.where(F.col("total_tickets") > 0).select(F.avg("total_tickets")).scalar()
    return months.withColumn("above_average", F.coalesce(F.col("total_tickets") > mean, F.lit(False)))


# ---- tags ----------------------------------------------------------------------


def tag_frequency(tags: DataFrame) -> DataFrame:
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("tag_rows"), F.count_distinct("ticket_id").alias("tickets")
    )


def tag_trend(tags: DataFrame) -> DataFrame:
    return tags.groupBy(month_start("created_at").alias("month"), "tag").agg(
        F.count(F.lit(1)).alias("tag_rows"), F.count_distinct("ticket_id").alias("tickets")
    )


def investor_topics(tags: DataFrame, summary: DataFrame) -> DataFrame:
    """Tag counts per investor in the summary; aggregated before the join."""
    per = (
        tags.where(F.col("investor_resolved"))
        .groupBy("investor_id", "tag")
        .agg(F.count(F.lit(1)).alias("tag_rows"), F.count_distinct("ticket_id").alias("tickets"))
    )
    names = summary.select(F.col("investor_id").alias("__iid"), "investor_name")
    return per.join(names, F.col("investor_id") == F.col("__iid"), "inner").select(
        "investor_id", "investor_name", "tag", "tag_rows", "tickets"
    )


def ticket_tag_set(tags_col) -> F.Column:
    """Distinct non-empty trimmed tags of a ticket, sorted by code point."""
    return F.array_sort(F.array_distinct(F.filter(tag_list(tags_col), lambda t: t != F.lit(""))))


def tag_pairs(resolved_one: DataFrame) -> DataFrame:
    """Tickets per unordered pair of co-occurring tags (tag_a < tag_b).

    Pairs are formed inside each ticket's own small tag set with array
    functions, then counted with a partial aggregate.
    """
    sets = resolved_one.where(F.col("tags").isNotNull()).select(ticket_tag_set(F.col("tags")).alias("s"))
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("s"),
                    lambda a, i: F.transform(
                        F.slice(F.col("s"), i + 2, F.greatest(F.size(F.col("s")) - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("tickets"))


# ---- resolved tickets ---------------------------------------------------------


def unmatched_tickets(resolved_one: DataFrame, investors: DataFrame) -> DataFrame:
    unresolved = resolved_one.where(F.col("requester_type") == "unresolved").select(
        "ticket_id", "requester_email", "requester_name"
    )
    known = investors.where(F.col("email").isNotNull()).select(F.col("email").alias("__e")).distinct()
    flagged = unresolved.join(known, F.col("requester_email") == F.col("__e"), "left")
    reason = (
        F.when(F.col("requester_email").isNull(), F.lit("null_email"))
        .when(F.col("__e").isNotNull(), F.lit("investor_entity_missing"))
        .otherwise(F.lit("no_name_match"))
    )
    return flagged.select("ticket_id", "requester_email", "requester_name", reason.alias("reason"))


def partner_summary(resolved: DataFrame, partners: DataFrame) -> DataFrame:
    """Whole workload per partner, all requester types; a null-partner row if any."""
    agg = resolved.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        _count_if(F.col("requester_type") == "investor").alias("tickets_from_investors"),
        _count_if(F.col("requester_type") == "rm").alias("tickets_from_rms"),
        _count_if(F.col("requester_type") == "internal_staff").alias("tickets_from_internal"),
        _count_if(F.col("requester_type") == "personal_email_investor_match").alias("tickets_name_matched"),
        _count_if(F.col("priority").isin("high", "urgent")).alias("high_or_urgent_tickets"),
        _count_if(F.col("resolved_at").isNull()).alias("tickets_still_open"),
        F.avg(F.when(F.col("resolved_at").isNotNull(), F.col("resolution_hours"))).alias("__avg"),
    ).withColumnRenamed("partner_id", "__apid")
    par = partners.select("partner_id", "partner_name", "partner_type")
    joined = par.join(agg, F.col("partner_id") == F.col("__apid"), "full")
    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)

    return joined.select(
        F.coalesce("partner_id", "__apid").alias("partner_id"),
        "partner_name",
        "partner_type",
        zero("total_tickets"),
        zero("tickets_from_investors"),
        zero("tickets_from_rms"),
        zero("tickets_from_internal"),
        zero("tickets_name_matched"),
        zero("high_or_urgent_tickets"),
        zero("tickets_still_open"),
        F.round("__avg", 1).alias("avg_resolution_hours"),
    )


def manager_ticket_summary(
    managers: DataFrame, resolved: DataFrame, investors: DataFrame, summary: DataFrame
) -> DataFrame:
    raised = resolved.where(F.col("rm_id").isNotNull()).groupBy(F.col("rm_id").alias("__r1")).agg(
        F.count(F.lit(1)).alias("tickets_raised")
    )
    book = investors.where(F.col("relationship_manager_id").isNotNull()).groupBy(
        F.col("relationship_manager_id").alias("__r2")
    ).agg(F.count(F.lit(1)).alias("book_investors"))
    book_t = summary.where(F.col("rm_id").isNotNull()).groupBy(F.col("rm_id").alias("__r3")).agg(
        F.sum("total_tickets").cast("long").alias("book_tickets")
    )
    out = (
        managers.select("rm_id", "rm_name", "partner_id")
        .join(raised, F.col("rm_id") == F.col("__r1"), "left")
        .join(book, F.col("rm_id") == F.col("__r2"), "left")
        .join(book_t, F.col("rm_id") == F.col("__r3"), "left")
    )
    bi = F.coalesce(F.col("book_investors"), F.lit(0).cast("long"))
    bt = F.coalesce(F.col("book_tickets"), F.lit(0).cast("long"))
    return out.select(
        "rm_id",
        "rm_name",
        "partner_id",
        F.coalesce(F.col("tickets_raised"), F.lit(0).cast("long")).alias("tickets_raised"),
        bi.alias("book_investors"),
        bt.alias("book_tickets"),
        F.when(bi > 0, bt.cast("double") / bi).alias("book_tickets_per_investor"),
    )


def open_backlog_by_month(resolved_one: DataFrame) -> DataFrame:
    """Opened, resolved and open-at-month-end counts for every month in the span.

    A ticket is in the backlog at the end of month m when it was created before
    the next month starts and not resolved before then; so it leaves the
    backlog in the month of greatest(created_at, resolved_at).  Cumulative
    sums over the (small) month series replace any per-ticket range join.
    """
    t = resolved_one.select("created_at", "resolved_at")
    created = t.groupBy(month_start("created_at").alias("m")).agg(F.count(F.lit(1)).alias("opened"))
    resolved = t.where(F.col("resolved_at").isNotNull()).groupBy(month_start("resolved_at").alias("m")).agg(
        F.count(F.lit(1)).alias("resolved")
    )
    leaving = t.where(F.col("resolved_at").isNotNull()).groupBy(
        month_start(F.greatest("created_at", "resolved_at")).alias("m")
    ).agg(F.count(F.lit(1)).alias("left_backlog"))
    span = t.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    months = span.select(
        F.explode(
            F.sequence(F.trunc(F.to_date("lo"), "month"), F.trunc(F.to_date("hi"), "month"), F.expr("interval 1 month"))
        ).alias("d")
    ).select(F.col("d").cast("timestamp_ntz").alias("month"))
    joined = (
        months.join(created.withColumnRenamed("m", "month"), "month", "left")
        .join(resolved.withColumnRenamed("m", "month"), "month", "left")
        .join(leaving.withColumnRenamed("m", "month"), "month", "left")
        .na.fill(0, ["opened", "resolved", "left_backlog"])
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "month",
        F.col("opened").cast("long").alias("opened"),
        F.col("resolved").cast("long").alias("resolved"),
        (F.sum("opened").over(w) - F.sum("left_backlog").over(w)).cast("long").alias("backlog"),
    )


def tickets_around_closes(closes: DataFrame, resolved_one: DataFrame, window_days: int = 14) -> DataFrame:
    """Tickets of the close's partner in the days before and from each close.

    Tickets are first reduced to counts per partner and day.  The days with closes join them, and a window
    over each partner's days adds up the counts around each, so a close is never expanded to the days around it.
    """
    c = closes.where(F.col("partner_id").isNotNull()).select(
        "close_id", "partner_id", "scheduled_close_date", "close_status"
    )
    daily = (
        resolved_one.where(F.col("partner_id").isNotNull())
        .groupBy("partner_id", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    close_days = c.select("partner_id", F.col("scheduled_close_date").alias("day"), F.lit(0).cast("long").alias("tickets"))
    days = daily.unionByName(close_days).groupBy("partner_id", "day").agg(F.sum("tickets").alias("tickets"))
    in_time = Window.partitionBy("partner_id").orderBy(F.unix_date("day"))
    around = days.select(
        F.col("partner_id").alias("__p"),
        F.col("day").alias("__d"),
        F.sum("tickets").over(in_time.rangeBetween(-window_days, -1)).alias("tickets_before"),
        F.sum("tickets").over(in_time.rangeBetween(0, window_days)).alias("tickets_on_or_after"),
    )
    none = F.lit(0).cast("long")
    return c.join(around, (F.col("partner_id") == F.col("__p")) & (F.col("scheduled_close_date") == F.col("__d")), "left").select(
        "close_id",
        "partner_id",
        "scheduled_close_date",
        "close_status",
        F.coalesce("tickets_before", none).alias("tickets_before"),
        F.coalesce("tickets_on_or_after", none).alias("tickets_on_or_after"),
    )


def upcoming_close_calendar(closes: DataFrame, partners: DataFrame, as_of: dt.date = AS_OF, months: int = 6) -> DataFrame:
    start = date_lit(as_of)
    end = F.add_months(start, months)
    c = closes.where(
        (F.col("close_status") == "upcoming")
        & (F.col("scheduled_close_date") >= start)
        & (F.col("scheduled_close_date") < end)
    )
    agg = c.groupBy(month_start("scheduled_close_date").alias("close_month"), "partner_id").agg(
        F.count(F.lit(1)).alias("closes"),
        F.coalesce(F.sum("total_committed_aum"), F.lit(0)).cast("long").alias("aum"),
        F.count_distinct("fund_id").alias("funds"),
    )
    par = partners.select(F.col("partner_id").alias("__pid"), "partner_name")
    return agg.join(par, F.col("partner_id") == F.col("__pid"), "left").select(
        "close_month", "partner_id", "partner_name", "closes", "aum", "funds"
    )


def weekday_hour_load(resolved_one: DataFrame) -> DataFrame:
    cells = resolved_one.groupBy(
        iso_weekday("created_at").cast("int").alias("weekday"), F.hour("created_at").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        _count_if(F.col("priority").isin("high", "urgent")).alias("high_or_urgent"),
    )
    total = resolved_one.select(F.count(F.lit(1))).scalar()
    return cells.withColumn("share", F.col("tickets").cast("double") / total)


def resolution_time_quantiles(resolved_one: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50/p90/p99 of resolution hours per partner with a mergeable quantile sketch.

    With accuracy 10,000 the sketch's rank error is at most n/10,000, well
    inside one percent of each group.
    """
    q = F.percentile_approx("resolution_hours", [0.5, 0.9, 0.99], accuracy)
    agg = resolved_one.where(F.col("resolution_hours").isNotNull()).groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")
    )
    return agg.select(
        "partner_id",
        "n",
        F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"),
        F.col("__q")[2].cast("long").alias("p99"),
    )


def distinct_requesters_by_month(staged_tickets: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct requester emails per month."""
    return staged_tickets.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("requester_email", rsd).cast("double").alias("requesters"),
    )


def heavy_requesters(staged_tickets: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Emails raising at least `min_share` of all ticket rows.

    Counted exactly with a partial (map-side) aggregate, so a hot mailbox costs
    one counter per task; the threshold is a scalar subquery of the row total.
    """
    total = staged_tickets.select(F.count(F.lit(1))).scalar()
    counts = staged_tickets.where(F.col("requester_email").isNotNull()).groupBy("requester_email").agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    return counts.where(F.col("est_rows") >= F.lit(min_share) * total)


def requester_domains(staged_tickets: DataFrame, staff_domains: Sequence[str]) -> DataFrame:
    dom = email_domain("requester_email")
    staff = list(staff_domains)
    agg = staged_tickets.groupBy(dom.alias("domain")).agg(
        F.count(F.lit(1)).alias("ticket_rows"),
        F.count_distinct("requester_email").alias("distinct_emails"),
        F.count_distinct("ticket_id").alias("distinct_tickets"),
    )
    is_staff = F.col("domain").isin(*staff) if staff else F.lit(False)
    return agg.withColumn("is_staff_domain", F.coalesce(is_staff, F.lit(False)))


def label_rule_hits(staged_tickets: DataFrame, rules_df: DataFrame, rules: Sequence[LabelRule]) -> DataFrame:
    """How often each rule fires first, how often it could fire, and shadowed rules.

    Work is per distinct label: each label carries its ticket-row count, the
    list of rules whose keyword it contains and the first of them.
    """
    labels = staged_tickets.where(F.col("partner_label").isNotNull()).groupBy("partner_label").agg(
        F.count(F.lit(1)).alias("rows")
    )
    hits = F.array_compact(
        F.array(*[F.when(F.col("partner_label").contains(F.lit(r.keyword)), F.lit(r.rule_order)) for r in rules])
    ) if rules else F.array().cast("array<int>")
    per_label = labels.select(
        "rows", hits.alias("hits"), first_rule_match(F.col("partner_label"), rules, "rule_order").alias("first")
    )
    anyhit = per_label.select(F.explode("hits").alias("__o")).groupBy("__o").agg(
        F.count(F.lit(1)).alias("labels_any")
    )
    first = per_label.where(F.col("first").isNotNull()).groupBy(F.col("first").alias("__f")).agg(
        F.count(F.lit(1)).alias("labels_first"), F.sum("rows").cast("long").alias("ticket_rows_first")
    )
    out = (
        rules_df.select("rule_order", "keyword", "canonical_name")
        .join(anyhit, F.col("rule_order") == F.col("__o"), "left")
        .join(first, F.col("rule_order") == F.col("__f"), "left")
    )
    la = F.coalesce(F.col("labels_any"), F.lit(0).cast("long"))
    lf = F.coalesce(F.col("labels_first"), F.lit(0).cast("long"))
    return out.select(
        "rule_order",
        "keyword",
        "canonical_name",
        la.alias("labels_any"),
        lf.alias("labels_first"),
        F.coalesce(F.col("ticket_rows_first"), F.lit(0).cast("long")).alias("ticket_rows_first"),
        ((la > 0) & (lf == 0)).alias("shadowed"),
    )


def partner_capital_ranking(closes: DataFrame, partners: DataFrame) -> DataFrame:
    """Partners by the capital of all their fund closes, the largest first."""
    capital = F.coalesce("total_committed_aum", F.lit(0)).cast("long")

    def of(status: str):
        return F.sum(F.when(F.col("close_status") == status, capital).otherwise(0)).alias(f"{status}_aum_gbp")

    totals = closes.where(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("closes"), F.sum(capital).alias("total_aum_gbp"),
        of("upcoming"), of("completed"), of("cancelled"),
    )
    named = partners.select(F.col("partner_id").alias("__pid"), "partner_name", "partner_type")
    # One row per partner, so the single ordering is small.
    rank = F.row_number().over(Window.orderBy(F.col("total_aum_gbp").desc(), "partner_id"))
    return totals.join(named, F.col("partner_id") == F.col("__pid"), "left").select(
        rank.alias("rank"), "partner_id", "partner_name", "partner_type", "closes",
        "total_aum_gbp", "upcoming_aum_gbp", "completed_aum_gbp", "cancelled_aum_gbp",
    )


def resolution_sla(resolved_one: DataFrame) -> DataFrame:
    """Share of tickets resolved within one, three and seven days, per creation month and partner."""

    def within(hours: int):
        met = F.sum(F.when(F.col("resolution_hours") <= hours, 1).otherwise(0))
        return (met / F.count(F.lit(1))).alias(f"share_{hours}h")

    return resolved_one.groupBy(month_start("created_at").alias("month"), "partner_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count("resolved_at").alias("resolved_tickets"),
        within(24), within(72), within(168),
    )
