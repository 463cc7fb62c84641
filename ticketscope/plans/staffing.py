"""The support team's side: what each agent handles, and how many agents the coming months need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions import month_start, space_trim
from ticketscope.plans.analysis import AS_OF
from ticketscope.plans.forecast import close_schedule, forecast_volume


def agent_workload_by_month(tickets: DataFrame, assignments: DataFrame, agents: DataFrame) -> DataFrame:
    """Tickets received, resolved and still held at month end per agent; a null agent is the queue.

    `tickets` has one row per ticket.  Each assignment holds its ticket until the next one, and the queue
    holds it before the first.  Such a holding becomes at most four monthly events (received, resolved,
    entering and leaving the backlog), and running sums over agents and months give the backlog.
    """
    times = tickets.select("ticket_id", "created_at", "resolved_at")
    in_queue = times.select(
        "ticket_id", F.lit(None).cast("string").alias("agent_id"), F.lit(None).cast("timestamp_ntz").alias("assigned_at")
    )
    given = assignments.select("ticket_id", "agent_id", "assigned_at").distinct()
    in_time = Window.partitionBy("ticket_id").orderBy(F.col("assigned_at").asc_nulls_first())
    since, until, resolved_at = F.col("assigned_at"), F.col("until"), F.col("resolved_at")
    held = in_queue.unionByName(given).withColumn("until", F.lead("assigned_at").over(in_time)).join(times, "ticket_id")

    def event(month, received=0, resolved=0, backlog=0):
        counts = {"received": received, "resolved": resolved, "backlog": backlog}
        return F.struct(month.alias("month"), *[F.lit(n).cast("long").alias(name) for name, n in counts.items()])

    solved = resolved_at.isNotNull() & (since.isNull() | (since < resolved_at)) & (until.isNull() | (resolved_at <= until))
    enters = month_start(F.greatest("created_at", "assigned_at"))
    leaves = month_start(F.least("until", "resolved_at"))
    waits = leaves.isNull() | (enters < leaves)
    events = F.array(
        F.when(since.isNotNull(), event(month_start(since), received=1)),
        F.when(solved, event(month_start(resolved_at), resolved=1)),
        F.when(waits, event(enters, backlog=1)),
        F.when(waits & leaves.isNotNull(), event(leaves, backlog=-1)),
    )
    counts = ["received", "resolved", "backlog"]
    monthly = (
        held.select("agent_id", F.explode(F.array_compact(events)).alias("e"))
        .groupBy("agent_id", "e.month")
        .agg(*[F.sum(f"e.{c}").alias(c) for c in counts])
    )
    span = times.agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    months = span.select(
        F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
        .cast("array<timestamp_ntz>")
        .alias("months")
    ).scalar()
    every_month = monthly.select("agent_id").distinct().select(
        "agent_id", F.explode(months).alias("month"), *[F.lit(0).cast("long").alias(c) for c in counts], F.lit(True).alias("inside")
    )
    cells = (
        monthly.withColumn("inside", F.lit(False))
        .unionByName(every_month)
        .groupBy("agent_id", "month")
        .agg(*[F.sum(c).alias(c) for c in counts], F.max("inside").alias("inside"))
        .withColumn("backlog", F.sum("backlog").over(Window.partitionBy("agent_id").orderBy("month")))
        .where(F.col("inside") & (F.greatest(*counts) > 0))
    )
    names = agents.select("agent_id", space_trim("name").alias("agent_name"), "team")
    return cells.join(names, "agent_id", "left").select("month", "agent_id", "agent_name", "team", *counts)


def staffing_plan(
    volume: DataFrame, closes: DataFrame, assignments: DataFrame, start: dt.date = AS_OF, months: int = 6
) -> DataFrame:
    """Expected tickets, scheduled closes and agents needed in the `months` months from `start`.

    `volume` has the tickets of each month, with a null partner_id: all tickets are one series.  The agents
    needed keep the load per agent of the `months` months before `start`.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    since = F.add_months(F.lit(start), -months).cast("timestamp_ntz")
    all_closes = closes.withColumn("partner_id", F.lit(None).cast("string"))
    one_series = volume.sparkSession.range(1).select(F.lit(None).cast("string").alias("partner_id"))
    expected = forecast_volume(volume, close_schedule(all_closes), one_series, start, months)
    upcoming = (
        closes.where(F.col("close_status") == "upcoming")
        .groupBy(month_start("scheduled_close_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("closes"), F.sum("total_committed_aum").cast("long").alias("aum"))
    )
    tickets = volume.where((F.col("month") >= since) & (F.col("month") < begin)).select(F.coalesce(F.sum("tickets"), F.lit(0)))
    agent_months = (
        assignments.where(F.col("agent_id").isNotNull() & (F.col("assigned_at") >= since) & (F.col("assigned_at") < begin))
        .select("agent_id", month_start("assigned_at"))
        .distinct()
        .select(F.count(F.lit(1)))
    )
    load = F.try_divide(tickets.scalar().cast("double"), agent_months.scalar())
    return (
        expected.select(F.col("forecast_month").alias("month"), F.col("expected_tickets"))
        .join(upcoming, "month", "left")
        .na.fill(0, ["closes", "aum"])
        .withColumn("tickets_per_agent", load)
        .withColumn("agents_needed", F.ceil(F.try_divide("expected_tickets", "tickets_per_agent")))
        .select("month", "expected_tickets", "closes", "aum", "tickets_per_agent", "agents_needed")
    )
