"""Investor segments and the staffing plan, which no SQL statement can state."""

import datetime as dt
import math

import pytest

import helpers
from ticketscope import jobs
from ticketscope.plans import staffing


def test_investors_are_nearest_to_their_own_segment(spark):
    rows = jobs.investor_segments(spark, helpers.data_dir("sf0.01")).collect()
    hours = [r.avg_resolution_hours for r in rows if r.avg_resolution_hours is not None]
    mean_hours = sum(hours) / len(hours)
    points = [
        (math.log(r.total_tickets), r.urgent_high_share, mean_hours if r.avg_resolution_hours is None else r.avg_resolution_hours,
         r.days_since_last_ticket)
        for r in rows
    ]
    scaled = []
    for values in zip(*points):
        mean = sum(values) / len(values)
        spread = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values)) or 1
        scaled.append([(v - mean) / spread for v in values])
    points = list(zip(*scaled))
    groups = {s: [p for p, r in zip(points, rows) if r.segment == s] for s in range(1, 6)}
    centres = {s: [sum(v) / len(v) for v in zip(*members)] for s, members in groups.items()}
    near = sum(min(centres, key=lambda s: math.dist(p, centres[s])) == r.segment for p, r in zip(points, rows))
    assert near >= 0.98 * len(rows)


def test_staffing_keeps_the_load_per_agent(spark):
    months = [dt.datetime(2024 + i // 12, i % 12 + 1, 1) for i in range(30)]
    volume = spark.createDataFrame([(None, m, 100) for m in months], "partner_id string, month timestamp_ntz, tickets long")
    closes = spark.createDataFrame(
        [("p", dt.date(2026, 8, 3), "upcoming", 5), ("q", dt.date(2026, 8, 9), "cancelled", 7)],
        "partner_id string, scheduled_close_date date, close_status string, total_committed_aum long",
    )
    given = [(1, agent, dt.datetime(2026, month, 5)) for agent in ("a", "b", None) for month in range(1, 7)]
    assignments = spark.createDataFrame(given * 2, "ticket_id long, agent_id string, assigned_at timestamp_ntz")
    plan = staffing.staffing_plan(volume, closes, assignments).orderBy("month").collect()
    assert [r.month.month for r in plan] == [7, 8, 9, 10, 11, 12]
    assert [(r.closes, r.aum) for r in plan] == [(0, 0), (1, 5)] + [(0, 0)] * 4
    assert all(r.tickets_per_agent == 50 and r.agents_needed == 2 for r in plan)
    unknown = staffing.staffing_plan(volume, closes, assignments.limit(0)).first()
    assert unknown.tickets_per_agent is None and unknown.agents_needed is None
