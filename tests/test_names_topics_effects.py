"""Misspelt names, suggested topics and the effect of closes, against brute force.  All rows are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import helpers
from ticketscope import jobs
from ticketscope.plans import analysis, close_effects, topics


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def mistyped(draw, name, mistakes):
    for _ in range(mistakes):
        i, kind = draw.randint(0, len(name)), draw.randint(0, 2)
        name = name[:i] + ("" if kind == 0 else draw.choice("abé ß𝒳")) + name[i + (kind != 1) :]
    return name


def test_misspelt_names_cover_the_unsettled_tickets(spark):
    source_dir = helpers.data_dir("odd")
    found = jobs.match_misspelt_names(spark, source_dir).collect()
    resolved = jobs.resolve_requesters_one_per_ticket(spark, source_dir)
    expected = resolved.where("requester_type in ('internal_staff', 'unresolved')")
    assert sorted(r.ticket_id for r in found) == sorted(r.ticket_id for r in expected.select("ticket_id").collect())
    exact = {r.ticket_id: r for r in jobs.attribute_staff_tickets(spark, source_dir).collect()}
    for r in found:
        if r.ticket_id in exact and exact[r.ticket_id].candidates:
            assert (r.edits, r.candidates) == (0, exact[r.ticket_id].candidates)


def test_subjects_that_always_meant_one_topic(spark):
    tagged = [(i, f"{'RE: ' * (i % 2)}Card lost ", "Cards, fees" if i < 4 else " cards,") for i in range(10)]
    tagged += [(20 + i, "tax form", "tax") for i in range(3)]
    asked = [(50, "re:card LOST", None), (51, "Card lost", " , "), (52, "the tax", None), (53, "  ", None), (54, None, ""), (55, "???", "")]
    current = spark.createDataFrame([*tagged, *asked], "ticket_id long, subject string, tags string")
    found = {r.ticket_id: (r.subject, r.suggested_tag) for r in topics.suggest_tags(topics.ticket_topics(current)).collect()}
    assert {i: subject for i, (subject, _) in found.items()} == {i: subject for i, subject, _ in asked}
    assert [found[i][1] for i in (50, 51, 52, 53, 54)] == ["cards", "cards", "tax", None, None]
    assert found[55][1] in ("cards", "fees", "tax")
    untagged = topics.ticket_topics(current.where("ticket_id >= 50"))
    assert {r.suggested_tag for r in topics.suggest_tags(untagged).collect()} == {None}


def test_topics_of_held_out_tickets(spark):
    current = jobs._latest(jobs.model(spark, helpers.data_dir("sf0.01")), "subject", "tags")
    known = topics.ticket_topics(current).where("size(topics) > 0 and subject is not null").cache()
    held_out = F.pmod(F.crc32(F.col("ticket_id").cast("string")), F.lit(3)) == 1
    hidden = known.where(held_out).withColumn("topics", F.array().cast("array<string>"))
    suggested = topics.suggest_tags(known.where(~held_out).union(hidden))
    right = suggested.join(known, "ticket_id").select(F.avg(F.array_contains("topics", F.col("suggested_tag")).cast("int")), F.count("*"))
    share, tickets = right.first()
    assert tickets > 3000 and share > 0.8


CELLS = "partner_id string, month timestamp_ntz, tickets double, closes double, cancelled_closes double, capital double"


def dummy_regression(rows):
    """Effects and errors by least squares over one column for each partner, month and driver."""
    partners, months = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    levels = [[float(r[0] == p) for p in partners] + [float(r[1] == m) for m in months] for r in rows]
    drivers, tickets = np.array([r[3:] for r in rows]), np.array([r[2] for r in rows])

    def fit(columns):
        x = np.hstack([levels, drivers[:, columns]])
        found = np.linalg.lstsq(x, tickets, rcond=None)[0]
        return found[len(levels[0]) :], ((tickets - x @ found) ** 2).sum()

    effects, error = fit([0, 1, 2])
    return effects, [1 - error / fit([j for j in range(3) if j != i])[1] for i in range(3)]


def test_effects_match_a_regression_with_levels(spark):
    draw = np.random.default_rng(5)
    months = [dt.datetime(2024, m, 1) for m in range(1, 13)]
    rows = []
    for p in range(6):
        for i, month in enumerate(months):
            closes, cancelled, capital = (float(x) for x in (draw.poisson(1), draw.poisson(0.3), draw.random() * 9))
            rows.append((f"p{p}", month, 5.0 * p + i + 3 * closes + capital + draw.normal(), closes, cancelled, capital))
    found = close_effects.close_effects(spark.createDataFrame(rows, CELLS)).collect()
    effects, explained = dummy_regression(rows)
    assert [r.driver for r in found] == ["closes", "cancelled_closes", "capital"]
    assert [r.extra_tickets for r in found] == pytest.approx(list(effects))
    assert [r.explained for r in found] == pytest.approx(explained)


def test_drivers_that_cannot_be_told_apart_have_no_effect(spark):
    rows = [(p, dt.datetime(2024, m, 1), float(m * c), float(c), 1.0, 2.0 * c) for p in "ab" for m in (1, 2, 3) for c in [(m * (p == "a")) % 3]]
    found = {r.driver: r for r in close_effects.close_effects(spark.createDataFrame(rows, CELLS)).collect()}
    assert {r.extra_tickets for r in found.values()} == {None}
    assert all(0 <= r.explained <= 1 for r in found.values())
    nothing = close_effects.close_effects(spark.createDataFrame([], CELLS)).collect()
    assert [(r.extra_tickets, r.explained) for r in nothing] == [(None, 0.0)] * 3


def test_cells_cover_every_partner_and_month(spark):
    monthly = spark.createDataFrame([("p", dt.datetime(2024, 1, 1), 4), (None, dt.datetime(2024, 3, 1), 9)], "partner_id string, month timestamp_ntz, tickets long")
    closes = [("p", dt.date(2024, 2, 5), "upcoming", 10**8), ("p", dt.date(2024, 2, 6), "cancelled", None), ("q", dt.date(2025, 1, 1), "completed", 1)]
    cells = close_effects.close_cells(
        monthly,
        spark.createDataFrame(closes, "partner_id string, scheduled_close_date date, close_status string, total_committed_aum long"),
        spark.createDataFrame([("p",), ("q",)], "partner_id string"),
    )
    assert sorted((r.partner_id, r.month.month, r.tickets, r.closes, r.cancelled_closes, r.capital) for r in cells.collect()) == [
        ("p", 1, 4, 0, 0, 0), ("p", 2, 0, 1, 1, 1), ("p", 3, 0, 0, 0, 0), ("q", 1, 0, 0, 0, 0), ("q", 2, 0, 0, 0, 0), ("q", 3, 0, 0, 0, 0)
    ]


def test_tickets_around_closes_by_hand(spark):
    day = dt.date(2025, 3, 20)
    closes = [("C1", "P1", day, "upcoming"), ("C2", "P1", day, "cancelled"), ("C3", "P2", day, "upcoming"), ("C4", None, day, "upcoming")]
    offsets = [-15, -14, -1, -1, 0, 14, 15]
    tickets = [("P1", dt.datetime(2025, 3, 20, 23, 59) + dt.timedelta(days=n)) for n in offsets] + [(None, dt.datetime(2025, 3, 20))]
    found = analysis.tickets_around_closes(
        spark.createDataFrame(closes, "close_id string, partner_id string, scheduled_close_date date, close_status string"),
        spark.createDataFrame(tickets, "partner_id string, created_at timestamp_ntz"),
    )
    # closes are many, so none is copied for each day around it
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [
        ("C1", "P1", day, "upcoming", 3, 2), ("C2", "P1", day, "cancelled", 3, 2), ("C3", "P2", day, "upcoming", 0, 0),
    ]
