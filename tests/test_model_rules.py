"""The model's small rules one by one: label rules, comparisons, the pressure flag and sort order.

All rows are made up for the tests.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import helpers
from ticketscope import jobs
from ticketscope.operators.labels import first_rule_match, normalise_labels
from ticketscope.plans import building_blocks, marts
from ticketscope.sources.readers import LabelRule

JANUARY = dt.datetime(2024, 1, 1)


def test_label_rules_in_order(spark):
    rules = [LabelRule(2, "bank", "Bank"), LabelRule(1, "north", "North Capital"), LabelRule(3, "north bank", "Never")]
    labels = spark.createDataFrame([("north bank",), ("the bank",), ("bank north",), ("other",), ("",), (None,), ("other",)], "partner_label string")
    partners = spark.createDataFrame([("P1", "Bank"), ("P2", "Bank"), ("P3", "bank")], "partner_id string, partner_name string")
    found = normalise_labels(labels, partners, rules)
    # The first rule wins wherever its keyword stands; two partners with one name give two rows; a name that
    # no partner has still counts as recognised.
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("north bank", "North Capital", None, False), ("bank north", "North Capital", None, False),
        ("the bank", "Bank", "P1", False), ("the bank", "Bank", "P2", False),
        ("other", None, None, True), ("", None, None, True),
    ], key=repr)


def test_first_of_two_matching_rules_wins(spark):
    label = spark.createDataFrame([("alpha beta",), (None,)], "l string")
    for rules, expected in [((("beta", 1), ("alpha", 2)), "beta"), ((("beta", 2), ("alpha", 1)), "alpha")]:
        found = label.select(first_rule_match(F.col("l"), [LabelRule(n, word, word) for word, n in rules]).alias("v"))
        assert [r.v for r in found.collect()] == [expected, None]


@pytest.mark.parametrize(
    "cells, expected",
    [
        # The mean of the cells with tickets is 4: strictly above counts, equal doesn't.
        ([("a", 7, None), ("b", 4, 0), ("c", 1, None)], {"a"}),
        # A single close is enough, cancelled or not, and a cell without tickets is no part of the mean.
        ([("a", 2, None), ("b", 2, 1), ("c", None, 1)], {"b", "c"}),
        # No tickets at all: there is no mean, and the flag is false rather than null.
        ([("a", None, 1), ("b", 0, 0)], {"a"}),
    ],
)
def test_pressure_flag(spark, cells, expected):
    spine = spark.createDataFrame([(JANUARY, *cell) for cell in cells], "month timestamp_ntz, partner_id string, total_tickets long, closes_in_month long")
    found = marts.pressure_flag(spine).collect()
    assert {r.partner_id for r in found if r.is_pressure_month} == expected
    assert {r.is_pressure_month for r in found} <= {True, False} and len(found) == len(cells)


def test_a_lone_cancelled_close_raises_the_flag(spark):
    closes = spark.createDataFrame(
        [("C", "F", "Fund", "P", 1, dt.date(2024, 1, 9), "cancelled", None)],
        "close_id string, fund_id string, fund_name string, partner_id string, close_number int, scheduled_close_date date, close_status string, total_committed_aum long",
    )
    none = spark.createDataFrame(
        [], "created_at timestamp_ntz, partner_id string, requester_type string, priority string, resolved_at timestamp_ntz, resolution_hours long"
    )
    spine = marts.month_partner_spine(marts.monthly_tickets(none), marts.monthly_closes(closes))
    assert [(r.partner_id, r.closes_in_month, r.is_pressure_month) for r in marts.pressure_flag(spine).collect()] == [("P", 1, True)]


def test_volume_is_sorted_by_month_and_name(spark):
    rows = jobs.volume_vs_closes(spark, helpers.data_dir("odd")).select("ticket_month", "partner_name").collect()
    last = dt.datetime.max
    keys = [(r.ticket_month or last, r.partner_name is None, r.partner_name or "") for r in rows]
    assert keys == sorted(keys) and len(set(keys)) > 50
    assert any(r.partner_name is None for r in rows)


def test_nulls_pass_no_comparison(spark):
    rows = [
        (1, True, 73, "low"), (2, True, 72, "low"), (3, True, None, "low"), (4, False, 99, "low"), (5, None, 99, None),
        (6, None, None, "urgent"), (7, True, 80, None), (8, True, None, None),
    ]
    tickets = spark.createDataFrame(rows, "ticket_id long, investor_resolved boolean, resolution_hours long, priority string")
    assert sorted(r.ticket_id for r in building_blocks.slow_or_urgent(tickets).collect()) == [1, 6, 7]


def test_union_holds_all_four_kinds_of_match(spark):
    source_dir = helpers.data_dir("odd")
    single = [jobs.match_investor_email, jobs.match_manager_email, jobs.match_staff_domain, jobs.match_name_fallback]
    expected = sum((Counter(map(tuple, job(spark, source_dir).collect())) for job in single), Counter())
    found = jobs.union_all(spark, source_dir)
    assert Counter(map(tuple, found.select(*jobs.match_investor_email(spark, source_dir).columns).collect())) == expected
    assert max(expected.values()) > 1
