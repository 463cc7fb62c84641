"""Requester resolution on hand-built rows covering every match kind and quirk.

All people, emails and ids below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketscope.operators.resolution import signature_id
from ticketscope.plans import marts
from ticketscope.plans.model import ONE_PER_TICKET, SupportModel
from ticketscope.sources import schemas
from ticketscope.sources.readers import Sources

T0 = dt.datetime(2024, 1, 1, 9, 0)
T1 = dt.datetime(2024, 1, 2, 9, 0)


def ticket(tid, email, name, label=None, status="open", resolved=None, updated=T0, tags="kyc"):
    return (tid, email, name, "subject", status, "high", T0, resolved, updated, tags, label)


@pytest.fixture(scope="module")
def model(spark):
    tickets = [
        ticket(1, " ANN@Example.com ", "Ann Lee"),                       # investor email, mixed case
        ticket(2, "rm1@partner.example", "Someone"),                     # manager email
        ticket(3, "agent@desk.example", "Mr Bob Stone", " Alpha Team "),  # staff, label maps to alpha
        ticket(4, "home@mail.example", "Cat  Park"),                      # unique name match
        ticket(5, "other@mail.example", "Dan Shared", "alpha"),          # shared name: two investors
        ticket(6, None, "Ann Lee"),                                      # null email: never matches
        ticket(7, "noentity@example.com", "Eve"),                        # investor whose entity is missing
        ticket(8, "both@example.com", "Fay"),                            # investor and manager email
        ticket(9, "home@mail.example", "Cat  Park", updated=T0),         # exported twice
        ticket(9, "home@mail.example", "Cat  Park", status="resolved", resolved=T1, updated=T1),
        ticket(10, "stranger@mail.example", "Nobody"),                   # matches nothing
    ]
    investors = [
        ("I1", "U1", "ann@example.com", "Ann Lee", "E1", "GB", T0, "R1"),
        ("I2", "U2", "cat@example.com", "Cat  Park", "E1", "GB", T0, None),
        ("I3", "U3", "d1@example.com", "Dan Shared", "E1", "GB", T0, None),
        ("I4", "U4", "d2@example.com", " dan shared", "E2", "GB", T0, None),
        ("I5", "U5", "noentity@example.com", "Eve", "E-missing", "GB", T0, None),
        ("I6", "U6", "both@example.com", "Fay", "E1", "GB", T0, "R9"),
    ]
    entities = [("E1", "Ent One", "P1", "company", "approved"), ("E2", "Ent Two", "P2", "trust", "pending")]
    managers = [("R1", "P2", "Rita ", "RM1@partner.example"), ("R2", "P1", "Rob", "both@example.com")]
    partners = [("P1", "Alpha Capital", "direct"), ("P2", "Beta Bank ", "private_bank")]
    closes = [("C1", "F1", " Fund A ", "P1", 1, dt.date(2024, 1, 15), "upcoming", 100)]
    rules = [(1, "alpha", "Alpha Capital"), (2, "beta", "Beta Bank")]
    domains = [("desk.example",)]

    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    sources = Sources.from_frames(
        spark,
        {
            "helpdesk_tickets": frame(tickets, schemas.HELPDESK_TICKETS),
            "investors": frame(investors, schemas.INVESTORS),
            "entities": frame(entities, schemas.ENTITIES),
            "managers": frame(managers, schemas.MANAGERS),
            "partners": frame(partners, schemas.PARTNERS),
            "fund_closes": frame(closes, schemas.FUND_CLOSES),
            "label_rules": frame(rules, schemas.LABEL_RULES),
            "staff_domains": frame(domains, schemas.STAFF_DOMAINS),
        },
    )
    return SupportModel(sources)


def kinds(df):
    return sorted((r.ticket_id, r.requester_type, r.investor_id, r.rm_id, r.partner_id) for r in df.collect())


def test_faithful_reproduces_row_multiplication(model):
    got = kinds(model.resolved_faithful)
    assert (1, "investor", "I1", None, "P1") in got
    assert (2, "rm", None, "R1", "P2") in got
    assert (3, "internal_staff", None, None, "P1") in got
    assert (4, "personal_email_investor_match", "I2", None, "P1") in got
    # shared name: one row per holder, not attributed, partner from the label
    assert got.count((5, "personal_email_investor_match", None, None, "P1")) == 2
    # an email held by an investor and a manager gives both rows
    assert (8, "investor", "I6", None, "P1") in got and (8, "rm", None, "R2", "P1") in got
    # two export rows of ticket 9, each matching once: 2 x 2 rows
    assert sum(1 for r in got if r[0] == 9) == 4
    ids = {r[0] for r in got}
    assert 6 not in ids and 7 not in ids and 10 not in ids


def test_one_per_ticket_precedence_and_unresolved(model):
    rows = {r.ticket_id: r for r in model.resolved_one_per_ticket.collect()}
    assert sorted(rows) == list(range(1, 11))
    assert rows[8].requester_type == "investor" and rows[8].investor_id == "I6"
    assert rows[5].requester_type == "personal_email_investor_match" and rows[5].is_ambiguous_match
    for t in (6, 7, 10):
        assert rows[t].requester_type == "unresolved"
        assert rows[t].partner_id is None and not rows[t].investor_resolved
    # the latest export row wins
    assert rows[9].status == "resolved" and rows[9].resolution_hours == 24


def test_label_map_and_flags(model):
    lm = {r.partner_label: r for r in model.label_map.collect()}
    assert lm["alpha team"].partner_id == "P1" and not lm["alpha team"].is_unrecognised_label


def test_marts_add_up(model):
    resolved = model.resolved_faithful.count()
    assert model.volume_vs_closes.agg(F.sum("total_tickets")).first()[0] == resolved
    summary = {r.investor_id: r for r in model.investor_summary.collect()}
    assert "I5" not in summary  # entity missing: dropped
    assert summary["I1"].total_tickets == 1 and summary["I1"].rm_name == "Rita"
    assert summary["I6"].is_rm_managed and summary["I6"].rm_id is None  # dangling manager reference


def test_one_per_ticket_model_counts_each_ticket_once(model):
    one = SupportModel(model.sources, mode=ONE_PER_TICKET)
    assert one.volume_vs_closes.agg(F.sum("total_tickets")).first()[0] == 10


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_each_kind_of_match(model):
    def matches(kind, *columns):
        return rows(model.resolver.match_rows(kind), "ticket_id", *columns)

    # The investor without an entity (ticket 7) does not match.
    assert matches("investor", "investor_id", "partner_id") == [(1, "I1", "P1"), (8, "I6", "P1")]
    assert matches("rm", "rm_id", "partner_id") == [(2, "R1", "P2"), (8, "R2", "P1")]
    assert matches("internal_staff", "partner_id") == [(3, "P1")]
    assert matches("personal_email_investor_match", "investor_id", "is_ambiguous_match") == [
        (4, "I2", False), (5, None, True), (5, None, True), (9, "I2", False), (9, "I2", False),
    ]


def test_label_map_by_hand(model):
    columns = ("partner_label", "canonical_partner_name", "partner_id", "is_unrecognised_label")
    assert rows(model.label_map, *columns) == [
        ("alpha team", "Alpha Capital", "P1", False), ("alpha", "Alpha Capital", "P1", False),
    ]


def test_investor_summary_by_hand(model):
    columns = ("investor_id", "partner_name", "total_tickets", "tickets_open", "tickets_resolved_closed",
               "tickets_high", "avg_resolution_hours", "max_resolution_hours", "has_no_tickets")
    # I2 raised ticket 4 and ticket 9, whose two exports count four times.
    assert rows(model.investor_summary, *columns) == [
        ("I1", "Alpha Capital", 1, 1, 0, 1, None, None, False),
        ("I2", "Alpha Capital", 5, 3, 2, 5, 24.0, 24, False),
        ("I3", "Alpha Capital", 0, 0, 0, 0, None, None, True),
        ("I4", "Beta Bank", 0, 0, 0, 0, None, None, True),
        ("I6", "Alpha Capital", 1, 1, 0, 1, None, None, False),
    ]


def test_volume_by_hand(model):
    columns = ("ticket_month", "partner_name", "total_tickets", "tickets_from_rms", "tickets_from_internal",
               "tickets_still_open", "avg_resolution_hours", "closes_in_month", "total_aum_closing_gbp",
               "upcoming_closes", "funds_with_closes")
    january = dt.datetime(2024, 1, 1)
    assert rows(model.volume_vs_closes, *columns) == [
        (january, "Alpha Capital", 11, 1, 1, 9, 24.0, 1, 100, 1, "Fund A"),
        (january, "Beta Bank", 1, 1, 0, 1, None, 0, 0, 0, None),
    ]


def test_tags_by_hand(model):
    # One tag for each of the twelve resolved rows.
    counts = model.tags.groupBy("ticket_id", "tag").count()
    assert rows(counts, "ticket_id", "tag", "count") == [
        (1, "kyc", 1), (2, "kyc", 1), (3, "kyc", 1), (4, "kyc", 1), (5, "kyc", 2), (8, "kyc", 2), (9, "kyc", 4),
    ]


def test_one_per_ticket_is_put_together_by_ticket_once(model):
    plan = model.resolved_one_per_ticket.select("*")._jdf.queryExecution().executedPlan().toString()
    # the latest rows and their newest times
    assert plan.count("Exchange hashpartitioning(ticket_id") <= 2


@pytest.fixture()
def no_broadcast(spark):
    """Tables too large to broadcast, for tests of what is shuffled."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def test_resolved_rows_are_shuffled_once_for_their_tags(model, no_broadcast):
    resolved = model._store(model.resolved_faithful, "resolved-for-tags")
    tags = marts.explode_tags(resolved, model.investors, model.partners.hint("broadcast"), model.managers)
    plan = tags._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 1  # investors and managers together
    named = rows(tags.where("ticket_id in (2, 4, 5, 8)").distinct(), "ticket_id", "investor_id", "investor_name", "rm_id", "rm_name")
    assert named == [
        (2, None, None, "R1", "Rita"), (4, "I2", "Cat  Park", None, None), (5, None, None, None, None),
        (8, "I6", "Fay", None, None), (8, None, None, "R2", "Rob"),
    ]


def test_signatures_are_joined_by_two_numbers(spark):
    rows = [("a@x.example", None, "n"), ("a@x.example", "n", None), ("a@x.example", "n", ""), ("a@x.example", "", "n"), (None, "n", "n")]
    signatures = spark.createDataFrame(rows, "requester_email string, requester_name_norm string, partner_label string")
    *known, without_email = [tuple(r) for r in signatures.select(*signature_id()).collect()]
    assert len(set(known)) == 4 and all(isinstance(part, int) for pair in known for part in pair)
    assert without_email == (None, None)
