"""Requester resolution: who raised each ticket.

Helpdesk and platform share no identifier, so a ticket is linked to the
platform by its requester email, name and free-text partner label:

1. investor email  - the investor (whose entity must exist) and the entity's partner;
2. manager email   - the relationship manager and the manager's partner;
3. staff email     - the helpdesk's own staff; partner only from the label;
4. name fallback   - for unknown, non-staff emails, an exact normalised-name match;
   a name shared by several investors is flagged, not attributed.

Design for scale
----------------
A match depends only on a row's *signature* (email, normalised name, label),
never on the rest of the row.  So matching runs on the distinct signatures - a
pre-aggregated, dimension-sized table in which even a mailbox that raises a
third of all tickets collapses to a handful of rows.  Where a ticket can have
several matches, only the narrow (ticket_id, signature) projection is joined to
them, each signature as two hashes, and the wide ticket rows (subjects can be tens of KB) are shuffled once,
by ticket_id.  Where it has one, its latest row is joined to it by signature.

Two modes:

* `resolve_faithful` is the model's standard attribution, row multiplication
  included: every match of every export row of a ticket is paired with
  every export row of that ticket, tickets matching nothing are absent, and a
  shared name yields one row per investor holding it.
* `resolve_one_per_ticket` keeps the latest export row of each ticket and gives
  it exactly one outcome by precedence (investor, manager, staff, name), else
  'unresolved'.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.functions import hour_boundaries, is_staff_email
from ticketscope.operators.joins import hot_keys, join_hot_spread

SIGNATURE = ("requester_email", "requester_name_norm", "partner_label")

SIGNATURE_ID = ("signature_a", "signature_b")

MATCH_COLUMNS = (
    "requester_type",
    "investor_id",
    "relationship_manager_id",
    "entity_id",
    "partner_id",
    "rm_id",
    "investor_resolved",
    "is_ambiguous_match",
)

TICKET_COLUMNS = (
    "ticket_id",
    "requester_email",
    "requester_name",
    "subject",
    "status",
    "priority",
    "created_at",
    "resolved_at",
    "tags",
    "partner_label",
)

RESOLVED_COLUMNS = TICKET_COLUMNS + (
    "requester_type",
    "investor_id",
    "rm_id",
    "entity_id",
    "partner_id",
    "relationship_manager_id",
    "investor_resolved",
    "is_ambiguous_match",
    "is_resolved",
    "resolution_hours",
)

INVESTOR = "investor"
MANAGER = "rm"
STAFF = "internal_staff"
NAME_MATCH = "personal_email_investor_match"
UNRESOLVED = "unresolved"

PRECEDENCE = {INVESTOR: 1, MANAGER: 2, STAFF: 3, NAME_MATCH: 4}


def two_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    """128 bits that stand for the values of `columns`; a null differs from every value."""
    values = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*values), F.xxhash64(F.lit("b"), *reversed(values))


def signature_id() -> list[Column]:
    """SIGNATURE_ID of a row: 128 bits that stand for its signature's three texts in joins; null without an email."""
    return [F.when(F.col(SIGNATURE[0]).isNotNull(), h).alias(name) for h, name in zip(two_hashes(SIGNATURE), SIGNATURE_ID)]


def _match_select(
    requester_type: str,
    investor_id=None,
    relationship_manager_id=None,
    entity_id=None,
    partner_id=None,
    rm_id=None,
    investor_resolved=None,
    is_ambiguous_match=None,
) -> list:
    def null_str(c):
        return F.lit(None).cast("string") if c is None else c

    def false(c):
        return F.lit(False) if c is None else c

    investor_id, relationship_manager_id, entity_id, partner_id, rm_id = map(
        null_str, (investor_id, relationship_manager_id, entity_id, partner_id, rm_id)
    )
    investor_resolved, is_ambiguous_match = false(investor_resolved), false(is_ambiguous_match)
    return [F.col(c) for c in SIGNATURE] + [
        F.lit(requester_type).alias("requester_type"),
        investor_id.cast("string").alias("investor_id"),
        relationship_manager_id.cast("string").alias("relationship_manager_id"),
        entity_id.cast("string").alias("entity_id"),
        partner_id.cast("string").alias("partner_id"),
        rm_id.cast("string").alias("rm_id"),
        investor_resolved.cast("boolean").alias("investor_resolved"),
        is_ambiguous_match.cast("boolean").alias("is_ambiguous_match"),
    ]


class Resolver:
    """Requester matching over staged tables.

    `tickets` is stage_tickets output (optionally with updated_at); the other
    frames are the staged platform tables; `label_map` gives the label map when it is needed.
    """

    def __init__(
        self,
        tickets: DataFrame,
        investors: DataFrame,
        entities: DataFrame,
        managers: DataFrame,
        label_map: Callable[[], DataFrame],
        staff_domains: Sequence[str],
        store: Callable[[DataFrame, str], DataFrame] | None = None,
    ) -> None:
        """`store(df, label)` materialises a table that several branches read
        (the distinct signatures); by default it is used as is."""
        self.tickets = tickets
        self.investors = investors
        self.entities = entities
        self.managers = managers
        self.label_map = label_map
        self.staff_domains = list(staff_domains)
        self.store = store or (lambda df, label: df)

    # ---- signatures -------------------------------------------------------

    def signatures(self, rows: DataFrame | None = None) -> DataFrame:
        """Distinct (email, name, label) triples that can match anything, with their number of `rows`.

        Rows with a null email can never match, so they are left out.
        """
        rows = self.tickets if rows is None else rows
        return rows.where(F.col("requester_email").isNotNull()).groupBy(*SIGNATURE).agg(F.count(F.lit(1)).alias("rows"))

    @cached_property
    def stored_signatures(self) -> DataFrame:
        return self.store(self.signatures(), "signatures")

    def _label_partners(self) -> DataFrame:
        return self.label_map().select(
            F.col("partner_label").alias("__label"), F.col("partner_id").alias("__label_partner")
        )

    def _is_staff(self, email: str = "requester_email"):
        return F.coalesce(is_staff_email(F.col(email), self.staff_domains), F.lit(False))

    # ---- the four match kinds, on signatures ------------------------------

    def investor_email_matches(self, sigs: DataFrame) -> DataFrame:
        inv = self.investors.where(F.col("email").isNotNull()).select(
            F.col("email").alias("__email"), "investor_id", "relationship_manager_id", "entity_id"
        )
        ent = self.entities.select(F.col("entity_id").alias("__entity"), F.col("partner_id").alias("__partner"))
        inv_ent = inv.join(ent, F.col("entity_id") == F.col("__entity"), "inner")
        joined = sigs.join(inv_ent, F.col("requester_email") == F.col("__email"), "inner")
        return joined.select(
            *_match_select(
                INVESTOR,
                investor_id=F.col("investor_id"),
                relationship_manager_id=F.col("relationship_manager_id"),
                entity_id=F.col("entity_id"),
                partner_id=F.col("__partner"),
                investor_resolved=F.lit(True),
            )
        )

    def manager_email_matches(self, sigs: DataFrame) -> DataFrame:
        mgr = self.managers.where(F.col("email").isNotNull()).select(
            F.col("email").alias("__email"), F.col("rm_id").alias("__rm"), F.col("partner_id").alias("__partner")
        )
        joined = sigs.join(mgr, F.col("requester_email") == F.col("__email"), "inner")
        return joined.select(*_match_select(MANAGER, partner_id=F.col("__partner"), rm_id=F.col("__rm")))

    def staff_domain_matches(self, sigs: DataFrame) -> DataFrame:
        staff = sigs.where(self._is_staff())
        joined = staff.join(self._label_partners(), F.col("partner_label") == F.col("__label"), "left")
        return joined.select(*_match_select(STAFF, partner_id=F.col("__label_partner")))

    def name_fallback_matches(self, sigs: DataFrame) -> DataFrame:
        inv_emails = self.investors.where(F.col("email").isNotNull()).select(F.col("email").alias("__e")).distinct()
        mgr_emails = self.managers.where(F.col("email").isNotNull()).select(F.col("email").alias("__e")).distinct()
        eligible = (
            sigs.where(F.col("requester_email").isNotNull() & ~self._is_staff())
            .join(inv_emails, F.col("requester_email") == F.col("__e"), "left_anti")
            .join(mgr_emails, F.col("requester_email") == F.col("__e"), "left_anti")
        )
        named = self.investors.where(F.col("full_name_norm").isNotNull()).select(
            F.col("full_name_norm").alias("__name"),
            F.col("investor_id").alias("__inv"),
            F.col("relationship_manager_id").alias("__rmid"),
            F.col("entity_id").alias("__ent"),
        )
        counts = name_counts(self.investors).select(
            F.col("full_name_norm").alias("__cname"), F.col("name_count").alias("__n")
        )
        ent = self.entities.select(F.col("entity_id").alias("__e_id"), F.col("partner_id").alias("__e_partner"))
        pairs = (
            eligible.join(named, F.col("requester_name_norm") == F.col("__name"), "inner")
            .join(counts, F.col("__name") == F.col("__cname"), "inner")
            .join(ent, F.col("__ent") == F.col("__e_id"), "left")
            .join(self._label_partners(), F.col("partner_label") == F.col("__label"), "left")
        )
        unique = F.col("__n") == 1
        return pairs.select(
            *_match_select(
                NAME_MATCH,
                investor_id=F.when(unique, F.col("__inv")),
                relationship_manager_id=F.when(unique, F.col("__rmid")),
                entity_id=F.when(unique, F.col("__ent")),
                partner_id=F.when(unique, F.col("__e_partner")).otherwise(F.col("__label_partner")),
                investor_resolved=unique,
                is_ambiguous_match=F.col("__n") > 1,
            )
        )

    def signature_matches(self, sigs: DataFrame) -> DataFrame:
        """All matches of every signature, as a bag (repeats are meaningful)."""
        return (
            self.investor_email_matches(sigs)
            .unionByName(self.manager_email_matches(sigs))
            .unionByName(self.staff_domain_matches(sigs))
            .unionByName(self.name_fallback_matches(sigs))
        )

    # ---- attaching matches to ticket rows ----------------------------------

    @staticmethod
    def attach(rows: DataFrame, sig_matches: DataFrame, sigs: DataFrame) -> DataFrame:
        """(ticket_id, match columns) for each row and each match of its signature.

        `sigs` tells which signatures are hot: the rows of a busy mailbox are spread over many tasks.
        """
        narrow = rows.where(F.col("requester_email").isNotNull()).select("ticket_id", *signature_id())
        matches = sig_matches.select(*signature_id(), *MATCH_COLUMNS)
        hot = hot_keys(sigs, list(SIGNATURE)).select(*signature_id())
        joined = join_hot_spread(narrow, matches, list(SIGNATURE_ID), hot, "ticket_id")
        return joined.select("ticket_id", *MATCH_COLUMNS)

    def match_rows(self, kind: str) -> DataFrame:
        """Per ticket row, the matches of one kind (the match_* tables)."""
        sigs = self.stored_signatures
        fn = {
            INVESTOR: self.investor_email_matches,
            MANAGER: self.manager_email_matches,
            STAFF: self.staff_domain_matches,
            NAME_MATCH: self.name_fallback_matches,
        }[kind]
        return self.attach(self.tickets, fn(sigs), sigs)

    # ---- resolved tickets ---------------------------------------------------

    def resolve_faithful(self) -> DataFrame:
        """Every match of every export row, paired with every row of its ticket."""
        sigs = self.stored_signatures
        matches = self.attach(self.tickets, self.signature_matches(sigs), sigs)
        rows = self.tickets.select(*TICKET_COLUMNS)
        return finish_resolved(rows.join(matches, "ticket_id", "inner"))

    def resolve_one_per_ticket(self) -> DataFrame:
        """One row per ticket: its latest export row and its first match by precedence.

        A signature has one first match, so the latest rows are joined to it as they are and needn't be put
        together again by ticket_id.  The signatures are those of all export rows, which takes no search for
        the latest; those that only older rows have are joined by none.
        """
        sigs = self.stored_signatures
        latest = latest_rows(self.tickets.select(*TICKET_COLUMNS, "updated_at", *signature_id())).drop("updated_at")
        hot = hot_keys(sigs, list(SIGNATURE)).select(*signature_id())
        best = best_signature_match(self.signature_matches(sigs))
        matched = join_hot_spread(latest, best, list(SIGNATURE_ID), hot, "ticket_id", "left")
        return finish_resolved(
            matched.withColumns({
                "requester_type": F.coalesce("requester_type", F.lit(UNRESOLVED)),
                "investor_resolved": F.coalesce("investor_resolved", F.lit(False)),
                "is_ambiguous_match": F.coalesce("is_ambiguous_match", F.lit(False)),
            })
        )


def best_signature_match(sig_matches: DataFrame) -> DataFrame:
    """Per SIGNATURE_ID, the first match by precedence, then lowest ids (nulls last)."""
    prec = F.lit(None).cast("int")
    for kind, rank in PRECEDENCE.items():
        prec = F.when(F.col("requester_type") == kind, F.lit(rank)).otherwise(prec)
    order = F.struct(
        prec.alias("p"),
        F.col("investor_id").isNull().alias("i0"),
        F.col("investor_id").alias("i"),
        F.col("rm_id").isNull().alias("r0"),
        F.col("rm_id").alias("r"),
        F.col("partner_id").isNull().alias("q0"),
        F.col("partner_id").alias("q"),
    )
    best = F.min_by(F.struct(*[F.col(c) for c in MATCH_COLUMNS]), order).alias("__best")
    return sig_matches.select(*signature_id(), *MATCH_COLUMNS).groupBy(*SIGNATURE_ID).agg(best).select(*SIGNATURE_ID, "__best.*")


def latest_rows(rows: DataFrame) -> DataFrame:
    """The export row with the greatest updated_at for each ticket_id.

    The newest time per ticket is found with a narrow hash aggregate, the rows
    carrying it are kept by a shuffled hash join on ticket_id, and the
    identical copies that remain (rows tied on ticket_id and updated_at are
    equal) are dropped on these two columns, reusing the join's partitioning and
    leaving the scan free to skip columns that nobody reads.
    The wide rows are shuffled once, by ticket_id, and never sorted; later
    joins on ticket_id can reuse that partitioning.
    """
    newest = rows.groupBy(F.col("ticket_id").alias("__t")).agg(F.max("updated_at").alias("__u"))
    # ">=" against the maximum means "equal", but keeps the join keyed on
    # ticket_id alone, so the result stays partitioned by ticket_id.
    kept = rows.join(newest.hint("shuffle_hash"), F.col("ticket_id") == F.col("__t"), "inner").where(
        F.col("updated_at") >= F.col("__u")
    )
    return kept.drop("__t", "__u").dropDuplicates(["ticket_id", "updated_at"])


def finish_resolved(df: DataFrame) -> DataFrame:
    return df.select(
        *TICKET_COLUMNS,
        "requester_type",
        "investor_id",
        "rm_id",
        "entity_id",
        "partner_id",
        "relationship_manager_id",
        "investor_resolved",
        "is_ambiguous_match",
        F.col("resolved_at").isNotNull().alias("is_resolved"),
        hour_boundaries("created_at", "resolved_at").alias("resolution_hours"),
    )


def name_counts(staged_investors: DataFrame) -> DataFrame:
    """Investors per normalised full name (null names form one group)."""
    return staged_investors.groupBy("full_name_norm").agg(F.count(F.lit(1)).alias("name_count"))
