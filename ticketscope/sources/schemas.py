"""Declared schemas of the source tables.

Platform keys are opaque UUID-shaped strings, ticket ids are 64-bit integers
and every timestamp is a plain wall-clock time without a zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Tables with names and other text that people typed or pasted, which can hold line breaks.  The others have only
# keys, times and keywords.
WITH_LINE_BREAKS = {"helpdesk_tickets", "investors", "entities", "managers", "partners", "fund_closes", "agents"}

HELPDESK_TICKETS = _schema(
    ("ticket_id", LongType()),
    ("requester_email", StringType()),
    ("requester_name", StringType()),
    ("subject", StringType()),
    ("status", StringType()),
    ("priority", StringType()),
    ("created_at", TimestampNTZType()),
    ("resolved_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("tags", StringType()),
    ("partner_label", StringType()),
)

INVESTORS = _schema(
    ("investor_id", StringType()),
    ("user_id", StringType()),
    ("email", StringType()),
    ("full_name", StringType()),
    ("entity_id", StringType()),
    ("country", StringType()),
    ("created_at", TimestampNTZType()),
    ("relationship_manager_id", StringType()),
)

ENTITIES = _schema(
    ("entity_id", StringType()),
    ("entity_name", StringType()),
    ("partner_id", StringType()),
    ("entity_type", StringType()),
    ("kyc_status", StringType()),
)

MANAGERS = _schema(
    ("rm_id", StringType()),
    ("partner_id", StringType()),
    ("name", StringType()),
    ("email", StringType()),
)

PARTNERS = _schema(
    ("partner_id", StringType()),
    ("partner_name", StringType()),
    ("partner_type", StringType()),
)

FUND_CLOSES = _schema(
    ("close_id", StringType()),
    ("fund_id", StringType()),
    ("fund_name", StringType()),
    ("partner_id", StringType()),
    ("close_number", IntegerType()),
    ("scheduled_close_date", DateType()),
    ("close_status", StringType()),
    ("total_committed_aum", LongType()),
)

LABEL_RULES = _schema(
    ("rule_order", IntegerType()),
    ("keyword", StringType()),
    ("canonical_name", StringType()),
)

STAFF_DOMAINS = _schema(("domain", StringType()))

AGENTS = _schema(
    ("agent_id", StringType()),
    ("name", StringType()),
    ("email", StringType()),
    ("team", StringType()),
)

TICKET_ASSIGNMENTS = _schema(
    ("ticket_id", LongType()),
    ("agent_id", StringType()),
    ("assigned_at", TimestampNTZType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "helpdesk_tickets": HELPDESK_TICKETS,
    "investors": INVESTORS,
    "entities": ENTITIES,
    "managers": MANAGERS,
    "partners": PARTNERS,
    "fund_closes": FUND_CLOSES,
    "label_rules": LABEL_RULES,
    "staff_domains": STAFF_DOMAINS,
    "agents": AGENTS,
    "ticket_assignments": TICKET_ASSIGNMENTS,
}

PLATFORM_TABLES = (
    "investors",
    "entities",
    "managers",
    "partners",
    "fund_closes",
    "label_rules",
    "staff_domains",
)
