"""Staging: clean each source table row by row.

Staging keeps every row, joins nothing and deduplicates nothing, so it fuses
with the Parquet scan and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions import norm, space_trim


def stage_tickets(tickets: DataFrame, keep_updated_at: bool = False) -> DataFrame:
    """Normalised email and label, trimmed and normalised name, typed times.

    `keep_updated_at` carries the export time along for jobs that pick the
    latest version of a ticket; the staged table itself does not carry it.
    """
    cols = [
        F.col("ticket_id"),
        norm("requester_email").alias("requester_email"),
        space_trim("requester_name").alias("requester_name"),
        norm("requester_name").alias("requester_name_norm"),
        F.col("subject"),
        F.col("status"),
        F.col("priority"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("resolved_at").cast("timestamp_ntz").alias("resolved_at"),
        F.col("tags"),
        norm("partner_label").alias("partner_label"),
    ]
    if keep_updated_at:
        cols.append(F.col("updated_at").cast("timestamp_ntz").alias("updated_at"))
    return tickets.select(*cols)


def stage_investors(investors: DataFrame) -> DataFrame:
    return investors.select(
        "investor_id",
        "user_id",
        norm("email").alias("email"),
        space_trim("full_name").alias("full_name"),
        norm("full_name").alias("full_name_norm"),
        "entity_id",
        "country",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        "relationship_manager_id",
    )


def stage_entities(entities: DataFrame) -> DataFrame:
    return entities.select(
        "entity_id",
        space_trim("entity_name").alias("entity_name"),
        "partner_id",
        "entity_type",
        "kyc_status",
    )


def stage_managers(managers: DataFrame) -> DataFrame:
    return managers.select(
        "rm_id",
        "partner_id",
        space_trim("name").alias("rm_name"),
        norm("email").alias("email"),
    )


def stage_partners(partners: DataFrame) -> DataFrame:
    return partners.select(
        "partner_id",
        space_trim("partner_name").alias("partner_name"),
        "partner_type",
    )


def stage_closes(closes: DataFrame) -> DataFrame:
    return closes.select(
        "close_id",
        "fund_id",
        space_trim("fund_name").alias("fund_name"),
        "partner_id",
        F.col("close_number").cast("int").alias("close_number"),
        F.col("scheduled_close_date").cast("date").alias("scheduled_close_date"),
        "close_status",
        F.col("total_committed_aum").cast("long").alias("total_committed_aum"),
    )
