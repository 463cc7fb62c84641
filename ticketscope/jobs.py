"""Runnable jobs: each takes (spark, source_dir) and returns a DataFrame.

`source_dir` holds the source tables as `<name>.parquet`.  Jobs that store
a table replace it in the session's catalog, under the name given in the job, and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.functions import is_staff_email
from ticketscope.operators import components
from ticketscope.operators.resolution import INVESTOR, MANAGER, NAME_MATCH, RESOLVED_COLUMNS, STAFF, latest_rows
from ticketscope.operators.versions import current_tickets, ticket_counts, upsert_batch
from ticketscope.plans import analysis, contacts, forecast, quality, staffing, topics
from ticketscope.plans import building_blocks as blocks
from ticketscope.plans import close_effects as effects
from ticketscope.plans.marts import TAG_COLUMNS
from ticketscope.plans.model import ONE_PER_TICKET, SupportModel
from ticketscope.plans.model import build_support_model as _build
from ticketscope.sources import ingest
from ticketscope.sources.readers import load_sources, read_source, table_path
from ticketscope.sources.writers import new_work_dir, write_and_reload, write_new
from ticketscope.sources.writers import replace_table as _replace
from ticketscope.streaming import exports


def model(spark: SparkSession, source_dir: str, mode: str = "faithful") -> SupportModel:
    return SupportModel(load_sources(spark, source_dir), mode=mode)


def shared_model(spark: SparkSession, source_dir: str, *columns: str) -> SupportModel:
    """A model whose resolutions are stored once, for jobs that read them, or only these `columns`, more than once."""
    return SupportModel(load_sources(spark, source_dir), store_resolved=True, stored_columns=columns or RESOLVED_COLUMNS)


# ---- staging and intermediate ------------------------------------------------------


def stage_tickets(spark, source_dir):
    return model(spark, source_dir).tickets


def stage_investors(spark, source_dir):
    return model(spark, source_dir).investors


def stage_entities(spark, source_dir):
    return model(spark, source_dir).entities


def stage_managers(spark, source_dir):
    return model(spark, source_dir).managers


def stage_partners(spark, source_dir):
    return model(spark, source_dir).partners


def stage_closes(spark, source_dir):
    return model(spark, source_dir).closes


def normalise_labels(spark, source_dir):
    return model(spark, source_dir).label_map


def name_counts(spark, source_dir):
    return model(spark, source_dir).name_counts


def _matches(spark, source_dir, kind):
    return model(spark, source_dir).resolver.match_rows(kind).select(
        "ticket_id", "requester_type", "investor_id", "relationship_manager_id", "entity_id",
        "partner_id", "rm_id", "investor_resolved", "is_ambiguous_match",
    )


def match_investor_email(spark, source_dir):
    return _matches(spark, source_dir, INVESTOR)


def match_manager_email(spark, source_dir):
    return _matches(spark, source_dir, MANAGER)


def match_staff_domain(spark, source_dir):
    return _matches(spark, source_dir, STAFF)


def match_name_fallback(spark, source_dir):
    return _matches(spark, source_dir, NAME_MATCH)


def resolve_requesters(spark, source_dir):
    """Resolved tickets (faithful mode), stored for the marts and read back."""
    return _replace(model(spark, source_dir).resolved_faithful, "int_resolved_tickets")


def resolve_requesters_one_per_ticket(spark, source_dir):
    return model(spark, source_dir).resolved_one_per_ticket


# ---- marts ----------------------------------------------------------------------------


def investor_ticket_metrics(spark, source_dir):
    return model(spark, source_dir).investor_metrics


def investor_summary(spark, source_dir):
    return _replace(model(spark, source_dir).investor_summary, "mart_investor_summary")


def monthly_tickets(spark, source_dir):
    return model(spark, source_dir).monthly_tickets


def monthly_closes(spark, source_dir):
    return model(spark, source_dir).monthly_closes


def month_partner_spine(spark, source_dir):
    return model(spark, source_dir).spine


def pressure_flag(spark, source_dir):
    return model(spark, source_dir).pressure_flag


def volume_vs_closes(spark, source_dir):
    """The volume table, stored in month and partner-name order and read back."""
    stored = _replace(model(spark, source_dir).volume_vs_closes, "mart_volume_vs_closes")
    return stored.orderBy(F.col("ticket_month").asc_nulls_last(), F.col("partner_name").asc_nulls_last())


def volume_vs_closes_one_per_ticket(spark, source_dir):
    return model(spark, source_dir, ONE_PER_TICKET).volume_vs_closes


def explode_tags(spark, source_dir):
    return _replace(shared_model(spark, source_dir, *TAG_COLUMNS).tags, "mart_tags")


def build_support_model(spark, source_dir):
    return _build(load_sources(spark, source_dir))


# ---- analyses ---------------------------------------------------------------------------


def top_investors(spark, source_dir):
    return analysis.top_investors(model(spark, source_dir).investor_summary)


def investor_patterns(spark, source_dir):
    return analysis.investor_patterns(model(spark, source_dir).investor_summary)


def pressure_months(spark, source_dir):
    return analysis.pressure_months(model(spark, source_dir).volume_cells)


def tag_frequency(spark, source_dir):
    return analysis.tag_frequency(model(spark, source_dir).tags)


def tag_trend(spark, source_dir):
    return analysis.tag_trend(shared_model(spark, source_dir, *TAG_COLUMNS).tags)


def tickets_by_kyc(spark, source_dir):
    return analysis.tickets_by_kyc(model(spark, source_dir).investor_summary)


def tickets_by_rm_managed(spark, source_dir):
    return analysis.tickets_by_rm_managed(model(spark, source_dir).investor_summary)


def tickets_by_country(spark, source_dir):
    return analysis.tickets_by_country(model(spark, source_dir).investor_summary)


def tickets_per_investor_by_partner(spark, source_dir):
    return analysis.tickets_per_investor_by_partner(model(spark, source_dir).investor_summary)


def partner_capital_ranking(spark, source_dir):
    m = model(spark, source_dir)
    return analysis.partner_capital_ranking(m.closes, m.partners)


def resolution_sla(spark, source_dir):
    return analysis.resolution_sla(model(spark, source_dir).resolved_one_per_ticket)


def top_capital_closes(spark, source_dir):
    return analysis.top_capital_closes(model(spark, source_dir).volume_cells)


def cancellations_vs_tickets(spark, source_dir):
    return analysis.cancellations_vs_tickets(model(spark, source_dir).volume_cells)


def investor_topics(spark, source_dir):
    m = shared_model(spark, source_dir)
    return analysis.investor_topics(m.tags, m.investor_summary)


def registration_to_first_ticket(spark, source_dir):
    return analysis.registration_to_first_ticket(model(spark, source_dir).investor_summary)


def unmatched_tickets(spark, source_dir):
    m = model(spark, source_dir)
    return analysis.unmatched_tickets(m.resolved_one_per_ticket, m.investors)


def requester_domains(spark, source_dir):
    m = model(spark, source_dir)
    return analysis.requester_domains(m.tickets, m.staff_domains)


def label_rule_hits(spark, source_dir):
    m = model(spark, source_dir)
    return analysis.label_rule_hits(m.tickets, m.sources.table("label_rules"), m.label_rules)


def tag_pairs(spark, source_dir):
    return analysis.tag_pairs(_latest(model(spark, source_dir), "tags"))


def partner_volume_anomalies(spark, source_dir):
    return analysis.partner_volume_anomalies(model(spark, source_dir).volume_cells)


def resolution_time_quantiles(spark, source_dir):
    return analysis.resolution_time_quantiles(model(spark, source_dir).resolved_one_per_ticket)


def distinct_requesters_by_month(spark, source_dir):
    return analysis.distinct_requesters_by_month(model(spark, source_dir).tickets)


def heavy_requesters(spark, source_dir):
    return analysis.heavy_requesters(model(spark, source_dir).tickets)


def partner_summary(spark, source_dir):
    m = model(spark, source_dir)
    return analysis.partner_summary(m.resolved_faithful, m.partners)


def pressure_score(spark, source_dir):
    return analysis.pressure_score(model(spark, source_dir).volume_cells)


def manager_ticket_summary(spark, source_dir):
    m = shared_model(spark, source_dir)
    return analysis.manager_ticket_summary(m.managers, m.resolved_faithful, m.investors, m.investor_summary)


def monthly_workload(spark, source_dir):
    return analysis.monthly_workload(model(spark, source_dir).volume_cells)


def open_backlog_by_month(spark, source_dir):
    return analysis.open_backlog_by_month(_stored(_latest(model(spark, source_dir), "created_at", "resolved_at"), "ticket-times"))


def tickets_around_closes(spark, source_dir):
    m = model(spark, source_dir)
    return analysis.tickets_around_closes(m.closes, m.resolved_one_per_ticket)


def upcoming_close_calendar(spark, source_dir):
    m = model(spark, source_dir)
    return analysis.upcoming_close_calendar(m.closes, m.partners)


def weekday_hour_load(spark, source_dir):
    return analysis.weekday_hour_load(_stored(_latest(model(spark, source_dir), "created_at", "priority"), "ticket-times"))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written to the work folder once, for jobs that read it several times."""
    return write_and_reload(df, new_work_dir(df.sparkSession, label))


def _latest(m: SupportModel, *columns: str) -> DataFrame:
    """ticket_id and `columns` of each ticket's latest version, for reports that don't ask who raised it."""
    return latest_rows(m.sources.tickets.select("ticket_id", "updated_at", *columns)).drop("updated_at")


def _monthly_volume(m: SupportModel) -> DataFrame:
    return _stored(forecast.monthly_volume(m.resolved_one_per_ticket), "monthly-volume")


def ticket_volume_forecast(spark, source_dir):
    m = model(spark, source_dir)
    return forecast.ticket_volume_forecast(_monthly_volume(m), m.closes, m.partners)


def forecast_backtest(spark, source_dir):
    m = model(spark, source_dir)
    return forecast.forecast_backtest(_monthly_volume(m), m.closes, m.partners)


def label_partner_model(spark, source_dir):
    m = shared_model(spark, source_dir, *forecast.SETTLED_COLUMNS)
    return forecast.label_partner_model(m.resolved_one_per_ticket, m.label_map, m.tickets, m.partners)


def label_model_quality(spark, source_dir):
    m = shared_model(spark, source_dir, *forecast.SETTLED_COLUMNS)
    return forecast.label_model_quality(m.resolved_one_per_ticket, m.label_map)


def attribute_staff_tickets(spark, source_dir):
    m = model(spark, source_dir)
    return contacts.attribute_staff_tickets(m.resolved_one_per_ticket, m.investors, m.entities)


def match_misspelt_names(spark, source_dir):
    m = model(spark, source_dir)
    typed = _stored(contacts.unsettled_names(m.resolved_one_per_ticket), "typed-names")
    return contacts.match_misspelt_names(typed, m.investors)


def suggest_tags(spark, source_dir):
    current = _latest(model(spark, source_dir), "subject", "tags")
    return topics.suggest_tags(_stored(topics.ticket_topics(current), "ticket-topics"))


def close_effects(spark, source_dir):
    m = model(spark, source_dir)
    return effects.close_effects(_stored(effects.close_cells(_monthly_volume(m), m.closes, m.partners), "close-cells"))


def close_window_load(spark, source_dir):
    m = model(spark, source_dir)
    return contacts.close_window_load(_stored(contacts.daily_load(m.resolved_one_per_ticket), "daily-load"), m.closes)


def contact_episodes(spark, source_dir):
    found = contacts.daily_contacts(model(spark, source_dir).resolved_one_per_ticket)
    return contacts.contact_episodes(_stored(found, "daily-contacts"))


def investor_segments(spark, source_dir):
    found = contacts.support_behaviour(model(spark, source_dir).investor_summary)
    return contacts.investor_segments(_stored(found, "support-behaviour"))


def agent_workload_by_month(spark, source_dir):
    m = model(spark, source_dir)
    times = _stored(_latest(m, "created_at", "resolved_at"), "ticket-times")
    return staffing.agent_workload_by_month(times, m.sources.table("ticket_assignments"), m.sources.table("agents"))


def staffing_plan(spark, source_dir):
    m = model(spark, source_dir)
    tickets = _latest(m, "created_at", "resolved_at").withColumn("partner_id", F.lit(None).cast("string"))
    volume = _stored(forecast.monthly_volume(tickets), "monthly-volume")
    return staffing.staffing_plan(volume, m.closes, m.sources.table("ticket_assignments"))


def requester_identity_clusters(spark, source_dir):
    m = model(spark, source_dir)
    return components.requester_identity_clusters(m.tickets, is_staff_email(F.col("requester_email"), m.staff_domains))


# ---- data quality -------------------------------------------------------------------------


def requester_breakdown(spark, source_dir):
    return quality.requester_breakdown(model(spark, source_dir).resolved_one_per_ticket)


def column_profile(spark, source_dir):
    return quality.column_profile(
        {"helpdesk_tickets": read_source(spark, source_dir, "helpdesk_tickets"),
         "investors": read_source(spark, source_dir, "investors")}
    )


def label_variants(spark, source_dir):
    m = model(spark, source_dir)
    return quality.label_variants(m.label_map, m.tickets)


def duplicate_names(spark, source_dir):
    m = model(spark, source_dir)
    return quality.duplicate_names(m.name_counts, m.investors)


def status_consistency(spark, source_dir):
    return quality.status_consistency(model(spark, source_dir).tickets)


def staff_name_audit(spark, source_dir):
    m = model(spark, source_dir)
    return quality.staff_name_audit(m.tickets, m.investors, m.staff_domains)


def manager_book_size(spark, source_dir):
    return quality.manager_book_size(model(spark, source_dir).investors)


def stale_closes(spark, source_dir):
    return quality.stale_closes(model(spark, source_dir).closes)


def key_integrity(spark, source_dir):
    m = shared_model(spark, source_dir)
    raw = {n: m.sources.table(n) for n in ("helpdesk_tickets", "investors", "entities", "managers", "partners", "fund_closes")}
    return quality.key_integrity(spark, raw, m.investors, m.partners, m.investor_summary, m.volume_cells)


def mart_reconciliation(spark, source_dir):
    m = shared_model(spark, source_dir, *TAG_COLUMNS, "resolved_at")
    # Only counted, so it isn't stored.
    one_per_ticket = m.resolver.resolve_one_per_ticket()
    return quality.mart_reconciliation(
        spark, m.resolved_faithful, one_per_ticket, m.tickets, m.closes,
        m.investor_summary, m.volume_cells, m.tags,
    )


def validate_ticket_export(spark, source_dir):
    """Check each export row; store clean and quarantined rows; return the failures."""
    raw = read_source(spark, source_dir, "helpdesk_tickets")
    clean, quarantine, failures = quality.validate_ticket_export(raw)
    base = new_work_dir(spark, "validated-export")
    write_new(clean, f"{base}/clean")
    write_new(quarantine, f"{base}/quarantine")
    stored = spark.read.parquet(f"{base}/quarantine")
    return stored.select("ticket_id", "updated_at", F.explode("reasons").alias("check_name"))


def ticket_export_duplicates(spark, source_dir):
    return quality.ticket_export_duplicates(read_source(spark, source_dir, "helpdesk_tickets"))


def ticket_status_changes(spark, source_dir):
    return quality.ticket_status_changes(read_source(spark, source_dir, "helpdesk_tickets"))


# ---- sources, merges and streams ------------------------------------------------------------


def ingest_helpdesk_export(spark, source_dir):
    return ingest.ingest_helpdesk_export(spark, table_path(source_dir, "helpdesk_tickets"))


def ingest_platform_tables(spark, source_dir):
    return ingest.ingest_platform_tables(spark, source_dir)


def merge_ticket_exports(spark, source_dir):
    """Upsert the export into a current-ticket table (latest update wins)."""
    table = new_work_dir(spark, "current-tickets")
    upsert_batch(read_source(spark, source_dir, "helpdesk_tickets"), table)
    return current_tickets(spark, table)


def _stream(spark, source_dir, counted=False):
    base = new_work_dir(spark, "ticket-stream")
    source = table_path(source_dir, "helpdesk_tickets")
    exports.run_export_stream(spark, source, f"{base}/table", f"{base}/checkpoint", counted=counted)
    return f"{base}/table"


def stream_ticket_exports(spark, source_dir):
    return current_tickets(spark, _stream(spark, source_dir))


def stream_ticket_counts(spark, source_dir):
    return _replace(ticket_counts(spark, _stream(spark, source_dir, counted=True)), "ticket_counts")


# ---- relational building blocks of the model ------------------------------------------


def scan_table(spark, source_dir):
    """The ticket export read with its declared schema."""
    return read_source(spark, source_dir, "helpdesk_tickets")


def replace_table(spark, source_dir):
    """Stage the tickets into a table twice: the second write replaces the first."""
    staged = model(spark, source_dir).tickets
    _replace(staged, "stg_tickets")
    _replace(staged, "stg_tickets")
    return spark.table("stg_tickets")


def project(spark, source_dir):
    return blocks.project(model(spark, source_dir))


def filter_compare(spark, source_dir):
    return blocks.filter_compare(model(spark, source_dir))


def filter_null(spark, source_dir):
    return blocks.filter_null(model(spark, source_dir))


def filter_in(spark, source_dir):
    return blocks.filter_in(model(spark, source_dir))


def filter_like(spark, source_dir):
    return blocks.filter_like(model(spark, source_dir))


def case_when(spark, source_dir):
    return blocks.case_when(model(spark, source_dir))


def scalar_subquery(spark, source_dir):
    return blocks.scalar_subquery(model(spark, source_dir))


def join_inner(spark, source_dir):
    return blocks.join_inner(model(spark, source_dir))


def join_left(spark, source_dir):
    return blocks.join_left(model(spark, source_dir))


def join_anti(spark, source_dir):
    return blocks.join_anti(model(spark, source_dir))


def join_unnest(spark, source_dir):
    return blocks.join_unnest(model(spark, source_dir))


def avg_filtered(spark, source_dir):
    return blocks.avg_filtered(model(spark, source_dir))


def min_max(spark, source_dir):
    return blocks.min_max(model(spark, source_dir))


def group_sum(spark, source_dir):
    return blocks.group_sum(model(spark, source_dir))


def distinct_rows(spark, source_dir):
    return blocks.distinct_rows(model(spark, source_dir))


def string_agg_distinct(spark, source_dir):
    return blocks.string_agg_distinct(model(spark, source_dir))


def union_all(spark, source_dir):
    return blocks.union_all(model(spark, source_dir))


def trim_text(spark, source_dir):
    return blocks.trim_text(model(spark, source_dir))


def lower_text(spark, source_dir):
    return blocks.lower_text(model(spark, source_dir))


def split_text(spark, source_dir):
    return blocks.split_text(model(spark, source_dir))


def cast_temporal(spark, source_dir):
    return blocks.cast_temporal(model(spark, source_dir))


def truncate_month(spark, source_dir):
    return blocks.truncate_month(model(spark, source_dir))


def hour_difference(spark, source_dir):
    return blocks.hour_difference(model(spark, source_dir))


def round_number(spark, source_dir):
    return blocks.round_number(model(spark, source_dir))


def coalesce_default(spark, source_dir):
    return blocks.coalesce_default(model(spark, source_dir))
