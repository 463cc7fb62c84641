"""Data-quality checks over the source tables and the model.

Every check is an aggregation or a filter; single-row reports combine their
measures as scalar subqueries rather than through joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ticketscope.functions import date_lit, days_between, is_staff_email, norm
from ticketscope.plans.analysis import AS_OF

RESOLVED_STATUSES = ("resolved", "closed")


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _says_resolved() -> F.Column:
    return F.coalesce(F.col("status").isin(*RESOLVED_STATUSES), F.lit(False))


def requester_breakdown(resolved_one: DataFrame) -> DataFrame:
    per = resolved_one.groupBy("requester_type").agg(
        F.count(F.lit(1)).alias("tickets"),
        _count_if(F.col("investor_id").isNull()).alias("without_investor"),
        _count_if(F.col("is_ambiguous_match")).alias("ambiguous"),
    )
    share = F.col("tickets").cast("double") / F.sum("tickets").over(Window.partitionBy())
    return per.select("requester_type", "tickets", share.alias("share"), "without_investor", "ambiguous")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null rates, distinct values and values normalisation would change, per column.

    Each table is turned into one row per distinct value of each column, with its number of rows.  Such a row is
    short, however many columns there are, and all measures of a column are sums over its values.
    """
    out = None
    for table_name, df in tables.items():
        values = []
        for f in df.schema.fields:
            c, is_text = F.col(f.name), isinstance(f.dataType, StringType)
            # Values are shuffled and kept in memory, so a text goes as its 256-bit hash.
            value = F.unhex(F.sha2(c, 256)) if is_text else F.to_binary(c.cast("string"), F.lit("utf-8"))
            changed = F.coalesce(c != norm(c), F.lit(False)) if is_text else F.lit(None).cast("boolean")
            values.append(F.struct(F.lit(f.name).alias("column_name"), value.alias("value"), changed.alias("changed")))
        counted = df.select(F.inline(F.array(*values))).groupBy("column_name", "value", "changed").agg(F.count(F.lit(1)).alias("n"))
        measured = counted.groupBy("column_name").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
            F.count("value").alias("distinct_values"),
            F.sum(F.when(F.col("changed"), F.col("n"))).alias("changed_by_norm"),
        )
        # A table without rows has its columns all the same.
        columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, StringType)).alias("is_text")) for f in df.schema.fields]
        none = F.lit(0).cast("long")
        nulls, total = F.coalesce("null_count", none), F.coalesce("row_count", none)
        rows = df.sparkSession.range(1).select(F.inline(F.array(*columns))).join(measured, "column_name", "left").select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            total.alias("row_count"),
            nulls.alias("null_count"),
            F.try_divide(nulls.cast("double"), total.cast("double")).alias("null_share"),
            F.coalesce("distinct_values", none).alias("distinct_values"),
            F.when(F.col("is_text"), F.coalesce("changed_by_norm", none)).alias("changed_by_norm"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def label_variants(label_map: DataFrame, staged_tickets: DataFrame) -> DataFrame:
    """Spellings, ticket rows and partner ids per canonical name (null = unrecognised)."""
    label_rows = staged_tickets.where(F.col("partner_label").isNotNull()).groupBy(
        F.col("partner_label").alias("__l")
    ).agg(F.count(F.lit(1)).alias("__rows"))
    per_label = label_map.select("partner_label", "canonical_partner_name").distinct()
    joined = per_label.join(label_rows, F.col("partner_label") == F.col("__l"), "left")
    # Partner ids are counted from distinct pairs, so no group gathers its labels.
    partner_ids = (
        label_map.select(F.col("canonical_partner_name").alias("__name"), "partner_id")
        .distinct()
        .groupBy("__name")
        .agg(F.count("partner_id").alias("partner_ids"))
    )
    return (
        joined.groupBy("canonical_partner_name")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("ticket_rows"),
        )
        .join(partner_ids, F.col("canonical_partner_name").eqNullSafe(F.col("__name")))
        .drop("__name")
    )


def duplicate_names(name_counts: DataFrame, staged_investors: DataFrame) -> DataFrame:
    shared = name_counts.where(F.col("full_name_norm").isNotNull() & (F.col("name_count") > 1)).withColumnRenamed(
        "full_name_norm", "__n"
    )
    holders = staged_investors.select("full_name_norm", "investor_id").join(
        shared, F.col("full_name_norm") == F.col("__n"), "inner"
    )
    return holders.groupBy("full_name_norm").agg(
        F.first("name_count").alias("name_count"),
        F.array_sort(F.collect_list("investor_id")).alias("investor_ids"),
    )


def status_consistency(staged_tickets: DataFrame) -> DataFrame:
    has_time = F.col("resolved_at").isNotNull()
    rows = staged_tickets.where(_says_resolved() != has_time)
    issue = F.when(_says_resolved(), F.lit("resolved_without_time")).otherwise(F.lit("time_without_resolution"))
    return rows.select("ticket_id", "status", "created_at", "resolved_at", issue.alias("issue"))


HONORIFIC_PATTERN = r"^(mr|mrs|ms|dr|prof)\.? "


def staff_name_audit(staged_tickets: DataFrame, staged_investors: DataFrame, staff_domains: Sequence[str]) -> DataFrame:
    staff = staged_tickets.where(F.coalesce(is_staff_email(F.col("requester_email"), staff_domains), F.lit(False)))
    names = staged_investors.where(F.col("full_name_norm").isNotNull()).select(
        F.col("full_name_norm").alias("__n")
    ).distinct()
    flagged = staff.join(names, F.col("requester_name_norm") == F.col("__n"), "left")
    local = F.regexp_replace(F.substring_index("requester_email", "@", 1), r"\.", " ")
    unlike = F.col("requester_name_norm").isNull() | (local != F.col("requester_name_norm"))
    return flagged.agg(
        F.count(F.lit(1)).alias("staff_tickets"),
        _count_if(F.col("requester_name_norm").rlike(HONORIFIC_PATTERN)).alias("with_honorific"),
        _count_if(F.col("__n").isNotNull()).alias("matches_investor_name"),
        _count_if(unlike).alias("name_unlike_email"),
    )


def manager_book_size(staged_investors: DataFrame) -> DataFrame:
    books = staged_investors.groupBy("relationship_manager_id").agg(F.count(F.lit(1)).alias("book"))
    managed = F.col("relationship_manager_id").isNotNull()
    return books.agg(
        _count_if(managed).alias("managers"),
        F.median(F.when(managed, F.col("book"))).cast("double").alias("median_book"),
        F.max(F.when(managed, F.col("book"))).cast("long").alias("max_book"),
        F.coalesce(F.sum(F.when(~managed, F.col("book"))), F.lit(0)).cast("long").alias("self_managed"),
    )


def stale_closes(closes: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    asof = date_lit(as_of)
    rows = closes.where((F.col("close_status") == "upcoming") & (F.col("scheduled_close_date") < asof))
    return rows.select(
        "close_id",
        "fund_name",
        "partner_id",
        "scheduled_close_date",
        days_between(F.col("scheduled_close_date"), asof).alias("days_overdue"),
    )


def _repeated_ids(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)


def _orphans(df: DataFrame, ref: str, target: DataFrame, key: str) -> DataFrame:
    keys = target.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return df.where(F.col(ref).isNotNull()).join(keys, F.col(ref) == F.col("__k"), "left_anti")


def _scalar_count(df: DataFrame) -> F.Column:
    return df.select(F.count(F.lit(1))).scalar()


def _check_rows(spark: SparkSession, checks: list[tuple[str, F.Column]]) -> DataFrame:
    """One row per named check from scalar-subquery counts."""
    carrier = spark.range(1)
    out = None
    for name, value in checks:
        row = carrier.select(F.lit(name).alias("check_name"), value.cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def key_integrity(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    staged_investors: DataFrame,
    staged_partners: DataFrame,
    summary: DataFrame,
    volume: DataFrame,
) -> DataFrame:
    t, i, e, m, p, c = (raw[n] for n in ("helpdesk_tickets", "investors", "entities", "managers", "partners", "fund_closes"))
    checks = [
        ("tickets_repeated_id", _scalar_count(_repeated_ids(t, "ticket_id"))),
        ("investors_repeated_id", _scalar_count(_repeated_ids(i, "investor_id"))),
        ("entities_repeated_id", _scalar_count(_repeated_ids(e, "entity_id"))),
        ("managers_repeated_id", _scalar_count(_repeated_ids(m, "rm_id"))),
        ("partners_repeated_id", _scalar_count(_repeated_ids(p, "partner_id"))),
        ("closes_repeated_id", _scalar_count(_repeated_ids(c, "close_id"))),
        ("investors_orphan_entity", _scalar_count(_orphans(i, "entity_id", e, "entity_id"))),
        ("investors_orphan_manager", _scalar_count(_orphans(i, "relationship_manager_id", m, "rm_id"))),
        ("entities_orphan_partner", _scalar_count(_orphans(e, "partner_id", p, "partner_id"))),
        ("managers_orphan_partner", _scalar_count(_orphans(m, "partner_id", p, "partner_id"))),
        ("closes_orphan_partner", _scalar_count(_orphans(c, "partner_id", p, "partner_id"))),
        ("investors_shared_email", _scalar_count(_repeated_ids(staged_investors, "email"))),
        ("partners_shared_name", _scalar_count(_repeated_ids(staged_partners, "partner_name"))),
        ("summary_repeated_investor", _scalar_count(_repeated_ids(summary, "investor_id"))),
        (
            "volume_repeated_cell",
            _scalar_count(
                volume.where(F.col("partner_id").isNotNull()).groupBy("ticket_month", "partner_id").count().where(
                    F.col("count") > 1
                )
            ),
        ),
    ]
    nulls = None
    for df, key in ((t, "ticket_id"), (i, "investor_id"), (e, "entity_id"), (m, "rm_id"), (p, "partner_id"), (c, "close_id")):
        n = _scalar_count(df.where(F.col(key).isNull()))
        nulls = n if nulls is None else nulls + n
    checks.append(("null_keys", nulls))
    return _check_rows(spark, checks)


def mart_reconciliation(
    spark: SparkSession,
    resolved: DataFrame,
    resolved_one: DataFrame,
    staged_tickets: DataFrame,
    closes: DataFrame,
    summary: DataFrame,
    volume: DataFrame,
    tags: DataFrame,
) -> DataFrame:
    """Analyst tables add up to the resolved tickets and closes they are built from."""

    def total(df: DataFrame, col: str) -> F.Column:
        return df.select(F.coalesce(F.sum(col), F.lit(0)).cast("long")).scalar()

    commas = F.length("tags") - F.length(F.regexp_replace("tags", ",", ""))
    tag_rows_expected = resolved.where(F.col("tags").isNotNull()).select(F.sum(commas + 1).cast("long")).scalar()
    in_summary = resolved.where(F.col("investor_resolved")).join(
        summary.select(F.col("investor_id").alias("__iid")), F.col("investor_id") == F.col("__iid"), "left_semi"
    )
    checks = [
        ("volume_tickets", _scalar_count(resolved), total(volume, "total_tickets")),
        ("volume_closes", _scalar_count(closes), total(volume, "closes_in_month")),
        ("tag_rows", F.coalesce(tag_rows_expected, F.lit(0).cast("long")), _scalar_count(tags)),
        ("summary_tickets", _scalar_count(in_summary), total(summary, "total_tickets")),
        (
            "one_per_ticket",
            staged_tickets.select(F.count_distinct("ticket_id")).scalar(),
            _scalar_count(resolved_one),
        ),
    ]
    carrier = spark.range(1)
    out = None
    for name, expected, actual in checks:
        row = carrier.select(
            F.lit(name).alias("check_name"),
            expected.cast("long").alias("expected"),
            actual.cast("long").alias("actual"),
        ).withColumn("passed", F.col("expected") == F.col("actual"))
        out = row if out is None else out.unionByName(row)
    return out


VALID_STATUSES = ("open", "pending", "resolved", "closed")
VALID_PRIORITIES = ("urgent", "high", "medium", "low")
EMAIL_SHAPE = r"^[^@ \t]+@[^@ \t]+$"


def export_check_names() -> F.Column:
    """Array of the names of the checks a raw export row fails."""
    email = norm("requester_email")
    checks = [
        ("bad_status", ~F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False))),
        ("bad_priority", ~F.coalesce(F.col("priority").isin(*VALID_PRIORITIES), F.lit(False))),
        ("resolved_before_created", F.coalesce(F.col("resolved_at") < F.col("created_at"), F.lit(False))),
        ("bad_email", F.col("requester_email").isNotNull() & ~F.coalesce(email.rlike(EMAIL_SHAPE), F.lit(False))),
        ("status_time_mismatch", _says_resolved() != F.col("resolved_at").isNotNull()),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def validate_ticket_export(raw_tickets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split an export into (clean rows, quarantined rows with reasons, failures).

    `failures` has one row per (input row, failed check).
    """
    checked = raw_tickets.withColumn("__checks", export_check_names())
    clean = checked.where(F.size("__checks") == 0).drop("__checks")
    quarantine = checked.where(F.size("__checks") > 0).withColumnRenamed("__checks", "reasons")
    failures = checked.select("ticket_id", "updated_at", F.explode("__checks").alias("check_name"))
    return clean, quarantine, failures


def ticket_export_duplicates(raw_tickets: DataFrame) -> DataFrame:
    """Tickets exported more than once: rows, versions and exact repeats.

    Exact repeats are found by grouping on the whole row, which a partial
    aggregate collapses before the shuffle.
    """
    cols = raw_tickets.columns
    distinct_rows = raw_tickets.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per = distinct_rows.groupBy("ticket_id").agg(
        F.sum("__copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("__distinct_rows"),
        F.count_distinct("updated_at").alias("versions"),
        F.max("updated_at").alias("latest_updated_at"),
    )
    return per.where(F.col("row_count") > 1).select(
        "ticket_id",
        "row_count",
        "versions",
        (F.col("row_count") - F.col("__distinct_rows")).alias("exact_repeats"),
        "latest_updated_at",
    )


def ticket_status_changes(raw_tickets: DataFrame) -> DataFrame:
    """Consecutive export versions of a ticket whose status differs."""
    versions = raw_tickets.select("ticket_id", "updated_at", "status").distinct()
    w = Window.partitionBy("ticket_id").orderBy("updated_at")
    paired = versions.select(
        "ticket_id",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("updated_at").over(w).alias("from_updated_at"),
        F.col("updated_at").alias("changed_at"),
    )
    return paired.where(
        F.col("from_updated_at").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status"))
    )
