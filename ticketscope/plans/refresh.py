"""Bringing the support model up to date with a new ticket export.

A ticket's resolution depends on its own export rows and on the platform's tables, not on other tickets.  So only
the tickets that the export names are resolved again, with all their rows, and their tags are exploded anew; all
others are carried over.  The two marts of totals are summed up again from the resolved tickets.

All tables are moved to their new contents together, and with them a log of the exports applied.  An export that is
in the log changes nothing, so a refresh may be run again, or once more after a stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.operators.labels import normalise_labels
from ticketscope.operators.resolution import Resolver, two_hashes
from ticketscope.operators.staging import stage_tickets
from ticketscope.plans import marts
from ticketscope.plans.model import APPLIED_EXPORTS, MODEL_TABLES, SupportModel
from ticketscope.sources.readers import Sources
from ticketscope.sources.writers import new_table_dir, new_work_dir, point_tables, write_and_reload


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(added, removed): rows that `after` has beyond `before`, and the other way round; repeats count.

    Rows are compared by two hashes, so that only numbers are shuffled.
    """
    times = before.withColumn("__times", F.lit(-1)).unionByName(after.withColumn("__times", F.lit(1)))
    net = times.groupBy(*two_hashes(before.columns)).agg(F.sum("__times").alias("net"))
    more, fewer = (F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)) for n in (F.col("net"), -F.col("net")))
    return net.agg(more.cast("long").alias("added"), fewer.cast("long").alias("removed"))


def refresh_support_model(batch: DataFrame, export: str, sources: Sources) -> DataFrame:
    """Apply the ticket rows of `batch` to the tables of `build_support_model`; (table_name, row_count, added, removed).

    `export` names the batch.  `sources` gives the platform's tables, which must be those that the model was
    built from; its ticket table isn't read.  The model must be in the default mode.
    """
    spark = batch.sparkSession
    log = spark.table(APPLIED_EXPORTS)
    report = log.where(F.col("export") == export).select("table_name", "row_count", "added", "removed")
    if not report.isEmpty():
        return report
    folder = new_table_dir(spark, "support-model")
    model = SupportModel(sources)
    before = {name: spark.table(name) for name in MODEL_TABLES}
    written: dict[str, DataFrame] = {}

    def write(name: str, *parts: DataFrame) -> DataFrame:
        written[name] = write_and_reload(reduce(DataFrame.unionByName, parts), f"{folder}/{name}")
        return written[name]

    def stored(df: DataFrame, label: str) -> DataFrame:
        return write_and_reload(df, new_work_dir(spark, label))

    arrived = stored(stage_tickets(batch), "arrived-tickets")
    named = stored(arrived.select("ticket_id").distinct(), "arrived-ids")
    tickets = write("stg_tickets", before["stg_tickets"], arrived)
    labels = arrived.join(before["int_label_map"], "partner_label", "left_anti")
    new_labels = stored(normalise_labels(labels, model.partners, model.label_rules), "new-labels")
    label_map = write("int_label_map", before["int_label_map"], new_labels)

    affected = stored(tickets.join(named, "ticket_id", "left_semi").select(*tickets.columns), "affected-tickets")
    platform = model.investors, model.entities, model.managers
    resolver = Resolver(affected, *platform, lambda: label_map, model.staff_domains, store=stored)
    resolved = stored(resolver.resolve_faithful(), "affected-resolved")
    tags = stored(marts.explode_tags(resolved, model.investors, model.partners, model.managers), "affected-tags")
    differences = {
        "stg_tickets": changes(arrived.limit(0), arrived),
        "int_label_map": changes(new_labels.limit(0), new_labels),
    }
    for name, redone in (("int_resolved_tickets", resolved), ("mart_tags", tags)):
        write(name, before[name].join(named, "ticket_id", "left_anti").select(*redone.columns), redone)
        differences[name] = changes(before[name].join(named, "ticket_id", "left_semi").select(*redone.columns), redone)

    totals = model.with_resolved(written["int_resolved_tickets"])
    for name, mart in (("mart_investor_summary", totals.investor_summary), ("mart_volume_vs_closes", totals.volume_vs_closes)):
        differences[name] = changes(before[name], write(name, mart))

    none = spark.range(1).select(*[F.lit(0).cast("long").alias(c) for c in ("added", "removed")])
    rows = [
        differences.get(name, none).select(
            F.lit(export).alias("export"),
            F.lit(name).alias("table_name"),
            written.get(name, before[name]).select(F.count(F.lit(1))).scalar().alias("row_count"),
            "added",
            "removed",
        )
        for name in MODEL_TABLES
    ]
    write(APPLIED_EXPORTS, log, *rows)
    point_tables(spark, {name: f"{folder}/{name}" for name in written})
    return written[APPLIED_EXPORTS].where(F.col("export") == export).drop("export")
