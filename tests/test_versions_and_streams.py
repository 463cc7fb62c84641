"""Latest-version merges and the export streams, against brute force."""

import glob
import os
import random
import shutil

import pandas as pd
from pyspark.sql import functions as F

import helpers
from ticketscope.operators import versions
from ticketscope.operators.versions import current_tickets, ticket_counts, upsert_batch
from ticketscope.sources.readers import read_source
from ticketscope.streaming import exports


def brute_latest(pdf: pd.DataFrame) -> set:
    top = pdf.sort_values("updated_at").groupby("ticket_id").tail(1)
    return set(top[["ticket_id", "updated_at", "status"]].itertuples(index=False, name=None))


def as_set(df) -> set:
    return {(r.ticket_id, r.updated_at, r.status) for r in df.select("ticket_id", "updated_at", "status").collect()}


def split_export(raw, parts: int, seed: int):
    """Random split of the export rows into `parts` batches in random order."""
    tagged = raw.withColumn("__b", F.pmod(F.xxhash64("ticket_id", "updated_at", F.lit(seed)), F.lit(parts)))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    return [tagged.where(F.col("__b") == b).drop("__b") for b in order]


def drop_file(part, folder: str, name: str, scratch: str) -> None:
    """Write one batch as a single Parquet file dropped into the export folder."""
    staging = os.path.join(scratch, "staging-" + name)
    part.coalesce(1).write.parquet(staging)
    (produced,) = glob.glob(os.path.join(staging, "part-*.parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(produced, os.path.join(folder, name + ".parquet"))


def test_merge_is_order_free_and_idempotent(spark, scratch):
    raw = read_source(spark, helpers.data_dir("odd"), "helpdesk_tickets")
    want = brute_latest(raw.toPandas())
    batches = split_export(raw, 3, seed=7)
    batches = batches + [batches[0]]  # re-applying a batch changes nothing
    table = os.path.join(scratch, "current")
    for batch in batches:
        upsert_batch(batch, table)
    assert as_set(current_tickets(spark, table)) == want


def test_reading_does_not_slow_down_with_the_number_of_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 3)
    raw = read_source(spark, helpers.data_dir("odd"), "helpdesk_tickets").where("ticket_id % 20 = 0").cache()
    table = os.path.join(scratch, "current")
    assert current_tickets(spark, table).count() == 0
    for n, batch in enumerate(split_export(raw, 8, seed=5), start=1):
        upsert_batch(batch, table)
        snapshot, covered, parts = versions.stored_parts(spark, table)
        assert len(parts) == n % 3 and len(covered) == n - n % 3 and (snapshot is None) == (n < 3)
    # A snapshot that was stopped midway is passed over.
    os.makedirs(os.path.join(table, "snapshot=999999999-x", "rows"))
    assert as_set(current_tickets(spark, table)) == brute_latest(raw.toPandas())


def test_export_stream_survives_restart(spark, scratch):
    raw = read_source(spark, helpers.data_dir("odd"), "helpdesk_tickets")
    want = brute_latest(raw.toPandas())
    src = os.path.join(scratch, "export")
    parts = split_export(raw, 4, seed=3)
    for i, part in enumerate(parts[:2]):
        drop_file(part, src, f"batch-{i}", scratch)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    exports.run_export_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    for i, part in enumerate(parts[2:], start=2):
        drop_file(part, src, f"batch-{i}", scratch)
    exports.run_export_stream(spark, src, sink, ckpt, max_files_per_trigger=1)  # restart
    assert as_set(current_tickets(spark, sink)) == want


def brute_counts(pdf: pd.DataFrame) -> set:
    latest = pdf.sort_values("updated_at").groupby("ticket_id").tail(1)
    latest = latest.assign(m=latest["created_at"].dt.to_period("M").dt.to_timestamp())
    return {(m.to_pydatetime(), status, int(n)) for (m, status), n in latest.groupby(["m", "status"]).size().items()}


def counts_of(df) -> set:
    return {(r.ticket_month, r.status, r.tickets) for r in df.collect()}


def test_count_stream_matches_latest_versions(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)  # counts go on over snapshots
    raw = read_source(spark, helpers.data_dir("odd"), "helpdesk_tickets")
    src = os.path.join(scratch, "export")
    parts = split_export(raw, 3, seed=11)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(parts):  # the stream stops after each file and is started again
        drop_file(part, src, f"batch-{i}", scratch)
        exports.run_export_stream(spark, src, table, ckpt, counted=True)
    stored = sorted(name for name in os.listdir(table) if name.startswith("counts="))
    assert len(stored) == 3  # one for each batch
    want = brute_counts(raw.toPandas())
    assert counts_of(spark.read.parquet(os.path.join(table, stored[-1], "rows"))) == want
    assert counts_of(ticket_counts(spark, table)) == want


def test_counts_catch_up_after_a_stop(spark, scratch, monkeypatch):
    raw = read_source(spark, helpers.data_dir("odd"), "helpdesk_tickets").where("ticket_id % 10 = 0").cache()
    want = brute_counts(raw.toPandas())
    first, second, third, fourth = split_export(raw, 4, seed=2)
    table = os.path.join(scratch, "table")
    assert ticket_counts(spark, table).count() == 0
    upsert_batch(first, table, counted=True)
    upsert_batch(second, table)  # stopped before it was counted ...
    upsert_batch(second, table, counted=True)  # ... and applied again
    assert counts_of(ticket_counts(spark, table)) == brute_counts(first.unionByName(second).toPandas())
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)
    upsert_batch(third, table)  # merged into a snapshot before it was counted
    upsert_batch(fourth, table, counted=True)
    assert counts_of(ticket_counts(spark, table)) == want
