"""Ingest with schema enforcement, the model rebuild, and the learned jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import helpers
from ticketscope import jobs
from ticketscope.plans import forecast
from ticketscope.plans.model import MODEL_TABLES, SupportModel, build_support_model
from ticketscope.plans.refresh import changes
from ticketscope.sources import ingest, readers, schemas, writers
from ticketscope.sources.readers import SchemaMismatchError, load_sources


def test_ingest_refuses_a_schema_mismatch(spark, scratch):
    bad = os.path.join(scratch, "bad.parquet")
    spark.createDataFrame([(1, "x")], "ticket_id int, requester_email string").write.parquet(bad)
    with pytest.raises(SchemaMismatchError):
        ingest.ingest_helpdesk_export(spark, bad)


@pytest.mark.parametrize("change", ["missing", "extra", "mistyped"])
def test_one_bad_file_in_a_folder_fails_the_load(spark, scratch, change):
    good = spark.read.parquet(os.path.join(helpers.data_dir("odd"), "helpdesk_tickets.parquet"))
    bad = {
        "missing": good.drop("tags"),
        "extra": good.withColumn("more", F.lit(1)),
        "mistyped": good.withColumn("ticket_id", F.col("ticket_id").cast("string")),
    }[change]
    folder = os.path.join(scratch, "export")
    good.write.parquet(folder)
    bad.write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatchError):
        ingest.load_export(spark, folder)


def test_ingest_keeps_rows_and_empty_strings(spark, scratch):
    source = os.path.join(helpers.data_dir("odd"), "helpdesk_tickets.parquet")
    first = ingest.ingest_helpdesk_export(spark, source).count()
    ingest.ingest_helpdesk_export(spark, source)
    again = spark.table("raw_tickets")  # replaced, not appended to
    raw = spark.read.parquet(source)
    assert first == again.count() == raw.count()
    assert again.where(F.col("tags") == "").count() == raw.where(F.col("tags") == "").count()


def test_csv_export_round_trip(spark, scratch):
    # made-up rows for the test, with a quoted comma, an empty string and a null
    rows = [
        (1, "a@x.example", "Ann, Jr", "Hi", "open", "low", dt.datetime(2024, 1, 1, 9), None,
         dt.datetime(2024, 1, 1, 10), "", "alpha"),
        (2, None, "Bob", "Re: x", "closed", None, dt.datetime(2024, 1, 2, 9), dt.datetime(2024, 1, 2, 11),
         dt.datetime(2024, 1, 2, 12), "kyc,tax", None),
    ]
    df = spark.createDataFrame(rows, schemas.HELPDESK_TICKETS)
    path = os.path.join(scratch, "export.csv")
    df.write.option("header", True).option("nullValue", r"\N").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    back = ingest.load_export(spark, path, schemas.HELPDESK_TICKETS, fmt="csv", csv_null=r"\N")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_build_support_model_is_repeatable(spark, scratch):
    sources = load_sources(spark, helpers.data_dir("sf0.001"))
    first = {r.table_name: r.row_count for r in build_support_model(sources).collect()}
    build_support_model(sources)
    second = {name: spark.table(name).count() for name in MODEL_TABLES}
    assert set(first) == set(MODEL_TABLES)
    assert first == second
    assert first["int_resolved_tickets"] == jobs.resolve_requesters(spark, helpers.data_dir("sf0.001")).count()


def test_label_model_beats_the_commonest_partner(spark):
    m = jobs.shared_model(spark, helpers.data_dir("sf0.01"))
    rows = forecast.label_model_quality(m.resolved_one_per_ticket, m.label_map).collect()
    held_out, correct = sum(r.held_out for r in rows), sum(r.correct for r in rows)
    later = forecast.settled_tickets(m.resolved_one_per_ticket).where("created_at >= timestamp_ntz '2026-01-01'")
    assert held_out == later.count() > 0
    assert all(sum(c.tickets for c in r.confusion) == r.held_out for r in rows)
    # labels are noisy free text: an exact-label lookup tops out near 0.47 here
    assert correct / held_out > 0.43


def test_label_model_without_settled_tickets_names_nobody(spark):
    labels = spark.createDataFrame([("alpha",)], "label string")
    none = spark.createDataFrame([], "label string, partner_id string")
    assert forecast.predict_partners(labels, forecast.fit_label_model(none)).first().predicted_partner_id is None


def monthly(spark, volumes, partner="p"):
    """Made-up monthly volumes that end in June 2026."""
    months = [dt.datetime(2026 - (i + 6) // 12, 12 - (i + 6) % 12, 1) for i in range(len(volumes))]
    rows = [(partner, month, n) for month, n in zip(months, reversed(volumes)) if n]
    return spark.createDataFrame(rows, "partner_id string, month timestamp_ntz, tickets long")


def closes_of(spark, rows):
    schema = "partner_id string, scheduled_close_date date, close_status string, total_committed_aum long"
    return spark.createDataFrame(rows, schema)


def test_constant_volume_is_forecast_as_it_is(spark):
    partners = spark.createDataFrame([("p", "P"), ("quiet", "Q")], "partner_id string, partner_name string")
    closes = closes_of(spark, [("only closes", dt.date(2026, 8, 2), "upcoming", 1)])
    rows = forecast.ticket_volume_forecast(monthly(spark, [7] * 30), closes, partners).collect()
    assert len(rows) == 18
    for r in rows:
        assert r.month_index == pytest.approx(1) and r.close_lift == 0
        assert r.expected_tickets == pytest.approx(7 if r.partner_id == "p" else 0)


def test_each_close_counts_in_the_forecast(spark):
    # every tenth month has ten closes and twice the volume
    volumes = [20 if i % 10 == 0 else 10 for i in range(60)]
    history = monthly(spark, volumes)
    busy = [r.month.date() for r in history.where("tickets = 20").collect()] + [dt.date(2026, 9, 1)]
    closes = closes_of(spark, [("p", day, "completed", 1) for day in busy for _ in range(10)])
    partners = spark.createDataFrame([("p", "P")], "partner_id string, partner_name string")
    found = {r.forecast_month.month: r for r in forecast.ticket_volume_forecast(history, closes, partners).collect()}
    assert found[9].scheduled_closes == 10
    assert found[9].expected_tickets > 1.4 * found[8].expected_tickets


def test_backtest_beats_the_level_and_ignores_later_tickets(spark):
    source_dir = helpers.data_dir("sf0.01")
    m = jobs.model(spark, source_dir)
    volume = forecast.monthly_volume(m.resolved_one_per_ticket).cache()
    rows = {r.partner_id: r for r in forecast.forecast_backtest(volume, m.closes, m.partners).collect()}
    assert sum(r.forecast_mae for r in rows.values()) < sum(r.level_mae for r in rows.values())
    assert all(len(r.actual) == len(r.forecast) == 6 for r in rows.values())
    earlier = volume.where("month < timestamp_ntz '2026-01-01'")
    again = forecast.forecast_backtest(earlier, m.closes, m.partners).collect()
    assert all(r.forecast == pytest.approx(rows[r.partner_id].forecast) for r in again)


def test_footers_are_checked_in_one_job(spark, scratch):
    good = spark.range(1000).select("id", F.lit("x").alias("name"))
    folder = os.path.join(scratch, "many")
    good.repartition(40).write.parquet(folder)
    files = spark.read.parquet(folder).inputFiles()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("footers", "")
    assert len(files) > 30 and readers.files_in_doubt(spark, files, good.schema) == []
    assert len(tracker.getJobIdsForGroup("footers")) == 1
    other = good.withColumnRenamed("name", "title").schema
    assert sorted(readers.files_in_doubt(spark, [*files, "odd://nowhere/x"], other)) == sorted([*files, "odd://nowhere/x"])
    spark.sparkContext.setJobGroup("other", "")


def test_large_csv_files_are_split_unless_texts_hold_line_breaks(spark, scratch):
    # made-up rows for the test
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("rm_id"), F.lit("p").alias("partner_id"),
                                      F.lit("Ann, \"the\" manager").alias("name"), F.lit(None).cast("string").alias("email"))
    path = os.path.join(scratch, "managers")
    rows.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        split, whole = (readers.read_csv_table(spark, path, schemas.MANAGERS, line_breaks=b) for b in (False, True))
        assert split.select(F.spark_partition_id()).distinct().count() > 3
        assert whole.select(F.spark_partition_id()).distinct().count() == 1
        assert split.exceptAll(rows).isEmpty() and split.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def files_below(*folders):
    return {name for folder in folders for _, _, names in os.walk(folder.removeprefix("file:")) for name in names}


@pytest.mark.parametrize("earlier", ["managed", "external", "other columns", "view", "none"])
def test_replace_takes_over_whatever_has_the_name(spark, scratch, earlier):
    name, old, new = f"replaced_{earlier.replace(' ', '_')}", spark.range(3), spark.range(5)
    if earlier == "managed":
        old.write.saveAsTable(name)
    elif earlier == "external":
        old.write.option("path", os.path.join(scratch, "old")).saveAsTable(name)
    elif earlier == "other columns":
        old.selectExpr("id AS other").write.saveAsTable(name)
    elif earlier == "view":
        spark.sql(f"CREATE VIEW {name} AS SELECT 1 AS id")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    before = files_below(warehouse, scratch)
    assert writers.replace_table(new, name).count() == 5
    assert spark.table(name).count() == 5 and spark.newSession().table(name).count() == 5
    assert spark.catalog.getTable(name).tableType in ("EXTERNAL", "MANAGED")
    writers.replace_table(spark.range(7), name)
    assert spark.table(name).count() == 7
    assert before <= files_below(warehouse, scratch)  # nothing is deleted
    assert spark.sparkContext.getCheckpointDir() not in writers.table_location(spark, name)


def test_tables_of_a_model_are_moved_together(spark, monkeypatch):
    sources = load_sources(spark, helpers.data_dir("sf0.001"))
    build_support_model(sources)
    before = {name: writers.table_location(spark, name) for name in MODEL_TABLES}
    with monkeypatch.context() as patch:
        patch.setattr(SupportModel, "tags", property(lambda self: self.tickets.select(F.raise_error(F.lit("stop")))))
        with pytest.raises(Exception, match="stop"):
            build_support_model(sources)
    assert {name: writers.table_location(spark, name) for name in MODEL_TABLES} == before
    point = writers.point_table

    def fail_at_last(session, table, folder):
        if table == "mart_tags" and folder != before[table]:
            raise RuntimeError("stop")
        point(session, table, folder)

    monkeypatch.setattr(writers, "point_table", fail_at_last)
    with pytest.raises(RuntimeError):
        build_support_model(sources)
    assert {name: writers.table_location(spark, name) for name in MODEL_TABLES} == before


@pytest.mark.parametrize("job", ["explode_tags", "mart_reconciliation", "label_partner_model", "label_model_quality", "tag_trend"])
def test_resolved_tickets_are_stored_without_subjects(spark, monkeypatch, job):
    stored, store = {}, SupportModel._store
    monkeypatch.setattr(SupportModel, "_store", lambda self, df, label: stored.update({label: df.columns}) or store(self, df, label))
    getattr(jobs, job)(spark, helpers.data_dir("sf0.001"))
    resolved = [columns for label, columns in stored.items() if label.startswith("resolved")]
    assert len(resolved) == 1 and not {"subject", "requester_name"} & set(resolved[0])


def test_tables_are_written_with_zstandard(spark, scratch):
    folder = os.path.join(scratch, "table")
    writers.write_new(spark.range(3), folder)
    assert all(name.endswith(".zstd.parquet") for name in os.listdir(folder) if name.startswith("part-"))


def test_changes_are_counted_by_hashes_of_rows(spark):
    before = spark.createDataFrame([("a", None), (None, "a"), ("b", "b"), ("b", "b")], "x string, y string")
    after = spark.createDataFrame([("a", None), ("a", None), ("b", "b"), (None, None)], "x string, y string")
    counted = changes(before, after)
    assert tuple(counted.first()) == (2, 2)
    assert "hashpartitioning(x" not in counted._jdf.queryExecution().executedPlan().toString()
