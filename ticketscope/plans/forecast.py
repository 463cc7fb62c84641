"""Forward-looking and learned jobs built from the resolved tickets.

* `ticket_volume_forecast` projects monthly tickets per partner from each partner's recent level, the
  time of year and the extra load that fund closes bring, all learned from history;
  `forecast_backtest` measures it on months it has not seen.
* `label_partner_model` learns to read unrecognised free-text partner labels from tickets whose partner
  an email match already settles; `label_model_quality` measures it on later tickets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions import month_start
from ticketscope.plans.analysis import AS_OF

LEVEL_MONTHS = 6


def monthly_volume(tickets: DataFrame) -> DataFrame:
    """Tickets per partner (null included) and calendar month of creation."""
    return tickets.groupBy("partner_id", month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets")
    )


def close_schedule(closes: DataFrame) -> DataFrame:
    """Fund closes that were not called off, per partner and calendar month."""
    return (
        closes.where(F.col("close_status") != "cancelled")
        .groupBy("partner_id", month_start("scheduled_close_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("closes"))
    )


def forecast_volume(
    volume: DataFrame, schedule: DataFrame, series: DataFrame, start: dt.date = AS_OF, horizon: int = 6
) -> DataFrame:
    """Expected tickets of each series in the `horizon` months from `start`.

    `volume` is as from `monthly_volume`, `schedule` as from `close_schedule`, and `series` lists the
    partner_ids to forecast.  Only volume before `start` is read.

        forecast = level * (month_index + close_lift * (closes - usual closes))

    level and usual closes are the series' means over the LEVEL_MONTHS months before `start`, months
    without tickets included.  month_index tells how busy a month of the year runs against the level
    before it, and close_lift how much each close above the usual number adds.  Both are learned over all
    series, weighted by their volume, from months that follow LEVEL_MONTHS full months of the series.
    A series without tickets is forecast as 0.

    Everything after `volume` works on one row per series and month.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    end = F.add_months(F.lit(start), horizon).cast("timestamp_ntz")
    history = volume.where(F.col("month") < begin)
    earliest = F.least(
        F.to_date(history.select(F.min("month")).scalar()), F.add_months(F.lit(start), -LEVEL_MONTHS)
    )
    months = F.sequence(earliest, F.add_months(F.lit(start), horizon - 1), F.expr("interval 1 month")).cast("array<timestamp_ntz>")
    no_count = F.lit(0).cast("long")
    grid = series.select("partner_id", F.explode(months).alias("month"))
    cells = (
        grid.select("partner_id", "month", no_count.alias("tickets"), no_count.alias("closes"), F.lit(True).alias("asked"))
        .unionByName(history.select("partner_id", "month", "tickets", no_count.alias("closes"), F.lit(False).alias("asked")))
        .unionByName(schedule.select("partner_id", "month", no_count.alias("tickets"), "closes", F.lit(False).alias("asked")))
        .groupBy("partner_id", "month")
        .agg(F.sum("tickets").alias("tickets"), F.sum("closes").alias("closes"), F.max("asked").alias("asked"))
        .where("asked")
    )
    whole = Window.partitionBy("partner_id")
    before = whole.orderBy("month").rowsBetween(-LEVEL_MONTHS, -1)
    cells = (
        cells.withColumn("level", F.coalesce(F.avg("tickets").over(before), F.lit(0.0)))
        .withColumn("extra_closes", F.col("closes") - F.coalesce(F.avg("closes").over(before), F.lit(0.0)))
        .withColumn("first_month", F.min(F.when(F.col("tickets") > 0, F.col("month"))).over(whole))
        .withColumn("month_of_year", F.month("month"))
    )
    learned = cells.where(
        (F.col("month") < begin)
        & (F.col("month") >= F.add_months(F.to_date("first_month"), LEVEL_MONTHS).cast("timestamp_ntz"))
        & (F.col("level") > 0)
    )
    index = learned.groupBy("month_of_year").agg((F.sum("tickets") / F.sum("level")).alias("month_index"))
    # Least squares for the share of the level that one more close adds.
    load = F.col("level") * F.col("extra_closes")
    surprise = F.col("tickets") - F.col("level") * F.col("month_index")
    lift = (
        learned.join(index, "month_of_year")
        .select(F.try_divide(F.sum(load * surprise), F.sum(load * load)))
        .scalar()
    )
    at_start = F.when(F.col("month") == begin, F.struct("level", (F.col("closes") - F.col("extra_closes")).alias("closes")))
    ahead = (
        cells.withColumn("usual", F.max(at_start).over(whole))
        .where((F.col("month") >= begin) & (F.col("month") < end))
        .join(index, "month_of_year", "left")
        .withColumn("month_index", F.coalesce("month_index", F.lit(1.0)))
        .withColumn("close_lift", F.coalesce(lift, F.lit(0.0)))
    )
    factor = F.col("month_index") + F.col("close_lift") * (F.col("closes") - F.col("usual.closes"))
    return ahead.select(
        F.col("month").alias("forecast_month"),
        "partner_id",
        F.col("usual.level").alias("baseline_tickets"),
        F.col("closes").alias("scheduled_closes"),
        "month_index",
        "close_lift",
        F.greatest(F.col("usual.level") * factor, F.lit(0.0)).alias("expected_tickets"),
    )


def _all_series(volume: DataFrame, closes: DataFrame, partners: DataFrame) -> DataFrame:
    ids = volume.select("partner_id").unionByName(closes.select("partner_id")).unionByName(partners.select("partner_id"))
    return ids.distinct()


def ticket_volume_forecast(
    volume: DataFrame, closes: DataFrame, partners: DataFrame, start: dt.date = AS_OF, horizon: int = 6
) -> DataFrame:
    """`forecast_volume` for every partner known from a ticket, a fund close or the partner table."""
    found = forecast_volume(volume, close_schedule(closes), _all_series(volume, closes, partners), start, horizon)
    names = partners.select("partner_id", "partner_name")
    return found.join(names, "partner_id", "left").select(
        "forecast_month", "partner_id", "partner_name", "baseline_tickets", "scheduled_closes", "month_index",
        "close_lift", "expected_tickets",
    )


def forecast_backtest(
    volume: DataFrame, closes: DataFrame, partners: DataFrame, start: dt.date = dt.date(2026, 1, 1), horizon: int = 6
) -> DataFrame:
    """Mean absolute error of the forecast from `start` on, beside that of the recent level.

    One row per partner (null included) with its held-out volumes and their forecasts in month order.  The
    recent level is the mean of the LEVEL_MONTHS months before `start`.
    """
    months = forecast_volume(volume, close_schedule(closes), _all_series(volume, closes, partners), start, horizon)
    forecast = months.select(
        "partner_id", F.col("forecast_month").alias("month"), F.lit(0).cast("long").alias("tickets"),
        "expected_tickets", "baseline_tickets",
    )
    begin, end = F.lit(start).cast("timestamp_ntz"), F.add_months(F.lit(start), horizon).cast("timestamp_ntz")
    seen = volume.where((F.col("month") >= begin) & (F.col("month") < end))
    cells = (
        forecast.unionByName(seen, allowMissingColumns=True)
        .groupBy("partner_id", "month")
        .agg(F.sum("tickets").alias("actual"), F.max("expected_tickets").alias("forecast"), F.max("baseline_tickets").alias("level"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("month", "actual", "forecast")))  # one entry for each month
    per_partner = cells.groupBy("partner_id").agg(
        in_order.alias("months"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_mae"),
        F.max("level").alias("recent_level"),
        F.avg(F.abs(F.col("level") - F.col("actual"))).alias("level_mae"),
    )
    return per_partner.select(
        "partner_id",
        F.col("months.actual").alias("actual"),
        F.col("months.forecast").alias("forecast"),
        "forecast_mae",
        "recent_level",
        "level_mae",
        (F.col("forecast_mae") < F.col("level_mae")).alias("beats_level"),
    )


# ---- label model -----------------------------------------------------------------

SETTLED_TYPES = ("investor", "rm")
SETTLED_COLUMNS = ("created_at", "requester_type", "partner_id", "partner_label")
LABEL_FEATURES = 1 << 13


def settled_tickets(resolved_one: DataFrame) -> DataFrame:
    """Tickets with a label whose partner an email match settles."""
    return resolved_one.where(
        F.col("requester_type").isin(*SETTLED_TYPES)
        & F.col("partner_id").isNotNull()
        & F.col("partner_label").isNotNull()
    ).select("created_at", F.col("partner_label").alias("label"), "partner_id")


def _with_pieces(labels: DataFrame) -> DataFrame:
    """Adds each label's character trigrams and the label itself, the model's features."""
    padded = F.concat(F.lit(" "), F.col("label"), F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1)))
    trigrams = F.transform(starts, lambda i: F.substring(padded, i, 3))
    return labels.withColumn("pieces", F.array_append(trigrams, F.concat(F.lit("label:"), F.col("label"))))


def fit_label_model(settled: DataFrame) -> PipelineModel | None:
    """Naive Bayes from label pieces to partners; None without settled tickets.

    Tickets are first counted per label and partner, so learning works on distinct labels.  The model holds
    LABEL_FEATURES numbers for each partner.
    """
    counted = settled.groupBy("label", "partner_id").agg(F.count(F.lit(1)).cast("double").alias("tickets"))
    if counted.isEmpty():
        return None
    partner = StringIndexer(inputCol="partner_id", outputCol="partner", stringOrderType="alphabetAsc").fit(counted)
    stages = [
        HashingTF(inputCol="pieces", outputCol="features", numFeatures=LABEL_FEATURES),
        NaiveBayes(labelCol="partner", weightCol="tickets", smoothing=0.1),
        IndexToString(inputCol="prediction", outputCol="predicted_partner_id", labels=partner.labels),
    ]
    return Pipeline(stages=stages).fit(partner.transform(_with_pieces(counted)))


def predict_partners(labels: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(label, predicted_partner_id, confidence) for distinct labels; nulls without a model."""
    if model is None:
        return labels.select(
            "label", F.lit(None).cast("string").alias("predicted_partner_id"), F.lit(None).cast("double").alias("confidence")
        )
    confidence = F.array_max(vector_to_array("probability"))
    return model.transform(_with_pieces(labels)).select("label", "predicted_partner_id", confidence.alias("confidence"))


def label_partner_model(
    resolved_one: DataFrame, label_map: DataFrame, staged_tickets: DataFrame, partners: DataFrame
) -> DataFrame:
    """Predicted partner for every label no keyword rule recognises."""
    settled = settled_tickets(resolved_one)
    unknown = label_map.where(F.col("is_unrecognised_label") & (F.length("partner_label") > 0)).select(
        F.col("partner_label").alias("label")
    ).distinct()
    support = settled.groupBy("label").agg(F.count(F.lit(1)).alias("training_tickets"))
    rows = staged_tickets.groupBy(F.col("partner_label").alias("label")).agg(F.count(F.lit(1)).alias("ticket_rows"))
    names = partners.select(F.col("partner_id").alias("predicted_partner_id"), "partner_name")
    out = (
        predict_partners(unknown, fit_label_model(settled))
        .join(support, "label", "left")
        .join(rows, "label", "left")
        .join(names, "predicted_partner_id", "left")
    )
    return out.select(
        F.col("label").alias("partner_label"),
        "predicted_partner_id",
        F.col("partner_name").alias("predicted_partner_name"),
        "confidence",
        F.coalesce(F.col("training_tickets"), F.lit(0)).cast("long").alias("training_tickets"),
        F.coalesce(F.col("ticket_rows"), F.lit(0)).cast("long").alias("ticket_rows"),
    )


def label_model_quality(
    resolved_one: DataFrame, label_map: DataFrame, cutoff: dt.date = dt.date(2026, 1, 1)
) -> DataFrame:
    """How often the model, learned from tickets before `cutoff`, names the right partner afterwards.

    One row per partner and kind of label (recognised by a keyword rule or not), with the partners named.
    """
    settled = settled_tickets(resolved_one)
    later = F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz")
    held_out = settled.where(later).groupBy("label", "partner_id").agg(F.count(F.lit(1)).alias("tickets"))
    named = predict_partners(held_out.select("label").distinct(), fit_label_model(settled.where(~later)))
    kinds = label_map.select(F.col("partner_label").alias("label"), "is_unrecognised_label").distinct()
    answers = (
        held_out.join(named, "label")
        .join(kinds, "label")
        .groupBy("partner_id", "is_unrecognised_label", "predicted_partner_id")
        .agg(F.sum("tickets").alias("tickets"))
    )
    right = F.when(F.col("predicted_partner_id") == F.col("partner_id"), F.col("tickets")).otherwise(0)
    return (
        answers.groupBy("partner_id", "is_unrecognised_label")
        .agg(
            F.sum("tickets").alias("held_out"),
            F.sum(right).alias("correct"),
            F.collect_list(F.struct("predicted_partner_id", "tickets")).alias("confusion"),  # one entry per partner
        )
        .select(
            "partner_id", "is_unrecognised_label", "held_out", "correct",
            (F.col("correct") / F.col("held_out")).alias("accuracy"), "confusion",
        )
    )
