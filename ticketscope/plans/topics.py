"""Topics for tickets that nobody tagged, learned from the subjects of those that somebody did."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions import norm, space_trim
from ticketscope.operators.joins import count_rows, hot_keys, join_hot_spread
from ticketscope.plans.analysis import ticket_tag_set

ENOUGH_TICKETS = 10  # with one subject, for their commonest topic to count without regard to its wording
SUBJECT_FEATURES = 1 << 16


def ticket_topics(current: DataFrame) -> DataFrame:
    """(ticket_id, subject, key, topics): `key` is the subject without case, outer spaces and leading "Re:"."""
    key = space_trim(F.regexp_replace(norm("subject"), r"^(re:[\s\u00a0]*)+", ""))
    topics = F.coalesce(ticket_tag_set(F.lower("tags")), F.array().cast("array<string>"))
    return current.select("ticket_id", "subject", key.alias("key"), topics.alias("topics"))


def _with_pieces(subjects: DataFrame) -> DataFrame:
    """`pieces`: the distinct words of a subject."""
    words = F.regexp_extract_all("key", F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return subjects.withColumn("pieces", F.array_distinct(words))


def suggest_topics(subjects: DataFrame, tagged: DataFrame) -> DataFrame:
    """(key, suggested_tag) for each of the distinct non-null `subjects`; no rows if nothing is tagged.

    `tagged` are `ticket_topics` that have topics.  They are counted by subject and topic first, so learning works
    on distinct subjects, and the model holds SUBJECT_FEATURES numbers for each topic.
    """
    votes = tagged.where("key is not null").select("key", F.explode("topics").alias("topic"))
    votes = votes.groupBy("key", "topic").agg(F.count(F.lit(1)).cast("double").alias("tickets"))
    if votes.isEmpty():
        return subjects.select("key", F.lit(None).cast("string").alias("suggested_tag")).limit(0)
    known = tagged.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= ENOUGH_TICKETS)
    commonest = votes.join(known, "key").groupBy("key").agg(F.max_by("topic", F.struct("tickets", "topic")).alias("commonest"))
    topic = StringIndexer(inputCol="topic", outputCol="label", stringOrderType="alphabetAsc").fit(votes)
    stages = [
        HashingTF(inputCol="pieces", outputCol="features", numFeatures=SUBJECT_FEATURES),
        NaiveBayes(labelCol="label", weightCol="tickets", smoothing=0.1),
        IndexToString(inputCol="prediction", outputCol="by_wording", labels=topic.labels),
    ]
    model = Pipeline(stages=stages).fit(topic.transform(_with_pieces(votes)))
    judged = model.transform(_with_pieces(subjects)).select("key", "by_wording")
    return judged.join(commonest, "key", "left").select("key", F.coalesce("commonest", "by_wording").alias("suggested_tag"))


def suggest_tags(tickets: DataFrame) -> DataFrame:
    """A topic for each ticket without one; null where the subject is null or blank.

    `tickets` is as from `ticket_topics` and read several times, so pass a stored table.
    """
    tagged, untagged = tickets.where(F.size("topics") > 0), tickets.where(F.size("topics") == 0)
    worded = F.col("subject").rlike(r"[^\s\p{Z}]")
    asked = untagged.where(worded)
    counted = count_rows(asked, "key")
    suggested = suggest_topics(counted.select("key"), tagged)
    rows = untagged.select("ticket_id", "subject", F.when(worded, F.col("key")).alias("key"))
    found = join_hot_spread(rows, suggested, ["key"], hot_keys(counted, ["key"]), "ticket_id", "left")
    return found.select("ticket_id", "subject", "suggested_tag")
