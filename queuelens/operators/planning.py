"""Advice on how to run the service, worked out from its logs: timeouts, reuse of scores, launch settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.columns import MINUTE_US, micros_between
from queuelens.operators.reports import PERCENTILE_ACCURACY
from queuelens.operators.resolution import first_replies, requests_by_id
from queuelens.operators.runs import validate_runs

FIRST_REPLY = ["request_id", "run_id", "result", "replied_at"]


def _with_first_reply(requests: DataFrame, replies: DataFrame, *columns: str) -> DataFrame:
    """Distinct admitted requests with their first reply, whose columns are null if there is none."""
    admitted = requests_by_id(requests.where(~F.col("rejected")).select("request_id", *columns))
    return admitted.join(first_replies(replies.select(*FIRST_REPLY)), "request_id", "left")


def advise_timeouts(models: DataFrame, requests: DataFrame, replies: DataFrame, percent: int = 99) -> DataFrame:
    """Per registered model: the shortest timeout that ``percent`` of its answers would have met.

    ``advised_ms`` is null for a model without answers. ``current_failures`` and
    ``advised_failures`` count the requests that would fail under the registry's timeout and
    under the advised one: those without a reply or with one at or after it.

    Latencies are counted per model and whole millisecond before they are put in order, so a busy
    model costs one row per distinct latency there.
    """
    # A reply meets a timeout of so many milliseconds if its latency has fewer whole ones.
    whole_ms = F.floor(micros_between("replied_at", "submitted_at") / 1000)
    counts = (
        _with_first_reply(requests, replies, "model_id", "submitted_at")
        .groupBy("model_id", whole_ms.alias("whole_ms"))
        .agg(F.count("*").alias("n"))
    )
    model = Window.partitionBy("model_id")
    faster = model.orderBy(F.asc_nulls_last("whole_ms")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = F.when(F.col("whole_ms").isNotNull(), F.col("n"))
    enough = F.col("met") * 100 >= F.col("answered") * percent
    advised = F.when(F.col("whole_ms").isNotNull() & enough, F.greatest(F.col("whole_ms") + 1, F.lit(1)))
    measured = (
        models.select("model_id", F.col("default_timeout_ms").alias("current_ms"))
        .join(counts, "model_id", "left")
        .withColumns({"met": F.sum(answered).over(faster), "answered": F.sum(answered).over(model)})
        .withColumn("advised_ms", F.min(advised).over(model))
    )

    def failures(timeout: str):
        missed = F.col("whole_ms").isNull() | (F.col("whole_ms") >= F.col(timeout))
        counted = F.coalesce(F.sum(F.when(missed, F.col("n"))), F.lit(0))
        return F.when(F.col(timeout) == 0, F.lit(0)).when(F.col(timeout).isNotNull(), counted).cast("long")

    return (
        measured.groupBy("model_id", "current_ms", "advised_ms")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("requests"),
            F.coalesce(F.max("answered"), F.lit(0)).alias("answered"),
            failures("current_ms").alias("current_failures"),
            failures("advised_ms").alias("advised_failures"),
        )
        .select(
            "model_id", "requests", "answered", "current_ms", "current_failures", "advised_ms", "advised_failures"
        )
    )


def reusable_scores(requests: DataFrame, replies: DataFrame, slice_us: int = MINUTE_US) -> DataFrame:
    """Per model: requests whose text had already been scored when they were submitted.

    The score that could have been reused is the latest one then delivered to another request
    with the same model and text (ties: the lower one). ``differing`` counts the requests that got
    another score than that, ``saved_us`` sums the time that callers of reusable scores waited.

    Submissions and deliveries of a text are put in one order, in which each looks back at the
    latest delivery. A text that is asked all the time is ordered in slices of ``slice_us``;
    each slice starts from the latest delivery of those before it.
    """
    replied, submitted = F.unix_micros("replied_at"), F.unix_micros("submitted_at")
    # The least of several deliveries is the latest, then the one with the lower score.
    delivery = F.struct((-replied).alias("age"), "result", "request_id")
    steps = F.array(
        F.struct(submitted.alias("at"), F.lit(True).alias("asks")),
        F.struct(replied.alias("at"), F.lit(False).alias("asks")),
    )
    text = ["model_id", "text"]
    events = (
        _with_first_reply(requests, replies, "model_id", "foo", "submitted_at")
        .select(
            "request_id",
            "model_id",
            F.coalesce(F.sha2("foo", 256), F.lit("")).alias("text"),
            "result",
            (replied - submitted).alias("waited_us"),
            delivery.alias("delivery"),
            F.inline(steps),
        )
        .where("asks or result is not null")
        .withColumn("delivery", F.when(~F.col("asks"), F.col("delivery")))
        .withColumn("slice", F.floor(F.col("at") / slice_us))
    )
    before = (Window.unboundedPreceding, -1)
    slices = events.groupBy(*text, "slice").agg(F.min("delivery").alias("latest"))
    by_slice = Window.partitionBy(*text).orderBy("slice").rowsBetween(*before)
    carried = slices.select(*text, "slice", F.min("latest").over(by_slice).alias("carried"))
    # Deliveries come before submissions of the same microsecond, and the preferred one last.
    order = ["at", "asks", F.desc("delivery.result"), F.desc("request_id")]
    in_slice = Window.partitionBy(*text, "slice").orderBy(*order).rowsBetween(*before)
    looked_back = events.join(carried, [*text, "slice"]).withColumn(
        "seen", F.coalesce(F.min("delivery").over(in_slice), F.col("carried"))
    )
    # A request whose own reply is dated before it looks back from that reply instead.
    own = F.col("at_submission.request_id") == F.col("request_id")
    per_request = (
        looked_back.groupBy("request_id", "model_id")
        .agg(
            F.max("result").alias("result"),
            F.max("waited_us").alias("waited_us"),
            F.max(F.when(F.col("asks"), F.col("seen"))).alias("at_submission"),
            F.max(F.when(~F.col("asks"), F.col("seen"))).alias("at_reply"),
        )
        .withColumn("source", F.when(own, F.col("at_reply")).otherwise(F.col("at_submission")))
    )
    reusable = F.col("source").isNotNull()
    return per_request.groupBy("model_id").agg(
        F.count("*").alias("requests"),
        F.count_if(reusable).alias("reusable"),
        F.count_if(reusable & (F.col("result") != F.col("source.result"))).alias("differing"),
        F.coalesce(F.sum(F.when(reusable, F.col("waited_us"))), F.lit(0)).alias("saved_us"),
    )


def compare_launch_settings(
    runs: DataFrame, requests: DataFrame, replies: DataFrame, warmup_answers: int = 50
) -> DataFrame:
    """Service time of first replies under each combination of valid launch settings.

    Each run's first ``warmup_answers`` answers are its warm-up and are averaged apart. Service time
    runs from leaving the queue to the reply. A setting left out counts as one of its own.
    """
    settings = ["parallelism", "num_partitions", "trigger_ms"]
    valid = runs.select("run_id", "parallelism", "num_partitions").join(
        validate_runs(runs).where("valid").select("run_id", "trigger_ms"), "run_id"
    )
    taken = requests_by_id(requests.where("dequeued_at is not null").select("request_id", "dequeued_at"))
    answers = (
        first_replies(replies.select(*FIRST_REPLY))
        .join(taken, "request_id")
        .select(
            "run_id",
            F.struct("replied_at", "request_id").alias("answer"),
            micros_between("replied_at", "dequeued_at").alias("service_us"),
        )
    )
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy("answer"))
    warm = (
        answers.select("run_id", "answer", rank.alias("rank"))
        .where(F.col("rank") <= warmup_answers)
        .groupBy("run_id")
        .agg(F.max("answer").alias("last_warm"))
    )
    steady = F.col("answer") > F.col("last_warm")
    timed = answers.join(valid.join(warm, "run_id"), "run_id").select(
        *settings,
        F.lit(0).alias("run"),
        F.when(~steady, F.col("service_us")).alias("warmup_us"),
        F.when(steady, F.col("service_us")).alias("steady_us"),
    )
    none = F.lit(None).cast("long")
    launched = valid.select(*settings, F.lit(1).alias("run"), none.alias("warmup_us"), none.alias("steady_us"))
    return (
        launched.union(timed)
        .groupBy(*settings)
        .agg(
            F.sum("run").alias("runs"),
            F.count_if(F.col("run") == 0).alias("answers"),
            F.avg("warmup_us").alias("warmup_us"),
            F.avg("steady_us").alias("steady_us"),
            F.percentile_approx("steady_us", 0.99, PERCENTILE_ACCURACY).alias("p99_us"),
        )
    )
