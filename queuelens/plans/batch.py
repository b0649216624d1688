"""Named batch jobs over a folder of service logs.

Each public function takes ``(spark, data_dir)``, reads the logs it needs
from ``data_dir`` with declared schemas, and returns the job's result as a
DataFrame. Jobs whose purpose is to deliver a table also have a ``*_to``
variant that writes it; functions that must write to produce their result
(model saving, folder round trips) use a fresh folder under the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.columns import utc_timestamp
from queuelens.functions.sizing import scratch_path
from queuelens.operators import (
    admission,
    checks,
    forecast,
    incidents,
    metrics,
    models,
    planning,
    replies as reply_ops,
    reports,
    resolution,
    retries,
    runs as run_ops,
    scoring,
)
from queuelens.sources import read_requests, read_table, table_path, write_replies, write_table
from queuelens.sources.archive import archive_logs as file_logs
from queuelens.sources.schemas import REPLIES

# Cut-off used by the point-in-time reports.
DEFAULT_AS_OF = "2026-05-04 10:00:00"
# Cut-off used to choose requests to redrive.
REDRIVE_AS_OF = "2026-05-04 12:00:00"
# Traffic span of the logs, for uptime accounting.
TRAFFIC_SPAN = ("2026-05-04 08:00:00", "2026-05-04 12:00:00")
# Model whose feature record is conformed, and the two versions compared.
CONFORM_MODEL_ID = 202
QUALITY_MODEL_IDS = (201, 202)
# Registered name of the quality model; requests from this time on test a retrained one.
QUALITY_MODEL_NAME = "quality-linear"
RETRAIN_CUT = "2026-05-04 11:00:00"
# Requests from this time on have their timeouts forecast from earlier ones.
FORECAST_CUT = "2026-05-04 11:00:00"
# When the row of each log happened.
EVENT_TIMES = {"requests": "submitted_at", "replies": "replied_at", "feedback": "labeled_at"}


def _logs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# --- reading, scoring and delivering -------------------------------------------------


def read_request_log(spark: SparkSession, data_dir: str, num_partitions: int | None = None) -> DataFrame:
    """Every request row as stored, with the declared schema."""
    return read_requests(spark, table_path(data_dir, "requests"), num_partitions=num_partitions)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shared document scored by its text length, ``doc_id`` as the request id."""
    return scoring.score_documents(read_table(spark, data_dir, "documents"))


def stamp_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents turned into requests with fresh ids, one submit time, no timeout."""
    docs = read_table(spark, data_dir, "documents").select(F.col("text").alias("foo"))
    return scoring.stamp_requests(docs).select("request_id", "foo", "submitted_at", "timeout_ms", "rejected")


def score_request_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row with the code-point length of ``foo`` appended."""
    (req,) = _logs(spark, data_dir, "requests")
    return scoring.score_length(req).select("request_id", "foo", "foo_length")


def request_rows_to_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted request rows (copies included) shaped as replies with this run's reply time."""
    (req,) = _logs(spark, data_dir, "requests")
    admitted = req.filter(~F.col("rejected"))
    return scoring.to_replies(scoring.score_length(admitted)).select(
        "request_id", "result", "submitted_at", "replied_at"
    )


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies for every distinct admitted request, scored by the length of ``foo``."""
    (req,) = _logs(spark, data_dir, "requests")
    return scoring.score_admitted(req)


def score_request_batch_to(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the batch replies table to ``out``, replacing earlier output."""
    write_table(score_request_batch(spark, data_dir), out)


def write_reply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the reply log to a new folder in Parquet and read back what landed."""
    out = scratch_path(spark, "replies")
    write_replies(read_table(spark, data_dir, "replies"), out)
    return spark.read.schema(REPLIES).parquet(out)


def score_with_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request scored by the registered model it asked for."""
    req, mod = _logs(spark, data_dir, "requests", "models")
    return scoring.score_with_registered_model(req, mod)


def conform_model_features(spark: SparkSession, data_dir: str, model_id: int = CONFORM_MODEL_ID) -> DataFrame:
    """Feature records of one model's requests in the shape of its declared schema."""
    req, mod = _logs(spark, data_dir, "requests", "models")
    row = mod.filter(F.col("model_id") == model_id).select("feature_schema").first()
    if row is None:
        raise ValueError(f"model {model_id} is not in the registry")
    schema = scoring.parse_feature_schema(row["feature_schema"])
    rows = resolution.distinct_requests(req.filter(F.col("model_id") == model_id))
    return scoring.conform_features(rows, schema)


def conform_model_features_to(spark: SparkSession, data_dir: str, clean: str, quarantine: str) -> None:
    """Write conformed records to ``clean`` and rows with an error to ``quarantine``."""
    out = conform_model_features(spark, data_dir).cache()
    write_table(out.filter(F.col("error").isNull()), clean)
    write_table(out.filter(F.col("error").isNotNull()), quarantine)
    out.unpersist()


# --- resolution ---------------------------------------------------------------------


def resolve_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final state per distinct request: the outcomes table."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return resolution.request_outcomes(req, rep)


def resolve_request_outcomes_to(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the outcomes table to ``out``; a rerun replaces it."""
    write_table(resolve_request_outcomes(spark, data_dir), out)


def request_outcomes_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every request resolved as it stood at ``as_of``."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return resolution.resolve(req, rep, as_of).select("request_id", "submitted_at", "status", "result")


def completed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests completed by an on-time first reply."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return resolution.completed_requests(req, rep)


def timed_out_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose deadline passed with no on-time reply."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return resolution.timed_out_requests(req, rep)


def unmatched_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply rows that found no waiting request, with the reason."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return resolution.unmatched_replies(req, rep)


def first_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """First reply and reply count per id in the reply log."""
    (rep,) = _logs(spark, data_dir, "replies")
    return resolution.first_replies(rep).drop("echoed_at")


def with_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests with their deadline."""
    (req,) = _logs(spark, data_dir, "requests")
    return resolution.with_deadline(req)


def with_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply row with its latency."""
    (rep,) = _logs(spark, data_dir, "replies")
    return resolution.with_latency(rep)


def late_reply_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply rows at or after their request's deadline."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return resolution.late_replies(req, rep)


def pending_requests_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requests unresolved at ``as_of``."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return resolution.pending_as_of(req, rep, as_of)


def redrive_unanswered_requests(spark: SparkSession, data_dir: str, as_of=REDRIVE_AS_OF) -> DataFrame:
    """Admitted requests worth resubmitting at ``as_of``."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return resolution.unanswered_requests(req, rep, as_of)


def redrive_unanswered_requests_to(spark: SparkSession, data_dir: str, out: str, as_of=REDRIVE_AS_OF) -> None:
    """Write the requests to redrive at ``as_of`` to ``out`` (same ``as_of``, same rows)."""
    write_table(redrive_unanswered_requests(spark, data_dir, as_of), out)


def backfill_missing_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies to add for admitted requests that never got one."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return resolution.missing_replies(req, rep)


def backfill_replies_into(spark: SparkSession, requests_path: str, replies_path: str) -> int:
    """Score unanswered admitted requests and append their replies to the table at ``replies_path``.

    Appended rows carry the reply log's columns (unknown run fields null,
    ``replied_at`` and ``logged_at`` the time of the backfill). Returns the
    number of rows appended; a rerun appends none.
    """
    req = read_requests(spark, requests_path)
    rep = spark.read.schema(REPLIES).parquet(replies_path)
    added = resolution.missing_replies(req, rep)
    now = F.current_timestamp()
    rows = added.select(
        "request_id",
        F.lit(None).cast("long").alias("run_id"),
        F.lit(None).cast("long").alias("epoch_id"),
        F.lit(None).cast("int").alias("partition_id"),
        "result",
        "submitted_at",
        now.alias("replied_at"),
        now.alias("logged_at"),
    )
    staged = scratch_path(spark, "backfill")
    rows.write.parquet(staged)
    staged_rows = spark.read.schema(REPLIES).parquet(staged)
    n = staged_rows.count()
    if n:
        staged_rows.write.mode("append").parquet(replies_path)
    return n


# --- replies audits -----------------------------------------------------------------


def dedupe_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply log with re-delivered copies removed."""
    (rep,) = _logs(spark, data_dir, "replies")
    return reply_ops.dedupe_replies(rep)


def dedupe_replies_to(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the deduplicated replies table to ``out``; a rerun replaces it."""
    write_table(dedupe_replies(spark, data_dir), out)


def epoch_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and epoch: rows, requests, partitions, time span."""
    (rep,) = _logs(spark, data_dir, "replies")
    return reply_ops.epoch_delivery_summary(rep)


def replayed_replies_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: copies delivered and requests scored again."""
    (rep,) = _logs(spark, data_dir, "replies")
    return reply_ops.replayed_replies_by_run(rep)


# --- meters -------------------------------------------------------------------------


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's counters over the whole log."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return metrics.request_counters(req, rep)


def request_counters_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's counters per minute of submit time."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return metrics.request_counters_by_window(req, rep)


def latency_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two latency timers over the whole log."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return metrics.latency_timers(spark, req, rep)


def latency_timers_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two latency timers per minute of submit time."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return metrics.latency_timers_by_window(req, rep)


def queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue depth per node at each second's end."""
    (req,) = _logs(spark, data_dir, "requests")
    return metrics.queue_depth(req)


def in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved admitted requests per node at each second's end."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return metrics.in_flight(req, rep)


def peak_queue_depth_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest sampled queue depth and in-flight count per node and minute."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return metrics.peak_gauges_by_window(metrics.queue_depth(req), metrics.in_flight(req, rep))


def admit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission re-decided with the queue capacity as a per-second quota per node."""
    (req,) = _logs(spark, data_dir, "requests")
    return admission.admit_requests(req)


# --- reports ------------------------------------------------------------------------


def lang_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour and declared language."""
    (req,) = _logs(spark, data_dir, "requests")
    return reports.lang_traffic_by_hour(req)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles per model and five minutes."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return reports.latency_percentiles(req, rep)


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-request latency per model and hour in power-of-two buckets."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return reports.latency_histogram(req, rep)


def caller_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-caller usage and service quality."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return reports.caller_usage(req, rep)


def model_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly service levels per model."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return reports.model_sla_report(req, rep)


def distinct_callers_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct callers and requests per hour."""
    (req,) = _logs(spark, data_dir, "requests")
    return reports.distinct_callers_by_hour(req)


def queue_wait_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue wait and service time per node and minute."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return reports.queue_wait_breakdown(req, rep)


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 slowest completed requests per node."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return reports.slowest_requests(req, rep)


def top_callers_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest callers per hour."""
    (req,) = _logs(spark, data_dir, "requests")
    return reports.top_callers_by_hour(req)


def rejection_report_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejections per node and minute."""
    (req,) = _logs(spark, data_dir, "requests")
    return reports.rejection_report_by_node(req)


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of log rows per table and hour."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return reports.late_row_audit(req, rep)


def sliding_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and admissions per node over sliding one-minute windows."""
    (req,) = _logs(spark, data_dir, "requests")
    return reports.sliding_throughput(req)


def caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of each caller's activity."""
    (req,) = _logs(spark, data_dir, "requests")
    return reports.caller_sessions(req)


def timeout_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node-minutes with a timeout rate above five percent."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return reports.timeout_rate_alerts(req, rep)


def request_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide lookup row per request."""
    req, rep, fb = _logs(spark, data_dir, "requests", "replies", "feedback")
    return reports.request_trace(req, rep, models.latest_labels(fb))


def request_trace_to(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the trace table to ``out``, one row per request_id."""
    write_table(request_trace(spark, data_dir), out)


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request whose caller got an error, with its message and stage."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return incidents.failed_requests(req, rep)


def caller_quota_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callers and minutes above the quota of requests."""
    (req,) = _logs(spark, data_dir, "requests")
    return incidents.caller_quota_breaches(req)


def feature_drift_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of text lengths from the labelled requests, per model and hour."""
    req, fb = _logs(spark, data_dir, "requests", "feedback")
    return incidents.feature_drift_by_hour(req, models.latest_labels(fb))


def service_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of minutes with too many timeouts per node, and their impact."""
    req, rep, r = _logs(spark, data_dir, "requests", "replies", "runs")
    return incidents.service_incidents(req, rep, r)


def meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's meters as read at each minute's end."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return incidents.meter_readings(req, rep)


# --- planning -------------------------------------------------------------------------


def advise_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeout that each model's callers should use, and what would fail with it."""
    return planning.advise_timeouts(*_logs(spark, data_dir, "models", "requests", "replies"))


def reusable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per model whose text had already been scored."""
    return planning.reusable_scores(*_logs(spark, data_dir, "requests", "replies"))


def compare_launch_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service time under each combination of launch settings."""
    return planning.compare_launch_settings(*_logs(spark, data_dir, "runs", "requests", "replies"))


def predict_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a timeout for each later request, by a saved model of earlier ones."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    fitted = forecast.fit_timeout_forecast(req, rep, FORECAST_CUT)
    model = models.save_and_reload(fitted, scratch_path(spark, "timeout-forecast"))
    return forecast.forecast_timeouts(model, req, FORECAST_CUT)


def archive_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """File the logs by hour in a new archive and return the list of what each hour holds."""
    return archive_logs_to(spark, data_dir, scratch_path(spark, "archive"))


def archive_logs_to(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Add the logs' rows to the archive in ``folder``, whose earlier rows stay; return its list of hours."""
    return file_logs({name: (read_table(spark, data_dir, name), at) for name, at in EVENT_TIMES.items()}, folder)


# --- checks ---------------------------------------------------------------------------


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row with its validity and the first failing check."""
    req, mod = _logs(spark, data_dir, "requests", "models")
    return checks.check_requests(req, mod).select("request_id", "logged_at", "valid", "reason")


def validate_requests_to(spark: SparkSession, data_dir: str, clean: str, quarantine: str) -> None:
    """Write valid request rows to ``clean`` and the others with their reason to ``quarantine``."""
    req, mod = _logs(spark, data_dir, "requests", "models")
    checked = checks.check_requests(req, mod)
    staged = scratch_path(spark, "checked-requests")
    checked.write.parquet(staged)
    rows = spark.read.parquet(staged)
    write_table(rows.filter("valid").drop("valid", "reason"), clean)
    write_table(rows.filter(~F.col("valid")).drop("valid"), quarantine)


def validate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch configurations checked, with the parsed trigger interval."""
    (r,) = _logs(spark, data_dir, "runs")
    return run_ops.validate_runs(r)


def model_registry_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to unknown, broken or not-live models."""
    req, mod = _logs(spark, data_dir, "requests", "models")
    return models.model_registry_violations(req, mod)


# --- runs -------------------------------------------------------------------------------


def run_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, restarts, failed launches and up/down time per node."""
    (r,) = _logs(spark, data_dir, "runs")
    return run_ops.run_uptime(r, *TRAFFIC_SPAN)


def restart_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downtime and queued requests for each restart."""
    r, req = _logs(spark, data_dir, "runs", "requests")
    return run_ops.restart_gaps(r, req)


def run_option_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's session options, last setting winning."""
    (r,) = _logs(spark, data_dir, "runs")
    return run_ops.run_option_audit(r)


def lost_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted requests never dequeued or answered, with the serving run."""
    req, rep, r = _logs(spark, data_dir, "requests", "replies", "runs")
    return run_ops.lost_requests(req, rep, r)


# --- retries ------------------------------------------------------------------------------


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root and attempt number of each request."""
    (req,) = _logs(spark, data_dir, "requests")
    return retries.retry_chains(req)


def logical_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logical call judged across its retries."""
    req, rep = _logs(spark, data_dir, "requests", "replies")
    return retries.logical_call_outcomes(req, rep, retries.retry_chains(req))


def retry_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts per logical call, per caller."""
    (req,) = _logs(spark, data_dir, "requests")
    return retries.retry_amplification(req, retries.retry_chains(req))


# --- labels and models ----------------------------------------------------------------------


def latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current label per request."""
    (fb,) = _logs(spark, data_dir, "feedback")
    return models.latest_labels(fb)


def fit_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of the current label on text length."""
    req, fb = _logs(spark, data_dir, "requests", "feedback")
    return models.fit_length_regression(models.training_rows(req, models.latest_labels(fb)))


def _fit_and_reload(spark: SparkSession, req: DataFrame, fb: DataFrame):
    labels = models.latest_labels(fb)
    train = resolution.requests_by_id(req.select("request_id", "foo")).join(
        labels.select("request_id", "label"), "request_id"
    )
    fitted = models.fit_length_pipeline(train)
    return models.save_and_reload(fitted, scratch_path(spark, "quality-model"))


def retrain_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a new quality model on earlier requests; test it and the registered versions on later ones."""
    req, fb, registry = _logs(spark, data_dir, "requests", "feedback", "models")
    rows = models.quality_features(req, models.latest_labels(fb))
    earlier = F.col("submitted_at") < utc_timestamp(RETRAIN_CUT)
    fitted = models.fit_quality_candidate(rows.where(earlier))
    candidate = models.save_and_reload(fitted, scratch_path(spark, "quality-candidate"))
    # The versions of one model are few.
    versions = registry.where(F.col("name") == QUALITY_MODEL_NAME).select("model_id", "intercept", "slope").collect()
    scorers = {str(v.model_id): F.lit(v.intercept) + F.lit(v.slope) * F.col("length") for v in versions}
    tested = candidate.transform(rows.where(~earlier))
    return models.compare_scorers(tested, {"candidate": F.col("prediction")} | scorers)


def score_with_fitted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the length regression, then score every distinct request."""
    req, fb = _logs(spark, data_dir, "requests", "feedback")
    model = _fit_and_reload(spark, req, fb)
    rows = resolution.distinct_requests(req.select("request_id", "foo"))
    return models.score_with_pipeline(model, rows).select("request_id", "prediction")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a saved multi-stage model to every request row, appending one double score."""
    req, fb = _logs(spark, data_dir, "requests", "feedback")
    model = _fit_and_reload(spark, req, fb)
    return models.score_with_pipeline(model, req, "score").select(
        "request_id", "model_id", "submitted_at", "score"
    )


def model_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered results against later labels, per model."""
    req, rep, fb = _logs(spark, data_dir, "requests", "replies", "feedback")
    return models.model_error_report(req, rep, models.latest_labels(fb))


def model_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both quality-model versions' scores compared per hour."""
    req, mod = _logs(spark, data_dir, "requests", "models")
    return models.model_version_diff(req, mod, *QUALITY_MODEL_IDS)


def reply_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First replies that disagree with rescoring by the registered model."""
    req, rep, mod = _logs(spark, data_dir, "requests", "replies", "models")
    return models.reply_reconciliation(req, rep, mod, resolution.first_replies(rep))
