"""Declared schemas of the service logs.

Every reader in this package passes one of these schemas explicitly, so a
scan never infers types and a streaming source starts with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("caller_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("node", T.StringType()),
        T.StructField("foo", T.StringType()),
        T.StructField("extra", T.StringType()),
        T.StructField("retry_of", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("timeout_ms", T.IntegerType()),
        T.StructField("rejected", T.BooleanType()),
        T.StructField("dequeued_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

REPLIES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch_id", T.LongType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("result", T.DoubleType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("replied_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("node", T.StringType()),
        T.StructField("query_name", T.StringType()),
        T.StructField("parallelism", T.IntegerType()),
        T.StructField("num_partitions", T.IntegerType()),
        T.StructField("trigger_interval", T.StringType()),
        T.StructField(
            "options",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("checkpoint", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("stopped_at", T.TimestampType()),
        T.StructField("stop_reason", T.StringType()),
    ]
)

MODELS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("input_col", T.StringType()),
        T.StructField("feature_schema", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("slope", T.DoubleType()),
        T.StructField("default_timeout_ms", T.IntegerType()),
        T.StructField("deployed_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)

FEEDBACK = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("labeled_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

# Outcome rows written by the resolution jobs.
OUTCOMES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("result", T.DoubleType()),
        T.StructField("resolved_at", T.TimestampType()),
        T.StructField("latency_us", T.LongType()),
    ]
)

BY_NAME = {
    "requests": REQUESTS,
    "replies": REPLIES,
    "runs": RUNS,
    "models": MODELS,
    "feedback": FEEDBACK,
    "documents": DOCUMENTS,
}
