"""Row checks that split a log into clean rows and quarantined ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.features import is_json_object

# Canonical request id: lower-case hex UUID in 8-4-4-4-12 groups.
REQUEST_ID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def check_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Every request row with ``valid`` and the first failing check as ``reason``.

    Checks, in order: ``duplicate`` (all but one row of each request_id),
    ``bad_id``, ``unknown_model``, ``bad_extra`` (not a JSON object),
    ``bad_times`` (dequeued before submitted, or a rejected request dequeued).
    Equal rows are counted first, so a large group of copies becomes one row before the
    kept copy is picked; rows that share an id but differ are ordered by a hash.
    """
    columns = requests.columns
    order = Window.partitionBy("request_id").orderBy(F.xxhash64(*columns), *columns)
    rows = requests.groupBy(*columns).agg(F.count("*").alias("copies")).withColumn("rank", F.row_number().over(order))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    known = models.select("model_id", F.lit(True).alias("known_model")).distinct()
    rows = rows.join(known, "model_id", "left")
    reason = (
        F.when((F.col("rank") > 1) | (F.col("copy") > 1), F.lit("duplicate"))
        .when(~F.coalesce(F.col("request_id").rlike(REQUEST_ID_PATTERN), F.lit(False)), F.lit("bad_id"))
        .when(F.col("known_model").isNull(), F.lit("unknown_model"))
        .when(F.col("extra").isNotNull() & ~F.coalesce(is_json_object("extra"), F.lit(False)), F.lit("bad_extra"))
        .when(
            F.coalesce(F.col("dequeued_at") < F.col("submitted_at"), F.lit(False))
            | (F.col("rejected") & F.col("dequeued_at").isNotNull()),
            F.lit("bad_times"),
        )
    )
    return rows.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).select(
        *columns, "reason", "valid"
    )
