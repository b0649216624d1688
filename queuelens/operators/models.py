"""Labels, the length regression that stands in for the served model, and model audits.

The quality model is a linear regression of a request's current label on the
code-point length of ``foo``. :func:`fit_length_regression` fits it with
aggregate statistics in one pass (Spark's numerically stable
``covar_pop``/``var_pop``); :func:`fit_length_pipeline` fits the same model as
a Spark ML pipeline that can be saved, reloaded and applied to tables and
streams alike.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from queuelens.functions.columns import length_or_zero
from queuelens.functions.features import json_int_field
from queuelens.operators.resolution import COMPLETED, distinct_requests, requests_by_id, resolve
from queuelens.operators.scoring import score_with_registered_model


def latest_labels(feedback: DataFrame) -> DataFrame:
    """The current label per request: latest ``labeled_at``, ties to the greater label, then smaller source.

    Null labels are ignored; ``n_labels`` counts the non-null label rows.
    """
    order = F.struct(
        (-F.unix_micros("labeled_at")).alias("t"),
        (-F.col("label")).alias("l"),
        F.col("source"),
        F.col("labeled_at"),
        F.col("label"),
    )
    return (
        feedback.filter(F.col("label").isNotNull())
        .groupBy("request_id")
        .agg(F.min(order).alias("cur"), F.count(F.lit(1)).alias("n_labels"))
        .select(
            "request_id",
            F.col("cur.label").alias("label"),
            F.col("cur.labeled_at").alias("labeled_at"),
            F.col("cur.source").alias("source"),
            "n_labels",
        )
    )


def training_rows(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct labelled requests with ``x`` = length of ``foo`` (0 when null) and ``y`` = label."""
    req = requests_by_id(requests.select("request_id", "foo"))
    return req.join(labels.select("request_id", "label"), "request_id").select(
        "request_id",
        length_or_zero("foo").cast("double").alias("x"),
        F.col("label").alias("y"),
    )


def fit_length_regression(rows: DataFrame) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` with an intercept, in one aggregation.

    Returns one row: ``n``, ``intercept``, ``slope``, ``rmse`` (root mean
    squared residual over the training rows).
    """
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    slope = F.col("cxy") / F.col("vx")
    return stats.select(
        "n",
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        F.sqrt(F.greatest(F.col("vy") - slope * F.col("cxy"), F.lit(0.0))).alias("rmse"),
    )


def fit_length_pipeline(rows: DataFrame, input_col: str = "foo", label_col: str = "label"):
    """Fit a Spark ML pipeline: length feature, vector assembly, linear regression.

    ``rows`` holds ``input_col`` and ``label_col``. The pipeline has three
    stages, so a saved model carries its own feature preparation and scores
    raw request rows (tables or streams), appending ``prediction``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    length = SQLTransformer(
        statement=f"SELECT *, CAST(coalesce(length({input_col}), 0) AS DOUBLE) AS text_length FROM __THIS__"
    )
    assemble = VectorAssembler(inputCols=["text_length"], outputCol="features")
    regress = LinearRegression(
        featuresCol="features", labelCol=label_col, solver="normal", regParam=0.0, elasticNetParam=0.0
    )
    return Pipeline(stages=[length, assemble, regress]).fit(rows)


def save_and_reload(model, path: str):
    """Save a fitted pipeline to ``path`` and load it back."""
    from pyspark.ml import PipelineModel

    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score_with_pipeline(model, requests: DataFrame, output_col: str = "prediction") -> DataFrame:
    """Apply a fitted pipeline to request rows (table or stream), one double score per row."""
    scored = model.transform(requests)
    return scored.withColumnRenamed("prediction", output_col) if output_col != "prediction" else scored


def quality_features(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct labelled requests with ``length`` of ``foo``, ``priority`` (0 when absent) and ``label``."""
    rows = requests_by_id(requests.select("request_id", "submitted_at", "foo", "extra"))
    return rows.join(labels.select("request_id", "label"), "request_id").select(
        "submitted_at",
        length_or_zero("foo").cast("double").alias("length"),
        F.coalesce(json_int_field("extra", "priority")[0], F.lit(0)).cast("double").alias("priority"),
        "label",
    )


def fit_quality_candidate(rows: DataFrame):
    """Least-squares fit of ``label`` on ``length`` and ``priority``, as a pipeline that can be saved."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assemble = VectorAssembler(inputCols=["length", "priority"], outputCol="features")
    return Pipeline(stages=[assemble, LinearRegression(labelCol="label", solver="normal", regParam=0.0)]).fit(rows)


def compare_scorers(rows: DataFrame, scorers: dict[str, Column]) -> DataFrame:
    """Error of each named prediction against ``label`` over all rows, and which has the lowest.

    All scorers are measured in one pass. Without rows the errors are null and none is best.
    """
    errors = {name: prediction - F.col("label") for name, prediction in scorers.items()}
    measured = rows.agg(
        F.count("*").alias("n"),
        F.array(
            *(
                F.struct(
                    F.lit(name).alias("scorer"),
                    F.avg(F.abs(error)).alias("mae"),
                    F.sqrt(F.avg(error * error)).alias("rmse"),
                )
                for name, error in errors.items()
            )
        ).alias("scorers"),
    )
    lowest = F.array_min("scorers.rmse").alias("lowest")
    return measured.select("n", lowest, F.inline("scorers")).select(
        "scorer", "n", "mae", "rmse", F.coalesce(F.col("rmse") == F.col("lowest"), F.lit(False)).alias("best")
    )


def model_error_report(requests: DataFrame, replies: DataFrame, labels: DataFrame) -> DataFrame:
    """Per model: bias, mean absolute error and RMSE of answered results against later labels."""
    done = resolve(requests, replies, keep=("model_id",)).filter(
        (F.col("status") == F.lit(COMPLETED)) & F.col("result").isNotNull()
    )
    diff = F.col("result") - F.col("label")
    return (
        done.join(labels.select("request_id", "label"), "request_id")
        .groupBy("model_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(diff).alias("bias"),
            F.avg(F.abs(diff)).alias("mae"),
            F.sqrt(F.avg(diff * diff)).alias("rmse"),
        )
    )


def model_version_diff(
    requests: DataFrame, models: DataFrame, old_id: int = 201, new_id: int = 202
) -> DataFrame:
    """Shadow-score requests of two model versions with both, and compare per hour.

    Both models' coefficients are read from the registry by key (two rows)
    and applied as literals.
    """
    from queuelens.functions.columns import HOUR_US, floor_time

    coef = {
        r["model_id"]: r
        for r in models.filter(F.col("model_id").isin(old_id, new_id))
        .select("model_id", "kind", "intercept", "slope")
        .collect()
    }
    missing = {old_id, new_id} - set(coef)
    if missing:
        raise ValueError(f"models not in the registry: {sorted(missing)}")

    def score(m, L):
        if m["kind"] == "length":
            return L
        return F.lit(m["intercept"]) + F.lit(m["slope"]) * L

    req = distinct_requests(
        requests.filter(F.col("model_id").isin(old_id, new_id)).select("request_id", "foo", "submitted_at")
    )
    L = length_or_zero("foo").cast("double")
    d = score(coef[new_id], L) - score(coef[old_id], L)
    return (
        req.select(floor_time("submitted_at", HOUR_US).alias("hour"), d.alias("d"))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("d").alias("mean_diff"), F.max(F.abs("d")).alias("max_abs_diff"))
    )


def reply_reconciliation(requests: DataFrame, replies: DataFrame, models: DataFrame, first: DataFrame) -> DataFrame:
    """First replies whose result is null or differs from rescoring by the registered model.

    ``first`` is the first reply per id. Differences above
    ``1e-6 * max(1, |expected|)`` count.
    """
    expected = score_with_registered_model(requests, models).withColumnRenamed("result", "expected")
    got = first.select("request_id", "result")
    tol = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(F.col("expected")))
    return (
        expected.join(got, "request_id")
        .filter(F.col("result").isNull() | (F.abs(F.col("result") - F.col("expected")) > tol))
        .select("request_id", "model_id", "result", "expected")
    )


@F.udf(returnType=BooleanType())
def schema_is_struct(text):
    """True when the text is the JSON of a Spark struct schema whose every field, nested ones too, has a known type.

    For registries, which have one row per model.
    """
    try:
        described = json.loads(text)
        return described["type"] == "struct" and StructType.fromJson(described) is not None
    except Exception:
        # Whatever Spark cannot build a schema from is not one.
        return False


def model_registry_violations(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Requests sent to unknown models, models with a bad schema, or models not live at submit time."""
    reg = (
        models.select(
            "model_id", "deployed_at", "retired_at", schema_is_struct("feature_schema").alias("good_schema"), F.lit(True).alias("known")
        )
    )
    rows = distinct_requests(requests.select("request_id", "model_id", "submitted_at")).join(reg, "model_id", "left")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown_model"))
        .when(~F.col("good_schema"), F.lit("bad_schema"))
        .when(F.col("submitted_at") < F.col("deployed_at"), F.lit("not_deployed"))
        .when(F.col("retired_at").isNotNull() & (F.col("retired_at") <= F.col("submitted_at")), F.lit("retired"))
    )
    return (
        rows.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("model_id", "reason")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("submitted_at").alias("first_seen"),
            F.max("submitted_at").alias("last_seen"),
        )
    )


__all__ = [
    "fit_length_pipeline",
    "fit_length_regression",
    "latest_labels",
    "model_error_report",
    "model_registry_violations",
    "model_version_diff",
    "reply_reconciliation",
    "save_and_reload",
    "schema_is_struct",
    "score_with_pipeline",
    "training_rows",
]
