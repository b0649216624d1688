"""Turning feature records into requests, scoring them and shaping replies.

The service's built-in scorer is the character length of ``foo``: Spark's
``length``, which counts Unicode code points as stored. Registered models
score either that length (kind ``length``) or ``intercept + slope * length``
(kind ``linear``). Scoring is a projection: no shuffle, inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.functions.columns import code_points, length_or_zero
from queuelens.functions.features import json_int_field, json_text_field
from queuelens.operators.resolution import distinct_requests


def stamp_requests(
    features: DataFrame,
    id_col: str | None = None,
    time_col: str | None = None,
    timeout_ms: int = 0,
) -> DataFrame:
    """Turn feature records into requests: id, submit time, timeout, not rejected.

    Without ``id_col`` each row gets a random version-4 UUID; without
    ``time_col`` all rows share the query's start time. Random ids differ on
    every evaluation, so persist the stamped table before joining on it.
    """
    rid = F.col(id_col).cast("string") if id_col else F.expr("uuid()")
    ts = F.col(time_col) if time_col else F.current_timestamp()
    return features.withColumns(
        {
            "request_id": rid,
            "submitted_at": ts,
            "timeout_ms": F.lit(int(timeout_ms)).cast("int"),
            "rejected": F.lit(False),
        }
    )


def score_length(df: DataFrame, input_col: str = "foo", output_col: str = "foo_length") -> DataFrame:
    """Append the code-point length of ``input_col``; null stays null, all columns kept."""
    return df.withColumn(output_col, code_points(input_col))


def to_replies(
    scored: DataFrame,
    score_col: str = "foo_length",
    replied_at=None,
) -> DataFrame:
    """Reply rows of ``result`` (score widened to double, null read as 0), id and echoed submit time."""
    rt = replied_at if replied_at is not None else F.current_timestamp()
    return scored.select(
        F.coalesce(F.col(score_col).cast("double"), F.lit(0.0)).alias("result"),
        "request_id",
        "submitted_at",
        rt.alias("replied_at"),
    )


def score_admitted(requests: DataFrame) -> DataFrame:
    """Replies for every distinct admitted request, scored by the length of ``foo``."""
    admitted = distinct_requests(
        requests.filter(~F.col("rejected")).select("request_id", "submitted_at", "foo")
    )
    return admitted.select(
        "request_id",
        "submitted_at",
        length_or_zero("foo").cast("double").alias("result"),
    )


def score_documents(documents: DataFrame) -> DataFrame:
    """Score every document by the code-point length of its text, ``doc_id`` as the id."""
    return documents.select(
        "doc_id",
        F.coalesce(code_points("text").cast("double"), F.lit(0.0)).alias("result"),
    )


def model_score(kind: str = "kind", length="L"):
    """Score of a registered model from its kind, coefficients and the input length."""
    L = F.col(length).cast("double") if isinstance(length, str) else length.cast("double")
    return (
        F.when(F.col(kind) == F.lit("length"), L)
        .when(F.col(kind) == F.lit("linear"), F.col("intercept") + F.col("slope") * L)
    )


def score_with_registered_model(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Score every distinct request with the model it asked for, from the registry.

    Requests whose model is not registered get no row; retired models and
    models whose schema does not parse score the same way. The registry is a
    lookup table, broadcast after its size is checked.
    """
    reg = models.select("model_id", "kind", "intercept", "slope")
    req = distinct_requests(requests.select("request_id", "model_id", "foo"))
    return (
        req.join(reg, "model_id")
        .withColumn("L", length_or_zero("foo"))
        .select("request_id", "model_id", model_score().alias("result"))
    )


def parse_feature_schema(schema_json: str) -> T.StructType:
    """Parse a model's feature schema (Spark struct schema JSON)."""
    parsed = T._parse_datatype_json_string(schema_json)
    if not isinstance(parsed, T.StructType):
        raise ValueError("feature schema must describe a struct")
    return parsed


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def conform_features(
    df: DataFrame,
    schema: T.StructType | str,
    source_col: str = "extra",
    keep: tuple[str, ...] = ("request_id",),
) -> DataFrame:
    """Build each row's feature record in the shape of ``schema``.

    A field comes from the column of that name when there is one (cast to the
    field's type), else from the key of that name in the JSON object in
    ``source_col``. Missing or unconvertible features set ``error`` to
    ``missing:<name>`` or ``bad_cast:<name>`` (the first failing field); the
    features read from JSON are then null. ``schema`` is a struct type or its
    JSON text (as stored in the model registry).
    """
    if isinstance(schema, str):
        schema = parse_feature_schema(schema)
    values = []
    problems = []
    for field in schema.fields:
        name = field.name
        if name in df.columns:
            src = F.col(name)
            value = src.try_cast(field.dataType)
            problem = F.when(src.isNotNull() & value.isNull(), F.lit("bad_cast"))
        elif isinstance(field.dataType, _INTEGRAL):
            target = field.dataType.simpleString()
            value, problem = json_int_field(source_col, name, "int" if target == "int" else target)
        elif isinstance(field.dataType, T.StringType):
            value, problem = json_text_field(source_col, name)
        else:
            raw = F.call_function(
                "try_variant_get",
                F.call_function("try_parse_json", F.col(source_col)),
                F.lit(f"$.{name}"),
                F.lit(field.dataType.simpleString()),
            )
            value, problem = raw, F.when(raw.isNull(), F.lit("missing"))
        values.append(value.alias(name))
        problems.append(F.when(problem.isNotNull(), F.concat(problem, F.lit(f":{name}"))))
    error = F.coalesce(*problems) if problems else F.lit(None).cast("string")
    out = df.select(*keep, *values, error.alias("error"))
    # Features read from JSON are null whenever the record has an error.
    from_json = {f.name: F.when(F.col("error").isNull(), F.col(f.name)) for f in schema.fields if f.name not in df.columns}
    return out.withColumns(from_json) if from_json else out
