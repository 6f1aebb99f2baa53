"""Registered training runs: typed parameters, sanity checks, stage keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARAMS_SCHEMA = T.StructType([
    T.StructField("sample", T.LongType()),
    T.StructField("val_size", T.DoubleType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("smoothing", T.DoubleType()),
    T.StructField("seq_size", T.IntegerType()),
    T.StructField("num_words", T.IntegerType()),
    T.StructField("embedding", T.StringType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("output_size", T.IntegerType()),
])

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
           "allowUnquotedFieldNames": "false", "allowNumericLeadingZeros": "false"}


def params_json(runs: DataFrame) -> DataFrame:
    """One row per run: ok (params is a valid JSON object) and one typed
    column per known parameter (null when missing or invalid)."""
    as_map = F.from_json(F.col("params"), T.MapType(T.StringType(), T.StringType()), _STRICT)
    # The parser stops at the end of the object; a field behind it is only reached if no other text follows.
    closed = F.from_json(F.concat(F.lit('{"p":'), "params", F.lit(',"end":1}')), "p map<string,string>, end int", _STRICT)
    ok = F.coalesce(as_map.isNotNull() & (closed["end"] == 1), F.lit(False))
    typed = F.from_json(F.col("params"), PARAMS_SCHEMA, _STRICT)
    return runs.select(
        "run_id", ok.alias("ok"), typed.alias("p")
    ).select("run_id", "ok", *[F.when(F.col("ok"), F.col(f"p.{f.name}")).alias(f.name) for f in PARAMS_SCHEMA])


def run_param_problems(params: DataFrame, classes: int, train_rows: int) -> DataFrame:
    """(run_id, problems) for runs whose parameters cannot work with the data:
    'params' (invalid), 'output_size' (not the class count), 'smoothing'
    (outside [0, 1] or null), 'sample' (more than the train rows), in that
    order, joined by ','."""
    checks = [
        ("params", ~F.col("ok")),
        ("output_size", ~F.col("output_size").eqNullSafe(F.lit(classes))),
        ("smoothing", F.col("smoothing").isNull() | (F.col("smoothing") < 0) | (F.col("smoothing") > 1)),
        ("sample", F.coalesce(F.col("sample") > F.lit(train_rows), F.lit(False))),
    ]
    flags = F.array(*[F.when(test, F.lit(name)) for name, test in checks])
    problems = F.array_join(F.filter(flags, lambda x: x.isNotNull()), ",")
    return params.select("run_id", problems.alias("problems")).where(F.col("problems") != "")


def _params_key_udf():
    """A pandas UDF computing the stage key of a parameter JSON text.

    Built inside a factory so the worker receives it by value together with
    its helpers (only the standard library is needed there)."""

    def canonical_key(text):
        import hashlib
        import json

        class Raw(str):
            """A JSON number kept as its source text."""

        def canonical(value):
            if isinstance(value, Raw):
                return str(value)
            if isinstance(value, dict):
                return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + canonical(v)
                                      for k, v in sorted(value.items())) + "}"
            if isinstance(value, list):
                return "[" + ",".join(canonical(v) for v in value) + "]"
            return json.dumps(value, ensure_ascii=False)

        def reject(constant):
            raise ValueError(constant)

        if text is None:
            return None
        try:
            obj = json.loads(text, parse_float=Raw, parse_int=Raw, parse_constant=reject)
        except ValueError:
            return None
        if not isinstance(obj, dict):
            return None
        return hashlib.sha256(canonical(obj).encode("utf-8")).hexdigest()

    @F.pandas_udf(T.StringType())
    def params_key(params: pd.Series) -> pd.Series:
        return params.map(canonical_key)

    return params_key, canonical_key


canonical_params_key = _params_key_udf()[1]


def stage_keys(runs: DataFrame) -> DataFrame:
    """(run_id, key) for runs whose params parse as a JSON object."""
    return runs.select("run_id", _params_key_udf()[0](F.col("params")).alias("key")).where(F.col("key").isNotNull())


def run_leaderboard(params: DataFrame, runs: DataFrame, best: DataFrame) -> DataFrame:
    """Best validation F1 per (model, smoothing) across runs with valid params."""
    valid = params.where("ok").select("run_id", "smoothing").join(runs.select("run_id", "model"), "run_id")
    joined = valid.join(best.select("run_id", "best_f1"), "run_id", "left")
    has = F.col("best_f1").isNotNull()
    pick = F.max_by(F.when(has, F.col("run_id")), F.when(has, F.struct(F.col("best_f1"), -F.col("run_id"))))
    return joined.groupBy("model", "smoothing").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("best_f1").alias("with_best"),
        F.max("best_f1").alias("max_f1"),
        F.avg("best_f1").alias("mean_f1"),
        pick.alias("best_run"),
    )
