"""Jobs over the yearly extracts: parsing, profiles, harmonization, models and publishing.

Each takes the folder holding ``extract_lines`` (and ``score_models`` or
``event_messages`` where needed). Jobs that produce files write them below a
fresh folder in the shared checkpoint location unless given an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT
from streamscore.functions.expressions import decimal_text_to_double
from streamscore.operators import harmonize as H
from streamscore.operators import model as M
from streamscore.operators.layers import exists
from streamscore.operators.loading import process_batch
from streamscore.operators.reports import kpi_summary
from streamscore.operators.scoring import regression_metrics, score_linear as linear_scores
from streamscore.operators.warehouse import Warehouse, scored_messages
from streamscore.session import ensure_settings, new_work_dir
from streamscore.sources import extracts as X
from streamscore.sources.messages import read_messages
from streamscore.sources.publish import decode_messages, publish
from streamscore.sources.tables import read_table

C = DEFAULT_CONTRACT
# With these options every text and number reads back from a CSV file as it was written.
CSV_OPTIONS = {"header": True, "quoteAll": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def _lines(spark: SparkSession, base: str) -> DataFrame:
    ensure_settings(spark)
    return read_table(spark, base, "extract_lines")


def read_extracts(spark: SparkSession, base: str) -> DataFrame:
    return X.read_extracts(_lines(spark, base), C).drop("_missing")


def extract_schema_check(spark: SparkSession, base: str) -> DataFrame:
    return H.schema_check(_lines(spark, base), C)


def profile_nulls(spark: SparkSession, base: str) -> DataFrame:
    return H.profile_nulls(_lines(spark, base))


def profile_schemas(spark: SparkSession, base: str) -> DataFrame:
    return H.profile_schemas(_lines(spark, base))


def duplicate_observations(spark: SparkSession, base: str) -> DataFrame:
    return H.duplicate_observations(_lines(spark, base), C)


def select_available_columns(spark: SparkSession, base: str) -> DataFrame:
    return H.select_available(_lines(spark, base), C)


def union_wide_extracts(spark: SparkSession, base: str) -> DataFrame:
    return H.union_wide(_lines(spark, base))


def feature_target_profile(spark: SparkSession, base: str) -> DataFrame:
    return H.feature_target_profile(H.harmonize(_lines(spark, base), C), "gdp", C.target)


def _report_rejected(lines: DataFrame, out: str) -> None:
    """Write which files lack which required fields."""
    H.schema_check(lines, C).filter(F.size("missing_fields") > 0).write.mode("overwrite") \
        .parquet(f"{out}/rejected_files")


def harmonize_extracts(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The clean table, written with the report of files lacking fields; returns the written table."""
    lines = _lines(spark, base)
    out = output or new_work_dir(spark, "harmonized")
    _report_rejected(lines, out)
    H.harmonize(lines, C).write.mode("overwrite").parquet(f"{out}/observations")
    return spark.read.parquet(f"{out}/observations")


def load_observations(spark: SparkSession, base: str, curated: str | list[str] | None = None,
                      curated_format: str = "parquet", output: str | None = None) -> DataFrame:
    """The observations to publish: the first curated table that exists, else the clean records with copies.

    A curated table must hold all nine contract columns (the job fails naming
    the missing ones); its numbers are read as double, unparseable values are
    missing, and incomplete rows are dropped. ``curated_format`` is "parquet" or
    "csv" (with a header, as ``train_and_report`` writes it). Without one, the
    extracts are rebuilt: clean records of complete files, duplicates kept, and
    the files lacking fields are reported below ``output``.
    """
    candidates = [curated] if isinstance(curated, str) else list(curated or [])
    found = next((c for c in candidates if exists(spark, c)), None)
    if found is not None:
        table = spark.read.format(curated_format).options(**CSV_OPTIONS if curated_format == "csv" else {}).load(found)
        missing = [f for f in C.fields if f not in table.columns]
        if missing:
            raise ValueError(f"curated table {found} lacks columns: {', '.join(missing)}")
        typed = table.select(F.col(C.country).cast("string").alias(C.country),
                             F.col(C.year).try_cast("int").alias(C.year),
                             *[decimal_text_to_double(F.col(f).cast("string")).alias(f) for f in C.numbers])
        return typed.na.drop(subset=list(C.fields))
    lines = _lines(spark, base)
    _report_rejected(lines, output or new_work_dir(spark, "observations"))
    return H.clean_records(lines, C)


def publish_observations(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Publish every clean observation as a keyless JSON message and read the messages back."""
    folder = target or new_work_dir(spark, "published")
    publish(load_observations(spark, base), folder, topic="wellbeing.observations")
    return decode_messages(spark.read.parquet(folder), C)


# --- models ------------------------------------------------------------------

def _split(spark: SparkSession, base: str) -> DataFrame:
    clean = H.clean_records(_lines(spark, base), C, keep_order=True)
    return M.ordered_split(clean, 0.7, C)


def ordered_split(spark: SparkSession, base: str) -> DataFrame:
    return _split(spark, base).drop("_rows")


def _fit(spark: SparkSession, base: str, kind: str, path: str | None = None):
    """Fit on the train rows and save: the split (persisted), the model as saved, and where it lies."""
    trainers = {"linear": M.train_linear, "forest": M.train_forest}
    if kind not in trainers:
        raise ValueError(f"unknown model kind {kind!r}; use 'linear' or 'forest'")
    split = _split(spark, base).persist()
    path = path or f"{new_work_dir(spark, 'models')}/{kind}"
    M.save_model(trainers[kind](split.filter(F.col("split") == "train"), C), path)
    return split, M.load_model(path), path


def train_model(spark: SparkSession, base: str, kind: str = "linear", path: str | None = None) -> str:
    """Fit and save a model; returns the location that scoring jobs take."""
    split, _, path = _fit(spark, base, kind, path)
    split.unpersist()
    return path


def train_linear(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The fitted intercept and six coefficients; the model is saved for scoring jobs."""
    return M.coefficient_table(spark, M.linear_weights(M.load_model(train_model(spark, base, "linear", path)), C))


def _fit_and_evaluate(spark: SparkSession, base: str, kind: str, out: str) -> DataFrame:
    """Save the model and its metrics on held-out rows below ``out``; returns the written metrics."""
    split, model, _ = _fit(spark, base, kind, f"{out}/model")
    rows = split.select("_rows").first()["_rows"]
    metrics = M.metrics_row(M.score(split.filter(F.col("split") == "test"), model), kind, rows, C)
    metrics.write.mode("overwrite").option("header", True).csv(f"{out}/metrics")
    split.unpersist()
    return spark.read.schema(metrics.schema).option("header", True).csv(f"{out}/metrics")


def train_and_report(spark: SparkSession, base: str, output: str | None = None, kind: str = "linear") -> DataFrame:
    """Clean, split, fit (least squares or forest), evaluate on held-out rows, save the model, write metrics."""
    out = output or new_work_dir(spark, "training")
    H.harmonize(_lines(spark, base), C).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out}/cleaned")
    return _fit_and_evaluate(spark, base, kind, out)


def train_forest(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Fit the 120-tree forest, save it, and write held-out metrics of the saved model."""
    return _fit_and_evaluate(spark, base, "forest", output or new_work_dir(spark, "training"))


def score_observations(spark: SparkSession, base: str) -> DataFrame:
    """Every clean observation with the fitted least-squares prediction."""
    split, model, _ = _fit(spark, base, "linear")
    scored = M.score(split.select(*C.fields), model)
    return scored.select(*C.fields, "prediction")


def score_linear(spark: SparkSession, base: str) -> DataFrame:
    """Every clean observation scored by every given linear model."""
    obs = H.harmonize(_lines(spark, base), C)
    return linear_scores(obs, read_table(spark, base, "score_models")).select("model_id", *C.fields, "prediction")


def regression_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """MAE, RMSE and R^2 of each given linear model over the clean observations."""
    scored = score_linear(spark, base)
    return regression_metrics(scored, C.target, "prediction", by=["model_id"]).select(
        "model_id", "rows", "mae", "rmse", "r2").orderBy("model_id")


def load_scored(wh: Warehouse, messages: DataFrame, model_path: str) -> Warehouse:
    """Load messages into a warehouse, scored by a saved least-squares or forest model."""
    model = M.load_model(model_path)  # Fails before anything is landed.
    if hasattr(model.stages[-1], "coefficients"):
        process_batch(wh, messages, "batch-0", M.linear_weights(model, C).prediction(), C)
        return wh

    def prepare(validated: DataFrame) -> DataFrame:
        return model.transform(validated).withColumnRenamed("prediction", "model_prediction").drop(M.FEATURES_COL)

    process_batch(wh, messages, "batch-0", F.col("model_prediction"), C, prepare=prepare)
    return wh


def _load_scored(spark: SparkSession, base: str, model_path: str) -> Warehouse:
    """Load every message of the log into a new warehouse, scored by a saved model."""
    ensure_settings(spark)
    return load_scored(Warehouse(spark, new_work_dir(spark, "warehouse")).create(), read_messages(spark, base), model_path)


def score_with_saved_model(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Load every message scored by the model that a training job saved; one row per position with its scores.

    Without ``model_path``, least squares is trained first and scoring takes the location it returns.
    """
    wh = _load_scored(spark, base, model_path or train_model(spark, base))
    return scored_messages(wh).select(
        "topic", "partition", "offset", "processing_status", "error_field", "country_name", "source_year",
        "actual_score", "predicted_score", "prediction_error")


def retrain_and_rescore(spark: SparkSession, base: str) -> DataFrame:
    """Refit least squares, load every message with it, and report the new facts' KPIs."""
    return kpi_summary(_load_scored(spark, base, train_model(spark, base)).read("fact_predictions"))


def score_events_forest(spark: SparkSession, base: str) -> DataFrame:
    """Load every message scored by the saved forest; one row per position as stored."""
    return scored_messages(_load_scored(spark, base, train_model(spark, base, "forest"))).drop("raw_event_id")
