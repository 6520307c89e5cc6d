"""Event validation: strict parsing, presence, types, values and storability.

Every step is a column expression over the message frame, so a whole batch is
validated in one projection and the first failure wins by ``when`` order:

1. malformed (null, not UTF-8, not one strict JSON document, non-finite number);
2. missing fields, all of them listed in contract order;
3. the first wrongly typed field (strings are never coerced);
4. the year outside its range, then the first negative number, then a score
   above its maximum;
5. for valid events scored by a model, values that cannot be stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscore.contract import (DEFAULT_CONTRACT, INVALID_SCHEMA, INVALID_VALUES,
                                  PREDICTION_ERROR, VALID, Contract)
from streamscore.functions import json_checks as J
from streamscore.functions.expressions import prediction_error, to_storage_scale

POSITION = ["topic", "partition", "offset"]


def parse_events(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``text``, ``parsed``, ``json_kind`` and the variant ``doc`` to each message.

    Four projections: the text and its UTF-8 check, the parse (its own
    projection so that it runs once per message), the document, then the flags.
    """
    text = J.message_text(F.col(value_col))
    staged = messages.select("*", text.alias("_text"), J.is_utf8(text).alias("_utf8"))
    staged = staged.select("*", F.when(F.col("_utf8"), J.in_brackets(F.col("_text"))).alias("_wrapped"))
    staged = staged.select("*", J.strict_document(F.col("_text"), F.col("_wrapped")).alias("_doc"))
    ok = F.coalesce(F.col("_doc").isNotNull() & ~J.has_non_finite_number(F.col("_text")), F.lit(False))
    staged = staged.select("*", ok.alias("parsed"))
    return staged.select(
        *[c for c in messages.columns],
        F.when(F.col("_utf8"), F.col("_text")).alias("text"), "parsed",
        F.when(F.col("parsed"), F.col("_doc")).alias("doc"),
        F.when(F.col("parsed"), J.json_kind(F.col("_text"))).alias("json_kind"))


def _event(contract: Contract) -> Column:
    return J.object_fields(F.col("doc"), contract.fields).alias("_event")


def _missing(contract: Contract) -> Column:
    names = [F.when(F.col("_event")[f].isNull(), F.lit(f)) for f in contract.fields]
    return F.array_compact(F.array(*names))


def missing_fields(parsed: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Add ``missing``: absent contract fields in contract order (a JSON null is present)."""
    return parsed.select("*", _event(contract)).withColumn("missing", F.when(F.col("parsed"), _missing(contract))).drop("_event")


def _type_columns(contract: Contract) -> list[Column]:
    return [J.variant_type(F.col("_event")[f]).alias(f"_t_{f}") for f in contract.fields]


def _is_number(t: Column, contract: Contract) -> Column:
    ok = t.rlike(J.NUMERIC_TYPE)
    if contract.booleans_are_numbers:
        ok = ok | (t == "BOOLEAN")
    return ok


def _year_is_integer(t: Column, contract: Contract) -> Column:
    # Spark's variant keeps 2019.0 as DECIMAL(4,0) and very long integers as
    # DECIMAL or DOUBLE; the literal token text tells them apart.
    token = F.from_json(F.col("text"), f"`{contract.year}` string")[contract.year]
    maybe = t.rlike(r"^DECIMAL\([0-9]+,0\)$") | (t == "DOUBLE")
    ok = t.rlike(J.INTEGER_TYPE) | (maybe & token.rlike(J.INTEGER_LITERAL))
    if contract.booleans_are_numbers:
        ok = ok | (t == "BOOLEAN")
    return ok


def _first_bad_type(contract: Contract) -> Column:
    checks = [(contract.country, F.col(f"_t_{contract.country}") == "STRING"),
              (contract.year, _year_is_integer(F.col(f"_t_{contract.year}"), contract))]
    checks += [(f, _is_number(F.col(f"_t_{f}"), contract)) for f in contract.numbers]
    expr = None
    for name, ok in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr


def _values(contract: Contract) -> list[Column]:
    event = F.col("_event")
    cols = [F.try_variant_get(event[contract.country], "$", "string").alias(contract.country),
            F.try_variant_get(event[contract.year], "$", "double").alias("_year_value")]
    cols += [F.try_variant_get(event[f], "$", "double").alias(f) for f in contract.numbers]
    return cols


def _first_bad_value(contract: Contract) -> Column:
    year = F.col("_year_value")
    expr = F.when(~year.between(contract.min_year, contract.max_year), F.lit(contract.year))
    for f in contract.numbers:
        expr = expr.when(F.col(f) < 0, F.lit(f))
    return expr.when(F.col(contract.target) > contract.max_target, F.lit(contract.target))


def reason_text(status: Column, field: Column) -> Column:
    """A readable rejection reason for a status and failing field."""
    return (F.when(status == VALID, F.lit(None).cast("string"))
            .when((status == INVALID_SCHEMA) & field.isNull(), F.lit("malformed message: not one strict JSON document"))
            .when((status == INVALID_SCHEMA) & field.contains(","),
                  F.format_string("missing fields: %s", field))
            .when(status == INVALID_SCHEMA, F.format_string("missing or wrongly typed field: %s", field))
            .when(status == INVALID_VALUES, F.format_string("value out of range: %s", field))
            .when(status == PREDICTION_ERROR, F.format_string("value cannot be stored: %s", field))
            .otherwise(F.lit(None)))


_EXPRESSIONS: dict = {}


def _validation_expressions(contract: Contract) -> dict:
    """The validation column expressions of a contract, built once per process.

    Column expressions only name columns, so the same objects serve every
    plan; building them costs thousands of calls into the JVM.
    """
    key = id(contract)
    if key not in _EXPRESSIONS:
        missing_text = F.array_join(F.col("_missing"), ",")
        bad_value = _first_bad_value(contract)
        status = (F.when(~F.col("parsed"), F.lit(INVALID_SCHEMA))
                  .when(F.size("_missing") > 0, F.lit(INVALID_SCHEMA))
                  .when(F.col("_bad_type").isNotNull(), F.lit(INVALID_SCHEMA))
                  .when(bad_value.isNotNull(), F.lit(INVALID_VALUES))
                  .otherwise(F.lit(VALID)))
        field = (F.when(~F.col("parsed"), F.lit(None).cast("string"))
                 .when(F.size("_missing") > 0, missing_text)
                 .when(F.col("_bad_type").isNotNull(), F.col("_bad_type"))
                 .otherwise(bad_value))
        well_typed = F.col("parsed") & (F.size("_missing") == 0) & F.col("_bad_type").isNull()
        values = {contract.year: F.when(well_typed, F.col("_year_value").try_cast("int"))}
        values.update({f: F.when(well_typed, F.col(f)) for f in (contract.country, *contract.numbers)})
        _EXPRESSIONS[key] = {
            "contract": contract,
            "typed": [_missing(contract).alias("_missing"), *_type_columns(contract), *_values(contract)],
            "bad_type": _first_bad_type(contract),
            "outputs": {"processing_status": status, "error_field": field, **values},
        }
    return _EXPRESSIONS[key]


def validate_events(messages: DataFrame, contract: Contract = DEFAULT_CONTRACT,
                    value_col: str = "value") -> DataFrame:
    """Add ``processing_status``, ``error_field`` and the typed contract values.

    The input keeps its columns; ``country``, ``year`` and the numbers are set
    for every well-typed event and null otherwise. The plan is a handful of
    projections so that building it stays cheap on the driver.
    """
    parsed = parse_events(messages, value_col)
    exprs = _validation_expressions(contract)
    typed = parsed.select("*", _event(contract)).select("*", *exprs["typed"]).withColumn("_bad_type", exprs["bad_type"])
    out = typed.withColumns(exprs["outputs"])
    helpers = ["_event", "_missing", "_bad_type", "_year_value"] + [f"_t_{f}" for f in contract.fields]
    return out.drop(*helpers)


def linear_prediction(intercept: float, terms: list[tuple[str, float]]) -> Column:
    """intercept + c1*x1 + c2*x2 ... added left to right in double."""
    expr = F.lit(float(intercept))
    for name, coef in terms:
        expr = expr + F.lit(float(coef)) * F.col(name)
    return expr


def score_and_check(validated: DataFrame, prediction: Column,
                    contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Score valid events and turn unstorable ones into PREDICTION_ERROR.

    Adds the stored columns (features at feature scale, actual, predicted and
    error at score scale) for rows that stay VALID; they are null otherwise.
    Checks, in order: country length, a feature beyond its decimal, the stored
    prediction outside 0..max.
    """
    fp, fs = contract.feature_precision
    sp, ss = contract.score_precision
    valid = F.col("processing_status") == VALID
    scored = validated.withColumn("prediction", F.when(valid, prediction))
    stored = {f"_s_{f}": to_storage_scale(F.col(f), fp, fs) for f in contract.features}
    scored = scored.withColumns(stored).withColumn(
        "_s_pred", to_storage_scale(F.col("prediction"), sp, ss))
    check = F.when(F.length(contract.country) > contract.max_country_chars, F.lit(contract.country))
    for f in contract.features:
        check = check.when(F.col(f"_s_{f}").isNull(), F.lit(f))
    check = check.when(F.col("_s_pred").isNull() | ~F.col("_s_pred").between(0, contract.max_target),
                       F.lit("predicted_score"))
    scored = scored.withColumn("_store_fail", F.when(valid, check))
    failed = F.col("_store_fail").isNotNull()
    scored = (scored
              .withColumn("processing_status", F.when(failed, F.lit(PREDICTION_ERROR))
                          .otherwise(F.col("processing_status")))
              .withColumn("error_field", F.when(failed, F.col("_store_fail")).otherwise(F.col("error_field"))))
    ok = F.col("processing_status") == VALID
    outputs = {f"stored_{f}": F.when(ok, F.col(f"_s_{f}")) for f in contract.features}
    outputs["actual_score"] = F.when(ok, to_storage_scale(F.col(contract.target), sp, ss))
    outputs["predicted_score"] = F.when(ok, F.col("_s_pred"))
    outputs["prediction_error"] = F.when(ok, prediction_error(F.col(contract.target), F.col("prediction"), contract))
    return (scored.withColumns(outputs)
            .drop("_store_fail", "_s_pred", *[f"_s_{f}" for f in contract.features]))


def route(checked: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> tuple[DataFrame, DataFrame]:
    """Split into the valid branch (typed values) and the rejected branch (status and field)."""
    valid = checked.filter(F.col("processing_status") == VALID)
    rejected = checked.filter(F.col("processing_status") != VALID)
    return valid, rejected
