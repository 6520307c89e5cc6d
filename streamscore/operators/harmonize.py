"""Harmonize yearly extracts into one observation table, and explore them.

The clean table keeps records of files whose header maps every contract
field, drops records missing any value, and removes exact duplicates (the
only shuffle of the plan, with map-side combining).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT, Contract
from streamscore.functions.expressions import decimal_text_to_double
from streamscore.operators.joins import bounded_broadcast
from streamscore.sources.extracts import (MISSING_TOKENS, headers, layouts, missing_mapped, read_extracts,
                                          records)

OBSERVATION = list(DEFAULT_CONTRACT.fields)


def schema_check(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Per file: year, header width, record count and the mapped fields it lacks."""
    counts = records(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    return (layouts(lines, contract).join(counts, "file_name", "left")
            .select("file_name", "year", F.size("header").cast("int").alias("header_columns"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    missing_mapped(contract).alias("missing_fields")))


def clean_records(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT, keep_order: bool = False) -> DataFrame:
    """Records of complete files with every value present, copies kept."""
    r = read_extracts(lines, contract).filter(F.size("_missing") == 0).na.drop(subset=list(contract.fields))
    cols = list(contract.fields) + (["file_name", "line_no"] if keep_order else [])
    return r.select(*cols)


def harmonize(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """The clean, deduplicated observation table."""
    return clean_records(lines, contract).dropDuplicates(list(contract.fields))


def duplicate_observations(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Clean observations occurring more than once, with their number of copies."""
    return (clean_records(lines, contract).groupBy(*contract.fields).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def select_available(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Score, gdp, family and freedom where a file has them, year as text, no cleaning."""
    r = read_extracts(lines, contract)
    return r.select("file_name", "line_no", F.col(contract.target).alias("happiness_score"), "gdp", "family",
                    "freedom", F.col("year").cast("string").alias("year"))


def union_wide(lines: DataFrame, renames: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """All extracts unioned by column name; only country, score and gdp are renamed.

    Every other header name becomes its own text column, null where a file
    lacks it. The set of header names is read first (a small distinct list).
    """
    renames = renames or {"country": DEFAULT_CONTRACT.aliases["country"],
                          "score": DEFAULT_CONTRACT.aliases["actual_happiness_score"],
                          "gdp": DEFAULT_CONTRACT.aliases["gdp"]}
    renamed = {alias: target for target, aliases in renames.items() for alias in aliases}
    names = sorted(r["name"] for r in headers(lines).select(F.explode("header").alias("name")).distinct().collect())
    others = [n for n in names if n not in renamed and n != ""]
    h = bounded_broadcast(headers(lines).select(
        "file_name", "year", "header"))
    r = records(lines).join(h, "file_name")

    def cell(names_: list[str]) -> "F.Column":
        out = F.lit(None).cast("string")
        for n in reversed(names_):
            p = F.array_position("header", n)  # the first, if a header repeats the name
            out = F.when(p > 0, F.try_element_at("fields", p.cast("int"))).otherwise(out)
        return out

    typed = {"country": cell(list(renames["country"])),
             "score": decimal_text_to_double(cell(list(renames["score"]))),
             "gdp": decimal_text_to_double(cell(list(renames["gdp"])))}
    return r.select("file_name", "line_no", F.col("year").cast("string").alias("year"),
                    *[c.alias(n) for n, c in typed.items()], *[cell([n]).alias(n) for n in others])


def _is_missing_cell(cell) -> "F.Column":
    return (cell == "") | cell.isin(list(MISSING_TOKENS))


def profile_nulls(lines: DataFrame) -> DataFrame:
    """Per file: record count and missing cells across all header columns."""
    h = bounded_broadcast(headers(lines).select("file_name", F.size("header").alias("_width")))
    r = records(lines).join(h, "file_name")
    present = F.slice("fields", 1, F.col("_width"))
    missing = (F.col("_width") - F.size(present)) + F.size(F.filter(present, _is_missing_cell))
    per_file = r.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.sum(missing).alias("null_cells"))
    return (h.select("file_name").join(per_file, "file_name", "left")
            .select("file_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells")))


def profile_schemas(lines: DataFrame) -> DataFrame:
    """Per file and header column: position, name and the type its cells support."""
    h = headers(lines)
    width = bounded_broadcast(h.select("file_name", F.size("header").alias("_width")))
    cells = (records(lines).join(width, "file_name")
             .select("file_name", F.posexplode(F.slice("fields", 1, F.col("_width"))).alias("_i", "cell"))
             .filter(~_is_missing_cell(F.col("cell"))))
    kinds = cells.groupBy("file_name", (F.col("_i") + 1).alias("position")).agg(
        F.bool_and(F.col("cell").rlike(r"^\s*[+-]?[0-9]+\s*$")).alias("_int"),
        F.bool_and(decimal_text_to_double(F.col("cell")).isNotNull()).alias("_num"))
    columns = h.select("file_name", F.posexplode("header").alias("_i", "column_name")) \
        .select("file_name", (F.col("_i") + 1).cast("int").alias("position"), "column_name")
    inferred = (F.when(F.col("_int").isNull(), "double").when(F.col("_int"), "bigint")
                .when(F.col("_num"), "double").otherwise("string"))
    return columns.join(kinds, ["file_name", "position"], "left").select(
        "file_name", "position", "column_name", inferred.alias("inferred_type"))


def feature_target_profile(observations: DataFrame, feature: str = "gdp",
                           target: str = DEFAULT_CONTRACT.target, feature_scale: int = 10,
                           target_scale: int = 2) -> DataFrame:
    """Joint binned counts of a feature and the target, plus their Pearson correlation.

    Bins are floor(scale x value) on the decimal value as written. The
    correlation is one global aggregate (a single row) joined to every bin.
    """
    def bin_of(c: str, scale: int):
        exact = F.floor(F.col(c).try_cast("decimal(38,18)") * F.lit(scale))
        return F.coalesce(exact, F.floor(F.col(c) * F.lit(scale))).cast("int")

    bins = observations.groupBy(bin_of(feature, feature_scale).alias(f"{feature}_bin"),
                                bin_of(target, target_scale).alias("score_bin")) \
        .agg(F.count(F.lit(1)).alias("observations"))
    stats = observations.agg(
        F.when((F.var_pop(feature) > 0) & (F.var_pop(target) > 0), F.corr(feature, target)).alias("pearson_r"),
        F.lit(0).alias("_k"))
    return bins.withColumn("_k", F.lit(0)).join(F.broadcast(stats), "_k").drop("_k")
