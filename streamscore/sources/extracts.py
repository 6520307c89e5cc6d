"""Yearly CSV extracts stored one physical line per row (file_name, line_no, line).

Each file's line 1 is its header; the header layouts drift between years, so
every record is mapped to contract fields through its own file's header, by
column name and never by position. Parsing is column expressions only: a
trailing carriage return is dropped, fields split on commas outside double
quotes, quoted fields are unquoted with ``""`` read as one quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.contract import DEFAULT_CONTRACT, Contract
from streamscore.functions.expressions import decimal_text_to_double
from streamscore.operators.indexing import reliable_checkpoint
from streamscore.operators.joins import bounded_broadcast

# A comma followed by an even number of double quotes up to the end of the line.
CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# The survey year is the four-digit folder holding the file.
YEAR_FOLDER = r"(?:^|/)([0-9]{4})/[^/]*$"
# Cell texts that count as missing in the profiles.
MISSING_TOKENS = ("N/A", "NA", "NaN", "nan", "null", "NULL", "#N/A", "n/a")


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and read "" as one quote."""
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    return F.when(field.rlike(r'^".*"$'), inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """The unquoted fields of one CSV line (its trailing carriage return removed)."""
    text = F.regexp_replace(line, r"\r$", "")
    return F.transform(F.split(text, CSV_SEPARATOR, -1), unquote)


def file_year(file_name: Column) -> Column:
    return F.regexp_extract(file_name, YEAR_FOLDER, 1).try_cast("int")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its year and header fields."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", file_year(F.col("file_name")).alias("year"), split_fields(F.col("line")).alias("header"))


def records(lines: DataFrame) -> DataFrame:
    """Record lines (after the header, not blank), copies included, with their fields."""
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    return lines.filter((F.col("line_no") > 1) & ~text.rlike(r"^\s*$")).select(
        "file_name", "line_no", split_fields(F.col("line")).alias("fields"))


def header_position(header: Column, names: tuple[str, ...]) -> Column:
    """1-based position of the first header field named by ``names`` (0 when absent)."""
    pos = F.lit(0)
    for name in reversed(names):
        p = F.array_position(header, name)
        pos = F.when(p > 0, p).otherwise(pos)
    return pos.cast("int")


def layouts(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Per file: year, header, and the position of each mapped field (0 when missing)."""
    h = headers(lines)
    return h.select("file_name", "year", "header", *[
        header_position(F.col("header"), tuple(contract.aliases[f])).alias(f"_pos_{f}")
        for f in contract.mapped_fields])


def missing_mapped(contract: Contract = DEFAULT_CONTRACT) -> Column:
    """Mapped fields a layout lacks, in contract order."""
    return F.array_compact(F.array(*[F.when(F.col(f"_pos_{f}") == 0, F.lit(f))
                                     for f in contract.mapped_fields]))


def with_layout(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Records joined to their file's field positions (one narrow row per file, broadcast when small)."""
    positions = layouts(lines, contract).drop("header")
    return records(lines).join(bounded_broadcast(positions), "file_name")


def read_extracts(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Every record as contract fields; absent columns, N/A and unparseable numbers are null."""
    r = with_layout(lines, contract)

    def cell(f: str) -> Column:
        return F.try_element_at(F.col("fields"), F.when(F.col(f"_pos_{f}") > 0, F.col(f"_pos_{f}")))

    country = cell(contract.country)
    return r.select(
        "file_name", "line_no", "year",
        F.when(country != "", country).alias(contract.country),
        *[decimal_text_to_double(cell(f)).alias(f) for f in contract.features],
        decimal_text_to_double(cell(contract.target)).alias(contract.target),
        missing_mapped(contract).alias("_missing"))


def lines_from_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read CSV files into (file_name, line_no, line) rows, one row per physical line.

    Large files are read by many tasks: each numbers the lines of its splits, and the line counts of the splits before
    are added. The carriage return of CRLF files stays on the line, where the parser drops it.
    """
    # Written first, so that numbering and counting see the same splits.
    rows = reliable_checkpoint(spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")), "extract-lines")
    earlier = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    splits = (rows.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
              .select("file_name", "split", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift")))
    return rows.join(splits, ["file_name", "split"]).select("file_name", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line")


def rename_aliases(df: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Rename a header-read frame's alias columns to contract names; absent headers are ignored."""
    mapping = {alias: field for field, aliases in contract.aliases.items() for alias in aliases
               if alias in df.columns}
    return df.withColumnsRenamed(mapping)


def union_extracts(frames: list[DataFrame]) -> DataFrame:
    """Bag union of aligned frames by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
