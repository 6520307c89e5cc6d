"""A plain-Python reading of the extract lines, used as a brute-force check."""

from __future__ import annotations

import csv
import io
import math
import re

import pyarrow.parquet as pq

ALIASES = {
    "country": ["Country", "Country or region"],
    "gdp": ["Economy (GDP per Capita)", "Economy..GDP.per.Capita.", "GDP per capita"],
    "family": ["Family", "Social support"],
    "health": ["Health (Life Expectancy)", "Health..Life.Expectancy.", "Healthy life expectancy"],
    "freedom": ["Freedom", "Freedom to make life choices"],
    "generosity": ["Generosity"],
    "corruption": ["Trust (Government Corruption)", "Trust..Government.Corruption.", "Perceptions of corruption"],
    "actual_happiness_score": ["Happiness Score", "Happiness.Score", "Score"],
}
MAPPED = ["country", "gdp", "family", "health", "freedom", "generosity", "corruption", "actual_happiness_score"]
FIELDS = ["country", "year", "gdp", "family", "health", "freedom", "generosity", "corruption",
          "actual_happiness_score"]
NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
MISSING = {"", "N/A", "NA", "NaN", "nan", "null", "NULL", "#N/A", "n/a"}


def _fields(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line[:-1] if line.endswith("\r") else line)))


def _number(text):
    if text is None or not NUMBER.match(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def files(base: str) -> dict[str, dict[int, str]]:
    out: dict[str, dict[int, str]] = {}
    for r in pq.read_table(f"{base}/extract_lines.parquet").to_pylist():
        out.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    return out


def records(base: str):
    """(file_name, line_no, year, header, fields) of every non-blank record line."""
    for name, lines in files(base).items():
        year = int(re.search(r"(?:^|/)([0-9]{4})/[^/]*$", name).group(1))
        header = _fields(lines[1])
        for no in sorted(lines):
            text = lines[no][:-1] if lines[no].endswith("\r") else lines[no]
            if no > 1 and text.strip():
                yield name, no, year, header, _fields(lines[no])


def positions(header: list[str]) -> dict[str, int | None]:
    out = {}
    for f in MAPPED:
        hits = [header.index(a) for a in ALIASES[f] if a in header]
        out[f] = hits[0] if hits else None
    return out


def read_extracts(base: str) -> dict:
    out = {}
    for name, no, year, header, fields in records(base):
        pos = positions(header)

        def cell(f):
            i = pos[f]
            return fields[i] if i is not None and i < len(fields) else None

        country = cell("country")
        out[(name, no)] = (year, country if country else None,
                           *[_number(cell(f)) for f in MAPPED[1:]], all(p is not None for p in pos.values()))
    return out


def clean(base: str) -> list[tuple]:
    rows = []
    for (name, no), (year, country, *nums, complete) in read_extracts(base).items():
        if complete and country is not None and all(n is not None for n in nums):
            rows.append(((country, year, *nums), (year, name, no)))
    return rows
