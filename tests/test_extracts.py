"""Extract parsing: hand-written files and a brute-force check with Python's csv module."""

import csv
import io

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamscore.operators import harmonize as H
from streamscore.sources.extracts import read_extracts

# Made-up extract files in the yearly layouts, with the usual dirt.
H15 = ("Country,Region,Happiness Rank,Happiness Score,Standard Error,Economy (GDP per Capita),Family,"
       "Health (Life Expectancy),Freedom,Trust (Government Corruption),Generosity,Dystopia Residual")
H17 = ('"Country","Happiness.Rank","Happiness.Score","Whisker.high","Whisker.low","Economy..GDP.per.Capita.",'
       '"Family","Health..Life.Expectancy.","Freedom","Generosity","Trust..Government.Corruption.",'
       '"Dystopia.Residual"\r')
H18 = ("Overall rank,Country or region,Score,GDP per capita,Social support,Healthy life expectancy,"
       "Freedom to make life choices,Generosity,Perceptions of corruption\r")
LINES = [
    ("extracts/2015/a.csv", 1, H15),
    ("extracts/2015/a.csv", 2, "Aland,North,1,7.5,0.03,1.1,1.2,0.9,0.6,0.3,0.2,2.0"),
    ("extracts/2015/a.csv", 3, "Aland,North,1,7.5,0.03,1.1,1.2,0.9,0.6,0.3,0.2,2.0"),
    ("extracts/2015/a.csv", 4, "   "),
    ("extracts/2017/b.csv", 1, H17),
    ("extracts/2017/b.csv", 2, '"Bel, Republic of",2,6.5,6.6,6.4,1.0,1.1,0.8,0.5,0.25,0.15,1.5\r'),
    ("extracts/2018/c.csv", 1, H18),
    ("extracts/2018/c.csv", 2, "1,Cora,6.0,N/A,1.0,0.7,0.4,0.2,0.1\r"),
    ("extracts/2018/c.csv", 3, "2,cora,5.0,0,1.0,0.7,0.4,0.2,0.1\r"),
    ("extracts/2019/d.csv", 1, "Overall rank,Country or region,Score,GDP per capita\r"),
    ("extracts/2019/d.csv", 2, "1,Dara,5.0,1.0\r"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_layouts_by_name(spark):
    rows = {(r.file_name, r.line_no): r for r in read_extracts(_lines(spark)).collect()}
    bel = rows[("extracts/2017/b.csv", 2)]
    assert bel.country == "Bel, Republic of" and bel.year == 2017
    assert (bel.generosity, bel.corruption) == (0.25, 0.15)
    aland = rows[("extracts/2015/a.csv", 2)]
    assert (aland.generosity, aland.corruption) == (0.2, 0.3)
    assert rows[("extracts/2018/c.csv", 2)].gdp is None
    assert rows[("extracts/2019/d.csv", 2)].family is None
    assert ("extracts/2015/a.csv", 4) not in rows


def test_harmonize_and_report(spark):
    clean = H.harmonize(_lines(spark)).collect()
    assert sorted(r.country for r in clean) == ["Aland", "Bel, Republic of", "cora"]
    report = {r.file_name: r.missing_fields for r in H.schema_check(_lines(spark)).collect()}
    assert report["extracts/2019/d.csv"] == ["family", "health", "freedom", "generosity", "corruption"]
    assert report["extracts/2015/a.csv"] == []
    dups = H.duplicate_observations(_lines(spark)).collect()
    assert [(r.country, r.copies) for r in dups] == [("Aland", 2)]


def test_profiles(spark):
    nulls = {r.file_name: (r.rows, r.null_cells) for r in H.profile_nulls(_lines(spark)).collect()}
    assert nulls["extracts/2018/c.csv"] == (2, 1)
    assert nulls["extracts/2015/a.csv"] == (2, 0)
    kinds = {(r.file_name, r.column_name): r.inferred_type for r in H.profile_schemas(_lines(spark)).collect()}
    assert kinds[("extracts/2018/c.csv", "Overall rank")] == "bigint"
    assert kinds[("extracts/2018/c.csv", "GDP per capita")] == "bigint"
    assert kinds[("extracts/2015/a.csv", "Region")] == "string"


def test_brute_force_csv(spark, data_dir):
    base = str(data_dir / "sf0.01")
    table = pq.read_table(f"{base}/extract_lines.parquet").to_pylist()
    files = {}
    for r in table:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    expected = 0
    for name, lines in files.items():
        header = next(csv.reader(io.StringIO(lines[1].rstrip("\r"))))
        for no, text in lines.items():
            if no > 1 and text.rstrip("\r").strip():
                fields = next(csv.reader(io.StringIO(text.rstrip("\r"))))
                expected += 1
                assert len(fields) >= 1 and header
    got = read_extracts(spark.read.parquet(f"{base}/extract_lines.parquet"))
    assert got.count() == expected
    assert got.filter(F.col("year").isNull()).count() == 0
