"""CSV files read into lines, alias renaming, and the report views in SQL."""

import tempfile
from pathlib import Path

from streamscore.operators import harmonize as H
from streamscore.operators.reports import register_views
from streamscore.sources.extracts import lines_from_files, rename_aliases, union_extracts
from streamscore.sources.legacy import read_legacy


def test_files_to_lines(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "extracts" / "2018"
    folder.mkdir(parents=True)
    # A made-up extract file with CRLF line ends, a quoted comma and N/A.
    (folder / "x.csv").write_bytes(
        b"Overall rank,Country or region,Score,GDP per capita,Social support,Healthy life expectancy,"
        b"Freedom to make life choices,Generosity,Perceptions of corruption\r\n"
        b'1,"Cora, Republic of",6.0,1.1,1.0,0.7,0.4,0.2,0.1\r\n2,Dara,5.0,N/A,1.0,0.7,0.4,0.2,0.1\r\n')
    lines = lines_from_files(spark, str(folder / "x.csv"))
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3]
    clean = H.harmonize(lines).collect()
    assert [(r.country, r.year, r.gdp) for r in clean] == [("Cora, Republic of", 2018, 1.1)]


def test_one_file_is_read_by_many_tasks(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    texts = {"a.csv": "".join(f"line {k},{'x' * (k % 40)}\r\n" for k in range(900)), "b.csv": "one\n\nthree", "c.csv": ""}
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        lines = lines_from_files(spark, str(folder))
        got = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()}
        tasks = spark.read.text(str(folder)).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert tasks > 5 and got == {(name, k + 1): line for name, text in texts.items()
                                 for k, line in enumerate(text.removesuffix("\n").split("\n")) if text}


def test_rename_and_union(spark):
    a = spark.createDataFrame([("A", 1.0)], "`Country or region` string, `GDP per capita` double")
    b = spark.createDataFrame([(2.0, "B")], "`Economy (GDP per Capita)` double, Country string")
    out = union_extracts([rename_aliases(a), rename_aliases(b)])
    assert sorted(tuple(r) for r in out.collect()) == [("A", 1.0), ("B", 2.0)]


def test_views_answer_sql(spark, data_dir):
    names = register_views(read_legacy(spark, str(data_dir / "sf0.001")))
    assert "pbi_kpi_summary" in names
    total = spark.sql("SELECT total_predictions FROM pbi_kpi_summary").first()[0]
    assert total == spark.sql("SELECT count(*) FROM fact_predictions").first()[0]
