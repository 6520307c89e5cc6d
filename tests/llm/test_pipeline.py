"""The corpus pipeline on made-up tables: each stage's decisions take effect, and no text is lost for lack of an own id."""

import random

import pytest

import corpus_pipeline as P
from streamscore.session import new_work_dir

LETTERS = "abcdefghijklmnop"


def _text(rng, n=80):
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(3, 9))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark):
    rng, path = random.Random(3), new_work_dir(spark, "test-corpus")
    item = _text(rng, 20)
    good = [_text(rng) for _ in range(120)]
    bad = [" ".join([rng.choice(["$$$", "###", "&&&"]) * 3] * 80) + str(k) for k in range(60)]
    rows = [(k, t) for k, t in enumerate(good + bad)]
    # Texts with a shared id or none, copies, a benchmark passage, and rows without text.
    rows += [(1, _text(rng)), (1, _text(rng)), (None, _text(rng)), (None, _text(rng)), (900, good[0]), (901, good[0]), (901, good[0]),
             (902, f"x {item} y"), (903, None), (904, "")]
    table = [(k, t, "en", f"s{n % 3}", len(t or "")) for n, (k, t) in enumerate(rows)]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 120), 0) for k in range(2, 180, 2)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_every_clean_text(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = lambda df: sorted(r.text or "" for r in df.collect())
    own = {r.text for r in docs.where("doc_id is null or doc_id = 1").collect()}
    kept = {name: stage(spark, docs, folder) for name, stage in P.STAGES[:4]}
    assert all(df.columns == P.COLUMNS and own <= {r.text for r in df.collect()} for name, df in kept.items() if name != "mixing")
    assert not any("$$$" in t for t in texts(kept["quality"]))
    once = texts(kept["near_duplicates"])
    assert len(once) == len(set(once)) and set(texts(docs)) - set(once) <= {t for t in texts(docs) if "$$$" in t or "###" in t or "&&&" in t}
    assert len(texts(kept["decontamination"])) == docs.count() - 1
    assert kept["mixing"].count() > 0.9 * docs.count()


def test_the_whole_run_deals_its_rows_to_shards(spark, folder):
    rows = P.run(spark, folder).collect()
    assert len(rows) > 100 and {r.shard for r in rows} <= set(range(16)) and any(r.doc_id is None for r in rows)
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, empty, folder).count() == 0 for _, stage in P.STAGES)
