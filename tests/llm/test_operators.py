"""Corpus operators against plain Python on small made-up tables with nulls, ties, copies and empty texts."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from streamscore.llm import (context_tree, decontamination, line_dedup, mixing, quality, sharding, simhash, token_store,
                             web_archive)
from streamscore.llm.digest_index import DigestIndex
from streamscore.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, component string"
WORDS = ["the", "anor", "Thing", "ered,", "été", "ou", "ston.", "lye", "wh", "ble", "42", "ha"]


def _texts():
    """Made-up texts: random words, copies, near copies, odd white space, one very long text."""
    rng = random.Random(5)
    line = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    texts = ["\n".join(line(rng.randint(1, 70)) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    return [*texts, *texts[:12], *[t + " end" for t in texts[:8]], None, "", " \t\n ", "one", "a  b \n\n c", line(30_000)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 4}", None, "x", "y", "z") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_digest_index_keeps_one_copy_over_batches(spark, documents, texts, nothing):
    index = DigestIndex(spark, new_work_dir(spark, "test-index"), buckets=4)
    rows = index.add(documents).collect()
    groups = {}
    for k, t in texts.items():
        groups.setdefault(t or "", []).append(k)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.keep_id, r.group_size, r.kept) == (max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    later = index.add(spark.createDataFrame([(900, "one"), (901, "new"), (901, "new"), (None, "new")],
                                            "doc_id long, text string")).collect()
    assert sorted((r.text_sha256[:4], r.keep_id, r.kept) for r in later if r.kept) == [
        (hashlib.sha256(b"new").hexdigest()[:4], 901, True)]
    assert next(r for r in later if r.doc_id == 900).keep_id == next(k for k, t in texts.items() if t == "one")
    assert index.add(nothing).count() == 0
    # A batch that is added again, as after a failure, keeps the same documents; another index handle knows it too.
    again = DigestIndex(spark, index.path, buckets=4).add(documents).collect()
    assert sorted(again) == sorted(rows)
    with pytest.raises(ValueError, match="buckets"):
        DigestIndex(spark, index.path, buckets=8)


def test_mix_meets_targets(documents, texts, nothing):
    rows = mixing.mix_sources(documents, block_tokens=64).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert all(r["size"] == len((texts[r.doc_id] or "").split()) for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        source = None if r.doc_id % 7 == 0 else r.doc_id % 4
        taken[source] += r.taken
        target[source] = r.target
    assert math.isclose(sum(target.values()), 1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 2 * 64 for s in target)
    assert sorted(mixing.mix_sources(documents, block_tokens=64).collect()) == sorted(rows) and mixing.mix_sources(nothing).count() == 0


def test_every_shard_of_the_mix_holds_the_target_mixture(documents):
    rows, shards = mixing.mix_sources(documents, block_tokens=64, shards=4).collect(), {}
    for r in rows:
        assert len(r.by_shard) == 4 and min(r.by_shard) >= 0 and sum(r.by_shard) == r.taken
        source = None if r.doc_id % 7 == 0 else r.doc_id % 4
        for shard, words in enumerate(r.by_shard):
            total = shards.setdefault((source, shard), [0, r.target / 4])
            total[0] += words
    assert all(abs(words - target) <= 2 * 64 for words, target in shards.values())


def test_sources_smaller_than_a_block_reach_their_target(spark):
    sizes = {"big": 5000, **{f"tiny{k}": k % 9 + 1 for k in range(40)}}
    docs = spark.createDataFrame([(k, "word " * n, source) for k, (source, n) in enumerate(sizes.items())],
                                 "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, block_tokens=64, shards=4).collect()
    assert len(rows) == len(sizes) and all(abs(r.taken - r.target) <= 0.5 and r.taken == sum(r.by_shard) for r in rows)
    assert all(sum(r.by_shard[k] for r in rows if r["size"] < 10) > 0 for k in range(4))


def test_shards_draw_whole_blocks(spark):
    docs = spark.createDataFrame([(k, "word " * 8, "ab"[k % 2]) for k in range(200)], "doc_id long, text string, source string")
    mix = lambda **how: {r.doc_id: (r.taken, r.by_shard) for r in mixing.mix_sources(
        docs, weights=(1, 1), share=1.25, shards=5, **how).collect()}
    whole = mix(block_tokens=8)  # every document is a block
    assert all(taken % 8 == 0 and all(words % 8 == 0 for words in shards) for taken, shards in whole.values())
    assert whole != mix(block_tokens=8, seed=8) and sum(t for t, _ in whole.values()) == 1.25 * 1600
    pairs = mix(block_tokens=16)
    assert {k: t for k, (t, _) in pairs.items()} != {k: t for k, (t, _) in whole.items()}
    cut = mix(block_tokens=12)  # every second document lies in two blocks
    assert 4 in {t % 8 for t, _ in cut.values()} and all(t <= 16 for t, _ in cut.values())


def test_best_fit_decreasing_equals_placing_one_by_one():
    rng = random.Random(3)
    for _ in range(50):
        sizes, capacity, rooms = [rng.randint(1, 60) for _ in range(80)], 100, []
        for size in sorted(sizes, reverse=True):
            fits = [k for k, room in enumerate(rooms) if room >= size]
            k = min(fits, key=lambda k: (rooms[k], k), default=len(rooms))
            rooms += [capacity] * (k == len(rooms))
            rooms[k] -= size
        loads = Counter()
        order = sorted(Counter(sizes).items(), reverse=True)
        for position, number, count in sharding.best_fit_decreasing(order, capacity):
            loads[number] += order[position][0] * count
        assert sorted(capacity - v for v in loads.values()) == sorted(rooms)


def test_shards_hold_groups_together(documents, texts, nothing):
    rows = sharding.shard_documents(documents, shards=4).collect()
    home, slots = {}, {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert home.setdefault(text, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(4)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(nothing).count() == 0


def test_near_duplicates_equal_all_pairs(documents, texts, nothing):
    marks = {}
    for k, t in texts.items():
        words = (t or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        marks[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in marks}
    for _ in marks:
        group = {k: min(group[j] for j in marks if (marks[j] ^ marks[k]).bit_count() <= 2) for k in marks}
    rows = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {k: (marks[k], group[k]) for k in marks}
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_every_pair_of_bits(radius):
    masks, rng = simhash.covering_masks(radius), random.Random(1)
    for _ in range(3000):
        changed = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not mask & changed for mask in masks)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_come_from_the_tables(spark, radius):
    rng, marks = random.Random(radius), set()
    for _ in range(12):  # chains of fingerprints, each a few bits from the one before
        mark = rng.getrandbits(64)
        for _ in range(6):
            marks.add(mark)
            mark ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, radius + 1)))
    close = lambda a, b, masks: (a ^ b).bit_count() <= radius and any(not (a ^ b) & mask for mask in masks)

    def groups(linked):
        home = {m: m for m in marks}
        for _ in marks:
            home = {m: min(home[o] for o in marks if o == m or linked(o, m)) for m in marks}
        return home

    rows = spark.createDataFrame([(simhash._signed(m),) for m in marks], "simhash long")
    every = simhash.covering_masks(radius)
    for masks in (every, every[:1]):
        links = {(r.a % 2 ** 64, r.b % 2 ** 64) for r in simhash.fingerprint_links(rows, radius, masks).collect()}
        assert all(close(a, b, masks) for a, b in links)
        assert groups(lambda a, b: (a, b) in links or (b, a) in links) == groups(lambda a, b: close(a, b, masks))
    assert groups(lambda a, b: close(a, b, every)) == groups(lambda a, b: (a ^ b).bit_count() <= radius)


def test_decontamination_finds_exact_phrases(spark, texts, nothing):
    rng = random.Random(8)
    item = [f"w{rng.randint(0, 40)}" for _ in range(20)]
    docs = spark.createDataFrame([(1, "x " + " ".join(item[2:16]).upper() + " y"), (2, " ".join(item[:12])), (3, None),
                                  (4, "short, item!"), (5, " ".join(item[2:8] + ["gap"] + item[8:16]))], "doc_id long, text string")
    bench = spark.createDataFrame([(10, " ".join(item)), (9, "Short item"), (8, None), (7, "...")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.decontaminate(docs, bench).collect()}
    assert [(rows[k].n_words, rows[k].n_hit, rows[k].n_items, rows[k].contaminated) for k in range(1, 6)] == [
        (16, 14, 1, True), (12, 0, 0, False), (0, 0, 0, False), (2, 2, 1, True), (15, 0, 0, False)]
    assert rows[1].items_sha256 == hashlib.sha256(b"10").hexdigest()
    items = decontamination._item_words(bench)
    halves = decontamination.half_windows(decontamination.rare_terms(docs, items), 4)
    near = decontamination.proximity_matches(decontamination.positional_index(docs, halves), halves, 4, slop=2)
    assert 5 in {r.doc_id for r in near.collect()}
    assert decontamination.decontaminate(nothing, bench).count() == 0
    assert not any(r.contaminated for r in decontamination.decontaminate(docs, bench.limit(0)).collect())


def test_decontamination_reports_passages_broken_by_a_word(spark):
    item = [f"w{k}" for k in range(16)]
    # Made-up documents: the passage with a word inserted, one left out, whole, and one of its words alone.
    docs = spark.createDataFrame([(1, " ".join(item[:8] + ["gap"] + item[8:])), (1, "unrelated words"),
                                  (2, " ".join(item[:7] + item[8:])), (3, " ".join(item)), (4, "w3 again")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(10, " ".join(item))], "item_id long, text string")
    rows = decontamination.decontaminate(docs, bench).collect()
    assert sorted((r.doc_id, r.n_words, r.n_items, r.near_items) for r in rows) == [
        (1, 2, 0, []), (1, 17, 0, ["10"]), (2, 15, 0, ["10"]), (3, 16, 1, []), (4, 2, 0, [])]
    assert [r.doc_id for r in rows if r.contaminated] == [3]


def test_repeated_runs_of_lines_go(documents, texts, nothing):
    seen, want = set(), {}
    for k, text in texts.items():
        lines = (text or "").split("\n")
        worded, gone = [i for i, line in enumerate(lines) if line.split()], set()
        for a in range(len(worded)):
            for b in range(a + 1, len(worded) + 1):
                run = tuple(lines[i] for i in worded[a:b])
                if sum(len(line.split()) for line in run) >= 50:
                    gone |= set(worded[a:b]) if run in seen else set()
                    seen.add(run)
        want[k] = None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone)
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents).collect()} == want
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_a_document_repeated_many_times_counts_once(spark):
    lines = [f"line {k} " + "word " * 30 for k in range(5)]
    docs = spark.createDataFrame([(1, "\n".join(lines))] * 3000 + [(2, "\n".join(["own", *lines[1:4], "end"]))],
                                 "doc_id long, text string")
    rows = line_dedup.remove_repeated_lines(docs).distinct().collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in rows) == [(1, "\n".join(lines), 0), (2, "own\nend", 3)]


def test_items_of_one_template_are_searched_once(spark):
    template = [f"t{k}" for k in range(10)]
    items = [" ".join([*template, *(f"q{k}w{j}" for j in range(10))]) for k in range(300)]
    docs = spark.createDataFrame([(k, " ".join(["x", *template, f"own{k}"])) for k in range(400)] + [(1000, items[7])],
                                 "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.decontaminate(docs, bench).collect()}
    assert [k for k, r in rows.items() if r.contaminated] == [1000] and rows[1000].n_items == 1
    assert not any(r.near_items for r in rows.values())
    rare = decontamination.rare_terms(docs, decontamination._item_words(bench))
    halves = decontamination.half_windows(rare, 6)
    index = decontamination.positional_index(docs, halves)
    assert index.join(halves.select("words", "term", "place").distinct(), "term").count() < 20 * 401


def test_archives_round_trip(spark):
    body = "<p>é\r\n\r\nWARC/1.0\r\n</p>" * 90
    pages = {1: body, 2: body, 3: None, 4: "", 5: "ends\r\n", 6: "ends\r\n", 7: "é" * 5000, 8: body + "!"}
    table = spark.createDataFrame([(k, None if k == 4 else f"http://a/{k} x", t) for k, t in pages.items()],
                                  "page_id long, url string, html string")
    path = new_work_dir(spark, "test-archive")
    rows = {r.page_id: r for r in web_archive.archive_pages(table, path, chunk_chars=700).collect()}
    for k, t in pages.items():
        data = (t or "").encode()
        assert (rows[k].payload_bytes, rows[k].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (rows[k].record_type, rows[k].refers_to) == (("revisit", 2) if k == 1 else ("response", None))
    chunks = web_archive.read_archives(spark, path).where("record_id = '<urn:page:8>'").orderBy("chunk_no").collect()
    assert len(chunks) > 2 and b"".join(r.chunk for r in chunks).decode() == pages[8]


def test_stored_tokens_equal_whole_text_encoding(spark, documents, texts):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_work_dir(spark, "test-tokens")
    token_store.write_tokens(documents, path, file)
    plain, start = Tokenizer.from_file(file), 0
    stored = {r.doc_id: r for r in token_store.read_tokens(spark, path).collect()}
    spans = {r.doc_id: r for r in token_store.token_spans(token_store.read_tokens(spark, path)).collect()}
    for k in sorted(texts):
        ids = plain.encode(texts[k] or "", add_special_tokens=False).ids + [2]
        assert stored[k].ids == ids and (spans[k].start, spans[k].n_tokens) == (start, len(ids))
        start += len(ids)
    assert [r.doc_id for r in token_store.read_tokens(spark, path, [3]).collect()] == [3]


def test_words_encode_like_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_store.WordEncoder(file.read())
    # Made-up texts of pieces that tokenizers treat in their own ways.
    pieces = [" ", " ", " ", "a", "bc", "don't", "'s", "23", ",", ".", "\n", "\t", "\r", "\x00", "\x1c", "\x85", "\u00a0",
              "\u0120", "\u0301", "\u3000", "\u4e2d", "<|endoftext|>"]
    draw = random.Random(3)
    for _ in range(100):
        texts = ["".join(draw.choices(pieces, k=draw.randrange(20))) for _ in range(50)]
        whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [ids.tolist() for ids in encoder.encode(texts)] == [encoding.ids for encoding in whole]


def test_context_tree_is_a_distribution_and_learns(spark, documents, nothing):
    rows = context_tree.score_documents(documents).collect()
    held = [r for r in rows if r.held_out]
    assert held and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in rows)
    assert sum(r.score for r in held) < 0 and sum(r.bits_per_byte for r in held if r.n_tokens > 50) < 4 * len(held)
    assert context_tree.score_documents(nothing).count() == 0


def test_context_tree_equals_plain_python(spark):
    rng = random.Random(9)
    texts = {k: " ".join(rng.choices(["ab", "Abc", "été", "b\n", "x"], k=rng.randint(0, 12))) for k in range(40)} | {40: None}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    coded = {k: (t or "").encode().lower() + b"\xff" for k, t in texts.items()}
    learned = {k for k in texts if zlib.crc32(str(k).encode()) % 10}

    def decisions(text):
        """The five bytes before each byte, most recent last, and each of its eight decisions."""
        padded = b"\xff" * 5 + text
        for i in range(len(text)):
            for bit in range(8):
                yield padded[i:i + 5], (bit, text[i] >> 8 - bit), text[i] >> 7 - bit & 1

    counts, deeper = {}, {}
    for k in learned:
        for before, node, one in decisions(coded[k]):
            for depth in range(6):
                context = before[5 - depth:]
                counts.setdefault((context, node), [0, 0])[one] += 1
                if depth:
                    deeper.setdefault((context[1:], node), set()).add(context)
    kt = lambda a, b: math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)
    logs = {}
    for context, node in sorted(counts, key=lambda c: -len(c[0])):
        own = kt(*counts[context, node])
        below = sum(logs[c, node] for c in deeper.get((context, node), ()))
        logs[context, node] = own if len(context) == 5 else math.log((math.exp(own) + math.exp(below)) / 2)

    def chance(before, node, depth=0):
        context = before[5 - depth:]
        if (context, node) not in counts:
            return 0.5
        zeros, ones = counts[context, node]
        own = (ones + 0.5) / (zeros + ones + 1)
        stop = 1 if depth == 5 else math.exp(kt(zeros, ones) - logs[context, node]) / 2
        return own if depth == 5 else stop * own + (1 - stop) * chance(before, node, depth + 1)

    words = {k: [*(t or "").encode().lower().split(), None] for k, t in texts.items()}
    known = Counter(w for k in learned for w in words[k])
    for r in context_tree.score_documents(rows).collect():
        want = sum(math.log10(p if one else 1 - p) for before, node, one in decisions(coded[r.doc_id])
                   for p in [chance(before, node)])
        base = sum(math.log10((known[w] + 0.1) / (known.total() + 0.1 * (len(known) + 1))) for w in words[r.doc_id])
        assert (r.score, r.base_score) == (pytest.approx(want, abs=1e-3), pytest.approx(base, abs=1e-6))
        assert (r.n_tokens, r.n_known) == (len(words[r.doc_id]), sum(w in known for w in words[r.doc_id]))


def test_context_tree_scores_do_not_depend_on_parts(documents, monkeypatch):
    scores = lambda: {r.doc_id: r.score for r in context_tree.score_documents(documents).collect()}
    whole = scores()
    monkeypatch.setattr(context_tree, "_SEQUENCES_PER_PART", 200)
    assert scores() == pytest.approx(whole, rel=1e-9, abs=1e-5)


def test_quality_learns_and_defines_missing_labels(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice(WORDS) + rng.choice("abcdef") for _ in range(60)) + "." for _ in range(150)]
    bad = [" ".join([rng.choice(WORDS) + "$$$"] * 60) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(good + bad + [None, ""])), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(0, 300, 2)] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == 302 and sum(r.kept == (r.doc_id < 150) for r in rows if r.doc_id < 300) >= 294
    assert all(r.kept for r in quality.score_quality(docs, labels.limit(0)).collect())


def test_views_learn_from_every_unlabelled_document(spark, documents):
    features = quality.describe(documents.repartition(5)).toArrow()
    content, page = quality._views(features)
    good = (np.arange(len(content)) % 3 > 0).astype(float)
    views, limits = [quality.View(content, good), quality.View(page, good)], [(-0.2, 0.4), (0.1, np.inf)]
    found = quality.marked_products(spark.createDataFrame(features).repartition(3), views, limits)
    for teacher, student, x in ((0, 1, page), (1, 0, content)):
        margin, z = views[teacher].margin((content, page)[teacher]), views[student].scaled(x)
        for kind, sure in enumerate((margin <= limits[teacher][0], margin >= limits[teacher][1])):
            assert np.allclose(found[student][kind], z[sure].T @ z[sure])
    assert found[1][0][0, 0] > 0 and found[1][1][0, 0] > 0 and found[0][1][0, 0] == 0
    # Of ten ordered labels the upper six are at least 80 % good; no share of the lower ones is 80 % bad.
    assert quality.sure_limits(np.arange(10.0), np.array([1, 0, 1, 0, 0, 1, 1, 1, 1, 1]), 0.8) == (-np.inf, 4.0)


def test_quality_of_an_empty_table(spark, nothing):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert quality.score_quality(nothing, labels).count() == 0
