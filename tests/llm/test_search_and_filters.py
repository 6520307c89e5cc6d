"""URL filtering, hard negatives and lexical search against plain Python, on small made-up tables with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from streamscore.llm import hard_negatives, lexical_search, url_filter
from streamscore.llm.jobs import URL_RULES

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(URL_RULES, "host string, path string, action string")


def _own_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.translate(UPPER)
    fits = [(len(h + p), a == "allow", h + p, a) for h, p, a in URL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, default=None)


URLS = [None, "", "no scheme", "://", "http://org", "http://org/", "HTTP://A.Example.ORG/es/x", "http://example.org/en/12?x#y",
        "http://notexample.org/es/", "https://a.com/de/1", "https://a.com/fr/", "ftp://com/de/", "http://b.net/de/?q=://x.org/",
        "http://x.net", "http://x.net?a=/de/", "http://É.com/de/", "http://a.com/de", "http://a..com/fr/1"]


def test_every_page_gets_its_longest_rule(spark, rules):
    pages = spark.createDataFrame([(k, u, None, "x", "y", "z") for k, u in enumerate(URLS + URLS)],
                                  "page_id long, url string, html string, host string, rule string, action string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        host, path, best = _own_rule((URLS + URLS)[r.page_id])
        assert (r.host, r.path, r.rule, r.verdict, r.inherited) == (
            host, path, best and best[2], best[3] if best else "allow", False)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_aliases_inherit_blocks_unless_one_is_allowed(spark, rules):
    canonical = '<LINK data-href="/no" href="{}" rel="nofollow Canonical">'
    pages = {
        1: ("http://a.net/1#part", canonical.format("https://shop.com/de/7")),  # The target is blocked but is no page.
        2: ("https://a.net/2", "<meta http-equiv='refresh' content=\"0; url='/1'\">"),  # Blocked through page 1.
        3: ("http://b.net/x/3?u=1&v=2", None),  # Blocked through a redirect followed by the crawler.
        4: ("http://c.net/", canonical.format("//shop.com/de/8")),  # Allowed: an alias has an allow rule.
        5: ("http://c.org/", canonical.format("http://c.net")),
        6: ("http://d.net/a/b", "<!-- " + canonical.format("http://shop.com/de/7") + " -->"),  # Not a link.
        7: ("http://shop.com/de/7", None),
        8: ("http://e.net/a/b", canonical.format("c")),
        9: ("http://e.net/a/c", canonical.format("http://shop.com/de/9")),  # Blocked, and page 8 with it.
        10: ("http://f.net/self", canonical.format("http://f.net/self")),
    }
    table = spark.createDataFrame([(k, *row) for k, row in pages.items()], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://b.net/x/3?u=1&v=2", "http://a.net/2"), (None, "http://a.net/2"), ("x", None)],
                                      "from_url string, to_url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(table, rules, redirects).collect()}
    assert {k for k, r in rows.items() if r.verdict == "block"} == {1, 2, 3, 7, 8, 9}
    assert {k for k, r in rows.items() if r.inherited} == {1, 2, 3, 4, 8, 9} and len(rows) == len(pages)


def _negatives(rows, anchors):
    """Every pair scored, for rows of (id, vector, label)."""
    best = lambda found, k: sorted(found, key=lambda f: (-f[0], f[1]))[:k]
    out = []
    for i, (anchor, a, label) in enumerate(rows):
        if anchor not in anchors:
            continue
        scores = [(sum(x * y for x, y in zip(a, b)), n, other == label) for j, (n, b, other) in enumerate(rows) if j != i]
        for p, positive, _ in best([s for s in scores if s[2]], 5):
            window = [s for s in scores if not s[2] and 30 * p <= 100 * s[0] <= 90 * p]
            out += [(anchor, positive, k + 1, n, p, score) for k, (score, n, _) in enumerate(best(window, 10))]
    return sorted(out)


def test_hard_negatives_equal_scoring_every_pair(spark, monkeypatch):
    rng = random.Random(4)
    vectors = [[rng.gauss(0.1, 0.2) for _ in range(6)] for _ in range(260)]
    vectors[30:60] = [vectors[0]] * 30  # Copies tie.
    vectors[100], vectors[7] = [0.0] * 6, [1e6, -1e6, 3.0, 0.0, 0.0, 1.0]
    rows = [(k, v, k % 3 if k < 250 else 8) for k, v in enumerate(vectors)]
    odd = [(None, vectors[1], 1), (900, None, 1), (901, vectors[1], None), (902, [float("nan")] * 6, 1),
           (903, [None, *vectors[1][1:]], 1), (904, [float("inf")] * 6, 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd],
                                  "vec_id long, embedding array<double>, label int, score string, rank string")
    whole = [(k, [math.floor(256 * x) for x in v], label) for k, v, label in rows]
    want = _negatives(whole, {k for k in range(260) if k % 10 == 0})
    mine = lambda t: sorted(map(tuple, hard_negatives.mine_hard_negatives(t, t.vec_id % 10 == 0).collect()))
    assert mine(table) == want and len(want) > 500
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 10)
    assert mine(table) == want
    assert mine(table.limit(0)) == [] and mine(table.where("vec_id % 10 != 0")) == []


def test_reading_stops_before_the_lists_end():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-100, 100, (5000, 3)).astype(float)
    vectors[:20] += 500
    lists, reads = hard_negatives.SortedLists(vectors), []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            reads.append(len(self))
            return np.asarray(self) @ other

    lists.vectors = vectors.view(Counted)
    rows, scores = lists.best(np.array([3.0, 2.0, 1.0]), [(-np.inf, np.inf)], 5, np.ones(5000, bool))[0]
    exact = vectors @ np.array([3.0, 2.0, 1.0])
    assert np.asarray(scores).tolist() == sorted(exact.tolist(), reverse=True)[:5] and sum(reads) < 1000


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(6)
    words = ["the", "Red", "fox", "été", "runs", "over", "a", "lazy", "42", "dog", "x_y", "BIG", "other", "filler"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150)]
    texts += [texts[3]] * 40 + [None, "", "...", "fox " * 9000, "filler " * 5]
    items = {1: "The red FOX, runs!", 2: "fox fox été", 3: None, 4: "absent", 5: "x y 42", 6: " ".join(words), 7: ""}
    docs = spark.createDataFrame([(k, t, "x", "y", "z") for k, t in enumerate(texts)],
                                 "doc_id long, text string, row string, score string, item_id string").repartition(5)
    bench = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")

    held = [Counter(TERM.findall((t or "").translate(UPPER))) for t in texts]
    n, length = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    df, want = Counter(t for h in held for t in h), []
    for item, text in items.items():
        scores = []
        for doc, h in enumerate(held):
            m = 25 + 75 * sum(h.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * h[t] // (1000 * h[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(UPPER)) if h[t])
            scores += [(-score, doc)] * (score > 0)
        want += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:10])]
    find = lambda: sorted(map(tuple, lexical_search.search_documents(docs, bench).collect()))
    assert find() == want and len(want) > 35
    monkeypatch.setattr(lexical_search, "CLASSES_PER_BLOCK", 20)
    monkeypatch.setattr(lexical_search, "ITEMS_PER_BLOCK", 2)
    assert find() == want
    assert lexical_search.search_documents(docs.limit(0), bench).count() == 0
    assert lexical_search.search_documents(docs, bench.limit(0)).count() == 0


def test_search_ranks_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "red fox"), (5, "red fox"), (None, "red fox"), (2, "fox red"), (3, "dog")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(None, "fox")], "item_id long, text string")
    rows = lexical_search.search_documents(docs, bench).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in rows] == [(None, 1, 2), (None, 2, 5), (None, 3, 5), (None, 4, None)]
