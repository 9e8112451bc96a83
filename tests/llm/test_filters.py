"""URL rules and benchmark passages against plain restatements of what they mean."""

from __future__ import annotations

import random
import re

from snapmart.llm import contamination, urls
from snapmart.llm.wumanber import PatternSearch
from tests.llm.rows import by_id, documents

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de", "block"), ("a.example.com", "/d", "allow")]


def plain_verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
    fits = [(len(h) + len(p), len(h), a == "block", h + p, a) for h, p, a in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[4] if best else "allow"


def test_url_rules(spark):
    given = [None, "", "no scheme", "http://", "http://NET/", "https://www.Example.NET/en/1?x#y", "http://example.net/EN/",
             "http://badexample.net", "http://example.com/de", "http://x.example.com/deep/1", "http://a.example.com/de/1",
             "ftp://a.b://c.net/x", "http://net:80/", "http://..net//", "http://" + "a." * 3000 + "net/" + "b/" * 3000,
             "http://example.com/?u=http://x.net/", "http://example.com/de\nline"]
    rows = [(i, u, "extra") for i, u in enumerate(given)] + [(4, given[4], "extra"), (None, given[4], "extra")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    got = urls.judge_urls(pages, rules).collect()
    assert sorted((str(r[0]), *map(str, r[1:])) for r in got) == sorted((str(i), *map(str, plain_verdict(u))) for i, u, _ in rows)
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_url_rules_joined_by_shuffle_agree(spark, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://h{i % 7}.example.net/{'en' if i % 2 else 'fr'}/{i}") for i in range(60)], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    sent = sorted(map(tuple, urls.judge_urls(pages, rules).collect()))
    monkeypatch.setattr(urls, "BROADCAST_RULES", 0)
    assert sorted(map(tuple, urls.judge_urls(pages, rules).collect())) == sent


def test_pattern_search_finds_every_occurrence():
    rng = random.Random(3)
    for size in (3, 9, 33, 80):
        text = "".join(rng.choice("ab ") for _ in range(20_000)).encode()
        patterns = list({text[i : i + size + rng.randrange(5)] for i in rng.sample(range(19_000), 60)})
        want = {(m.start(), k) for k, p in enumerate(patterns) for m in re.finditer(b"(?=" + re.escape(p) + b")", text)}
        found = list(PatternSearch(patterns).occurrences(text))
        assert len(found) == len(set(found)) and set(found) == want


def plain_contamination(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    mine, hit, names = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        size = min(13, len(theirs))
        for i in range(len(theirs) - size + 1 if theirs else 0):
            for j in range(len(mine) - size + 1):
                if mine[j : j + size] == theirs[i : i + size]:
                    hit |= set(range(j, j + size))
                    names.add(str(item_id))
    return len(mine), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(mine)


def test_contamination(spark, monkeypatch):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["Ein", "zwei", "drei", "vier", "été", "x1"]) + rng.choice(["", ",", "\n", "-y"]) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([40, 20, 13, 12, 60])] + [(7, "Rare Word"), (8, ""), (9, None), (10, "...")]
    texts = [None, "", "rare word", "Rare, WORD!", "rarer word", prose(300), items[0][1], prose(100) + " " + items[1][1] + " " + prose(50),
             prose(2000) + " " + items[4][1], items[2][1].upper(), items[3][1] + " " + items[3][1], " ".join(items[0][1].split()[3:17])]
    docs = documents(spark, [*enumerate(texts), (0, None)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (contamination.BLOCK_BYTES, 300):  # in one pass and in several
        monkeypatch.setattr(contamination, "BLOCK_BYTES", size)
        got = contamination.find_contamination(docs, benchmark).collect()
        assert len(got) == len(texts) + 1
        for r in got:
            assert (r.n_words, r.n_hit, r["items"], r.contaminated) == plain_contamination(texts[r.doc_id], items), r
    clean = contamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, t in enumerate(texts) if not plain_contamination(t, items)[3]}
    assert not any(r.n_hit for r in contamination.find_contamination(docs, benchmark.limit(0)).collect())
    assert contamination.find_contamination(docs.limit(0), benchmark).count() == 0


def test_contamination_of_generated_documents(spark, data_dir):
    docs, benchmark = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("documents", "benchmark"))
    items = [tuple(r) for r in benchmark.collect()]
    got = by_id(contamination.find_contamination(docs, benchmark))
    hit = [i for i, r in got.items() if r.n_hit]
    assert hit
    text = {r.doc_id: r.text for r in docs.collect()}
    for i in hit[:20]:
        assert (got[i].n_words, got[i].n_hit, got[i]["items"], got[i].contaminated) == plain_contamination(text[i], items)
