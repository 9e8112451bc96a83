"""Licence notices in made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from snapmart.llm import licences
from tests.llm.rows import by_id, documents


def test_alignment_is_rising_and_true():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.choice(b"abcdefghij") for _ in range(rng.randrange(25))] for _ in range(2))
        pairs = licences.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert len(licences.align(a, a)) == len(a)


def test_notices(spark):
    mit = licences.TEMPLATES["MIT text"]
    edited = mit.replace("free of charge", "at no cost").replace("merge, ", "")
    texts = [None, "", "Released under the MIT License.", "x " * 5000 + "licensed under the gnu general public license (version 3)" + " y" * 5000,
             "Released under the MIT License. Released under the MIT License.", "the license of the mit is released", edited,
             "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0", "license " * 3000]
    got = by_id(licences.scan_licences(documents(spark, enumerate(texts))))
    names = {i: [f.licence for f in r.found] for i, r in got.items()}
    assert names == {0: [], 1: [], 2: ["MIT"], 3: ["GPL-3.0"], 4: ["MIT", "MIT"], 5: [], 6: ["MIT"], 7: ["CC-BY-NC-4.0", "Apache-2.0"], 8: []}
    assert (got[3].found[0].first, got[3].found[0].end, got[3].found[0].coverage) == (5000, 5009, 1.0) and got[6].found[0].coverage < 1
    assert licences.scan_licences(documents(spark, [(1, "x")]).limit(0)).count() == 0


def test_whole_texts_and_headers():
    """Each whole text is told from its relatives, also with a changed word in every twenty."""
    scanner = licences.Scanner(licences.TEMPLATES)
    for name, words in scanner.templates.items():
        edited = [b"changed" if len(words) > 60 and i % 20 == 7 else w for i, w in enumerate(words)]
        found = scanner.find([b"before"] * 50 + edited + [b"after"] * 50)
        assert {f[0].split(" ")[0] for f in found} == {name.split(" ")[0]}, name


def test_windows_that_share_enough_equal_recounting():
    rng = random.Random(8)
    for _ in range(300):
        text, template = ([rng.choice("abcde") for _ in range(rng.randrange(1, 30))] for _ in range(2))
        starts, slack, least = sorted(rng.sample(range(-20, 30), 9)), rng.randrange(5), rng.randrange(1, 9)
        shared = lambda k: (Counter(text[max(0, k - slack) : max(0, k + len(template) + slack)]) & Counter(template)).total()
        assert licences.enough_shared(text, template, starts, slack, least) == [k for k in starts if shared(k) >= least]


def test_long_scrambled_licence_text():
    """A notice is still found among 100,000 words drawn from a licence at random."""
    scanner, rng = licences.Scanner(licences.TEMPLATES), random.Random(2)
    noise = [rng.choice(scanner.templates["GPL-3.0 text"]) for _ in range(100_000)]
    assert [f[0] for f in scanner.find(noise[:50_000] + scanner.templates["MIT grant"] + noise[50_000:])] == ["MIT grant"]


def test_notice_without_its_rarest_words():
    scanner = licences.Scanner(licences.TEMPLATES)
    words = scanner.templates["MIT grant"]
    rarest = [w for w in scanner.keys["MIT grant"]][:6]
    assert [f[0] for f in scanner.find([w for w in words if w not in rarest])] == ["MIT grant"]
