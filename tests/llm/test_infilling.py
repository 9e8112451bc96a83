"""Fill-in-middle examples: cuts, forms and exact way back, on made-up texts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from snapmart.llm import infilling
from tests.llm.rows import by_id, documents

TEXTS = [(0, "a\nb\nc"), (1, "\n\n\n"), (2, ""), (3, None), (4, "has <S> inside\n"), (5, "one line"), (6, "é\n日本\r\n😀\x00 x\n"),
         (7, "< <P\n S> <\n" * 3), (8, "long line " * 60_000 + "\n" + "x\n" * 200_000), (9, "|psm|\\Q \\E\n$1\n")] + [(i, "u\nv\nw\nx") for i in range(10, 60)]


def plain_form(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    first, second = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_fill_in_middle(spark):
    docs = documents(spark, TEXTS)
    cut = infilling.fill_in_middle(docs)
    got = by_id(cut.withColumn("back", infilling.restored(F.col("output"), F.col("form"))))
    assert len(got) == len(TEXTS) and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for doc_id, text in TEXTS:
        r = got[doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_form(doc_id, text), doc_id
        assert r.back == (text or "")
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_rates_and_odd_rows(spark):
    docs = documents(spark, [(None, "a\nb"), (None, "a\nb"), *((i, "a\nb\n") for i in range(300))])
    got = infilling.fill_in_middle(docs, cut_percent=40, suffix_first_percent=0).collect()
    first, second = [r for r in got if r.doc_id is None]
    assert first == second and {r.form for r in got} == {"plain", "psm"}
    assert 80 < sum(r.form == "psm" for r in got) < 160
