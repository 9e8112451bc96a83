"""Fill-in-middle examples: a text cut at two unit boundaries and put back in another order.

One match of ``(unit)*`` over the whole text keeps the end of every repetition,
so the number of units and both cuts come from that single match.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.batches import by_bytes

LINE = r"[^\n]*+\n|[^\n]++"  # a line with its line feed, or the rest of the text
SENTINELS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
SEED = 7
CUT_PERCENT = 100  # of documents that are cut at all
SUFFIX_FIRST_PERCENT = 50  # of cut documents that start with their suffix
BATCH_BYTES = 8_000_000

RESULTS = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                     ("output", pa.string())])


def rearrange(text: str, draws: list[int], units: regex.Pattern, sentinels: tuple[str, str, str],
              cut_percent: int, suffix_first_percent: int) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text under four drawn numbers."""
    whole = units.fullmatch(text)
    ends = [0, *whole.ends(1)] if whole else [0]
    n = len(ends) - 1
    if not text or draws[2] % 100 >= cut_percent or any(s in text for s in sentinels):
        return n, "plain", None, None, text
    first, second = sorted((ends[draws[0] % (n + 1)], ends[draws[1] % (n + 1)]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    before_prefix, before_suffix, before_middle = sentinels
    if draws[3] % 100 < suffix_first_percent:
        form, output = "spm", (before_suffix, suffix, before_prefix, prefix, before_middle, middle)
    else:
        form, output = "psm", (before_prefix, prefix, before_suffix, suffix, before_middle, middle)
    return n, form, first, second - first, "".join(output)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = LINE,
                   sentinels: tuple[str, str, str] = SENTINELS, seed: int = SEED, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Per document: id, n (its units), form, prefix_chars, middle_chars and output.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text as it was, without lengths of parts. Plain
    are empty and NULL texts, texts that hold a sentinel already or that units
    don't make up whole, and the share that isn't to be cut. Lengths count code
    points. ``restored`` gives the text back.

    Cuts and form follow from a hash of seed and id, so reruns agree and
    repeated rows come out alike; rows without an id share one hash. An empty
    table gives an empty result; other columns are not read. Sentinels must be
    such that none can overlap another or itself, as ``<...>`` can't.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), digest.alias("digest"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = regex.compile(f"({unit})*+")
        for batch in batches:
            for part in by_bytes(batch, "text", BATCH_BYTES):
                found = [
                    rearrange(text, [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)], units, sentinels, cut_percent, suffix_first_percent)
                    for text, digest in zip(part.column("text").to_pylist(), part.column("digest").to_pylist())
                ]
                columns = [pa.array(column, field.type) for column, field in zip(zip(*found), RESULTS)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", *RESULTS.names])

    types = f"id {rows.schema['id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(cut, types).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    parts = F.split(output, "|".join(rf"\Q{s}\E" for s in sentinels), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
