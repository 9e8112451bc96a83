"""URL filtering by host-suffix and path-prefix rules.

Every URL is expanded into the (host suffix + path folder) expressions a rule
could be filed under. Expressions meet rules by an equi-join on a short prefix
of their digest; the full digest and the rule's whole path are compared after
the join, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.text import lower_ascii, repeat_rows

DEFAULT_VERDICT = "allow"
PREFIX_HEX = 8  # digits of the digest that the join compares
BROADCAST_RULES = 50_000  # a rule list up to this many rows is sent to every task
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Text between the host and ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def expressions(host: Column, path: Column, max_labels: int, max_slashes: int) -> Column:
    """Digests of every host suffix joined with every path folder that a rule could be filed under.

    Suffixes longer than ``max_labels`` labels and folders deeper than
    ``max_slashes`` cannot belong to any rule, so a very long URL stays cheap.
    """
    tail = F.slice(F.split(host, r"\."), -F.least(_labels(host), F.lit(max_labels)), F.lit(max_labels))
    suffixes = F.transform(F.sequence(F.lit(1), F.size(tail)),
                           lambda i: F.array_join(F.slice(tail, i, F.size(tail)), "."))
    deepest = F.least(_slashes(path), F.lit(max_slashes))
    folders = F.transform(F.sequence(F.lit(0), deepest),
                          lambda i: F.when(i == 0, "").otherwise(F.concat(F.call_function("substring_index", path, F.lit("/"), i), F.lit("/"))))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(folders, lambda f: F.sha2(F.concat(s, F.lit(" "), f), 256))))


def prepared_rules(rules: DataFrame) -> DataFrame:
    """Rules (host, path, action) with the digest they are filed under: host plus the path up to its last slash."""
    host, path = lower_ascii(F.col("host")), F.coalesce(F.col("path"), F.lit(""))
    folder = F.regexp_extract(path, r"(?s)^(.*/)", 1)
    return rules.where(F.col("host").isNotNull() & (F.col("host") != "")).select(
        host.alias("rule_host"), path.alias("rule_path"), F.col("action"), _labels(host).alias("labels"),
        _slashes(path).alias("slashes"), F.sha2(F.concat(host, F.lit(" "), folder), 256).alias("rule_digest"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """Each row's (id, host, path, rule, verdict) under block and allow rules.

    A rule fits its host and all subdomains of it when the URL's path starts
    with the rule's path. The longest rule (host and path together) wins, of
    equally long ones the longer host, then ``block``. A URL that no rule fits,
    also a NULL one or one without ``://``, gets ``default`` and a NULL rule.

    Repeated rows are judged once and given back as often as they came; other
    columns of ``pages`` are not read. An empty table gives an empty result, an
    empty rule list gives every row ``default``.
    """
    filed = prepared_rules(rules)
    size = filed.agg(F.count(F.lit(1)), F.max("labels"), F.max("slashes")).first()
    filed = filed.select("rule_host", "rule_path", "action", "rule_digest",
                         F.left("rule_digest", F.lit(PREFIX_HEX)).alias("short"))
    url = F.col(url_col)
    places = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    # The first expression of a row meets no rule (a digest has no "-"); it counts the row exactly once.
    own = F.concat(F.lit("-"), F.md5(F.concat("host", "path")))
    looked_up = places.select("id", "host", "path", F.posexplode(F.concat(
        F.array(own), expressions(F.col("host"), F.col("path"), size[1] or 1, size[2] or 0))).alias("at", "digest"))
    looked_up = looked_up.withColumn("short", F.left("digest", F.lit(PREFIX_HEX)))
    met = looked_up.join(F.broadcast(filed) if size[0] <= BROADCAST_RULES else filed, "short", "left")
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")
    fitting = F.when(fits, F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("action") == "block").alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"), F.col("action")))
    judged = met.groupBy("id", "host", "path").agg(F.count_if(F.col("at") == 0).alias("copies"), F.max(fitting).alias("best"))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.action", F.lit(default)).alias("verdict"), repeat_rows().alias("copy")).drop("copy")
