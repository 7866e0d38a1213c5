"""Allow and block rules for URLs.

A URL is expanded into every combination of a suffix of its host's labels and a
prefix of its path.  The expansions meet the rules in an equi-join on the first
bytes of a digest; the full digest then confirms the match, and the longest
matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwarehouse.llm.text import ascii_lower, small_side, text_of

#: Hexadecimal digits of a digest that the join compares first.
SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A to Z lower-cased."""
    return ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def _host_suffixes(host: Column, most_labels: int) -> Column:
    labels = F.split(host, r"\.")
    shortest = F.least(F.size(labels), F.lit(most_labels))
    return F.transform(
        F.sequence(F.lit(1), shortest),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )


def _path_prefixes(path: Column, lengths: list[int]) -> Column:
    wanted = F.array(*[F.lit(n) for n in lengths]).cast("array<int>")
    return F.transform(F.filter(wanted, lambda n: n <= F.char_length(path)), lambda n: F.substring(path, F.lit(1), n))


def judge_urls(
    pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """The rule that decides on each page: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host`` (lower case), ``path`` (starting with ``/``) and
    ``verdict``.  A rule fits its host and all subdomains, if the URL's path
    starts with the rule's.  The longest fitting rule wins; among equal rules
    that disagree, the last verdict in alphabetical order (so ``block`` beats
    ``allow``).  A page without a rule gets a null ``rule`` and the verdict
    ``otherwise``.  A null URL, or one without ``://``, has an empty host and
    path.  Repeated rows of one page with the same host and path give one row.
    """
    wide = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.array_sort(F.collect_set(F.char_length("path"))).alias("lengths"),
    ).first()
    listed = rules.select(
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("_verdict")
    ).withColumn("_digest", F.sha2("rule", 256))
    listed = small_side(listed.withColumn("_short", F.substring("_digest", 1, SHORT_DIGITS)))

    located = pages.select(
        F.col(page_id).alias("page_id"), url_host(text_of(url)).alias("host"), url_path(text_of(url)).alias("path")
    )
    by_host = located.select("*", F.explode(_host_suffixes(F.col("host"), wide["labels"] or 1)).alias("_suffix"))
    expanded = by_host.select(
        "page_id", "host", "path", F.explode_outer(
            F.transform(_path_prefixes(F.col("path"), wide["lengths"]), lambda p: F.sha2(F.concat("_suffix", p), 256))
        ).alias("_found"),
    ).withColumn("_short_found", F.substring("_found", 1, SHORT_DIGITS))
    fits = (F.col("_short_found") == F.col("_short")) & (F.col("_found") == F.col("_digest"))
    strength = F.when(F.col("rule").isNotNull(), F.struct(F.char_length("rule").alias("n"), "_verdict", "rule"))
    # "block" sorts after "allow", so the larger struct is the stricter of two equal rules.
    return (
        expanded.join(listed, fits, "left")
        .groupBy("page_id", "host", "path")
        .agg(F.max(strength).alias("_best"))
        .select(
            "page_id", "host", "path", F.col("_best.rule").alias("rule"),
            F.coalesce("_best._verdict", F.lit(otherwise)).alias("verdict"),
        )
    )
