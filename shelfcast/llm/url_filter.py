"""Allow or block URLs by host and path, using a sorted digest array that is memory-mapped on each executor.

Index lookups do not shuffle the pages, so host skew adds no cost. Each URL takes two lookups: the first gets the rule
path lengths for its host and parent domains, and the second gets the rules for its path prefixes of those lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    least,
    left,
    lit,
    max_by,
    octet_length,
    raise_error,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
    when,
)

from shelfcast.llm.batches import make_text_udf
from shelfcast.llm.digest_array import SHARD_ENTRIES, DigestMap, publish_map
from shelfcast.llm.rows import lower_ascii, materialise
from shelfcast.sources.tables import require_columns

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
MAX_INDEX_BYTES = 4 << 30

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_BYTES_PER_ENTRY = 32


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_index_bytes: int = MAX_INDEX_BYTES,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` (host + path) and ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path starts with the rule's
    path. A rule's path must be empty (null counts as empty) or start with a slash; rules without a host are ignored.
    The longest matching rule takes precedence, with ties going to the longer host and then to ``block``. If no rule
    matches, as with null and malformed URLs, ``rule`` is null and the verdict is ``default``. Pages are classified
    independently, so duplicate rows and null ids need no special handling. URLs may be of any length. Only ``page_id``
    and ``url`` are read from ``pages``.

    The index size is estimated first. If it would exceed ``max_index_bytes`` of executor disk space, matching falls
    back to joining the rules with the pages, which gives the same result.
    """
    require_columns(pages, ["page_id", "url"])
    urls = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    rules = materialise(_normalize_rules(rules))
    n_rules, n_bytes, longest_host = rules.agg(
        count("*"),
        F.sum(octet_length("rule") + _BYTES_PER_ENTRY),
        F.max(octet_length("host")),
    ).first()
    if 2 * (n_bytes or 0) <= max_index_bytes:
        index = publish_map(_build_index_entries(rules), 2 * n_rules, shard_entries)
        match_udf = make_text_udf(
            partial(_match_rules_by_index, index, longest_host or 0),
            "struct<rule: string, verdict: string>",
        )
        result_df = urls.withColumn(
            "decision",
            match_udf(col("host").cast("binary"), col("path").cast("binary")),
        )
    else:
        result_df = _match_rules_by_join(urls, rules, longest_host)
    verdict = coalesce("decision.verdict", lit(default))
    return result_df.select(
        "page_id", "host", "path", "decision.rule", verdict.alias("verdict")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Validate the rules and deduplicate them by ``host`` and ``path``, concatenating the two as ``rule``."""
    require_columns(rules, ["verdict", "host", "path"])
    path = coalesce("path", lit(""))
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & ~col("host").contains("/")
        & left(path, lit(1)).isin("", "/")
    )
    validation_error = raise_error(
        concat_ws(" ", lit("not a URL rule:"), "verdict", "host", "path")
    )
    verdict = F.max(when(is_valid, col("verdict")).otherwise(validation_error)).alias(
        "verdict"
    )
    grouped = rules.where(col("host") != "").groupBy(
        lower_ascii(col("host")).alias("host"), path.alias("path")
    )
    return grouped.agg(verdict).withColumn("rule", concat("host", "path"))


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Return key-value entries mapping each rule to its verdict and each host to its rules' path lengths."""
    verdicts = rules.select(col("rule").alias("key"), "verdict")
    lengths = rules.select(
        col("host").alias("key"), octet_length("path").alias("length")
    )
    value = struct(
        F.max("verdict").alias("verdict"), collect_set("length").alias("path_lengths")
    )
    return (
        verdicts.unionByName(lengths, allowMissingColumns=True)
        .groupBy("key")
        .agg(value.alias("value"))
    )


def _candidate_domains(host: bytes, max_length: int) -> Iterator[bytes]:
    """Yield the host and its parent domains, longest first, skipping any that are too long to match a rule."""
    if len(host) <= max_length:
        yield host
    dot_idx = max(len(host) - max_length - 2, -1)
    while (dot_idx := host.find(b".", dot_idx + 1)) >= 0:
        yield host[dot_idx + 1 :]


def _match_rules_by_index(
    index: DigestMap, longest_host: int, hosts: pa.Array, paths: pa.Array
) -> list[tuple[str, str] | None]:
    domains_by_host = {
        host: list(_candidate_domains(host, longest_host))
        for host in hosts.unique().to_pylist()
    }
    domain_hits = index.look_up(
        list({domain for domains in domains_by_host.values() for domain in domains})
    )
    prefixes = {
        host: [
            (domain, n)
            for domain in domains
            if domain in domain_hits
            for n in domain_hits[domain]["path_lengths"]
        ]
        for host, domains in domains_by_host.items()
    }
    candidates = [
        [
            domain + path[:length]
            for domain, length in prefixes[host]
            if length <= len(path)
        ]
        for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
    ]
    rule_hits = index.look_up(list({key for keys in candidates for key in keys}))
    longest_matches = (
        max(filter(rule_hits.__contains__, keys), key=len, default=None)
        for keys in candidates
    )
    return [
        rule and (rule.decode(), rule_hits[rule]["verdict"]) for rule in longest_matches
    ]


def _match_rules_by_join(
    urls: DataFrame, rules: DataFrame, longest_host: int
) -> DataFrame:
    max_labels = least(regexp_count("host", lit(r"\.")), lit(longest_host)) + 1
    precedence = struct(octet_length("rule"), octet_length("domain"))
    decisions = (
        urls.select("host", "path")
        .distinct()
        .withColumn("labels", explode(sequence(lit(1), max_labels)))
        .withColumn("domain", expr("substring_index(host, '.', -labels)"))
        .join(rules.withColumnsRenamed({"host": "domain", "path": "prefix"}), "domain")
        .where(col("path").startswith(col("prefix")))
        .groupBy("host", "path")
        .agg(max_by(struct("rule", "verdict"), precedence).alias("decision"))
    )
    return urls.join(decisions, ["host", "path"], "left")
