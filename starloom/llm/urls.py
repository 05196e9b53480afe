"""Allow or block URLs using a blocklist of canonical URLs and rules on hosts and paths.

Each URL is expanded into its lookup keys. A blocked Bloom filter over all blocklist and rule keys
rules out most URLs without a shuffle. Only the remaining candidates go through an exact hash join.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    ifnull,
    isnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from starloom.llm.bloom import BlockedBloomFilter
from starloom.llm.texts import list_array
from starloom.runtime import broadcast_if_small, materialize

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking query parameters, which do not affect page content.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULE_KEY, URL_KEY = "rule:", "url:"
MAX_FILTER_BYTES = 64 << 20


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, or empty if there is none."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, ``www.``, repeated and trailing slashes, index file,
    tracking parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        extract_host(url), r"(?s)^(?:.*@)?(?:www\.)?(.*?)\.?(?::(?:80|443)?)?\z", "$1"
    )
    path = regexp_replace(
        regexp_replace(extract_path(url), "//+", "/"),
        r"/(?:index\.(?:html?|php))?\z",
        "",
    )
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocked_urls: DataFrame,
    rules: DataFrame,
    bits_per_key: int = 16,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``page_id, host, path, rule, listed, verdict`` for each ``page_id, url`` row of ``pages``.

    ``rules`` has columns ``host, path, verdict``. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule takes precedence, and ``block`` wins ties. If no rule
    matches, a URL is blocked if it is ``listed``, meaning it has the same canonical form as a ``url`` in
    ``blocked_urls``. A null or malformed URL has an empty host and path and is allowed. Blocklist entries
    and rules with a null URL, host or verdict are ignored, and a null path is treated as empty.
    ``max_filter_bytes`` caps the size of the broadcast Bloom filter and does not affect verdicts.
    """
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        ifnull("path", lit("")).alias("path"),
        "verdict",
    )
    rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    entries_df = _build_rule_entries(blocked_urls, rules)
    bloom = BlockedBloomFilter.of(
        entries_df.select(xxhash64("key").alias("hash")), bits_per_key, max_filter_bytes
    )
    broadcast_blocks = pages.sparkSession.sparkContext.broadcast(bloom.blocks)

    @arrow_udf("array<boolean>")
    def probe_bloom_filter(hashes: pa.Array) -> pa.Array:
        offsets = hashes.offsets.to_numpy()
        is_candidate = BlockedBloomFilter(broadcast_blocks.value).may_contain(
            np.asarray(hashes.flatten(), np.int64)
        )
        return list_array(is_candidate, offsets - offsets[0])

    url = col("url").cast("string")
    url_columns = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical_url(url).alias("url"),
    )
    keyed_df = pages.select("page_id", *url_columns).withColumn("keys", _keys(rules))
    keyed_df = keyed_df.withColumn(
        "passed", probe_bloom_filter(transform("keys", lambda key: xxhash64(key)))
    )
    candidate_keys = F.filter("keys", lambda _, index: get("passed", index))
    probed_df = materialize(
        keyed_df.select("page_id", "host", "path", candidate_keys.alias("hits"))
    )

    candidates_df = probed_df.filter(size("hits") > 0)
    matches_df = (
        candidates_df.select("hits").distinct().withColumn("key", explode("hits"))
    )
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    matches_df = matches_df.join(entries_df.hint("shuffle_hash"), "key").groupBy("hits")
    best_rule = F.max(when(col("rule").isNotNull(), precedence))
    matches_df = matches_df.agg(
        best_rule.alias("best"), bool_or(isnull("rule")).alias("listed")
    )
    classified_df = candidates_df.join(
        broadcast_if_small(materialize(matches_df)), "hits", "left"
    )
    classified_df = classified_df.unionByName(
        probed_df.filter(size("hits") == 0), allowMissingColumns=True
    )
    is_listed = coalesce("listed", lit(False))
    verdict = coalesce("best.verdict", when(is_listed, BLOCK), lit(ALLOW))
    return classified_df.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        is_listed.alias("listed"),
        verdict.alias("verdict"),
    )


def _build_rule_entries(blocked_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the ``key, rule, verdict`` lookup table of rules and blocklisted URLs. URL entries have a null ``rule``."""
    rule = concat("host", "path")
    rule_entries_df = rules.select(
        concat(lit(RULE_KEY), rule).alias("key"), rule.alias("rule"), "verdict"
    )
    url_entries_df = blocked_urls.select(
        concat(lit(URL_KEY), canonical_url(col("url").cast("string"))).alias("key")
    )
    return materialize(
        rule_entries_df.unionByName(url_entries_df, allowMissingColumns=True)
        .dropna(subset="key")
        .distinct()
    )


def _keys(rules: DataFrame) -> Column:
    """Return a URL's lookup keys: its canonical form, and a host suffix plus path prefix for each rule shape.

    A shape is a (host label count, path length) pair, so there are few distinct shapes even for large rule sets.
    """
    shapes = (
        rules.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )
    shapes = from_json(lit(json.dumps(sorted(shapes))), "array<array<int>>")

    def build_rule_key(shape: Column) -> Column:
        host_suffix = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(lit(RULE_KEY), host_suffix, left("path", shape[1]))

    keys = array_append(transform(shapes, build_rule_key), concat(lit(URL_KEY), "url"))
    return array_distinct(array_compact(keys))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, UPPER_CASE, UPPER_CASE.lower())
