"""Judging addresses by rules and by a list of blocked pages.

Rules and listed addresses are entries of one table, found by exact keys. A
blocked Bloom filter of all keys, which has a fixed size and so can be sent to
every task, first drops the keys of an address that match nothing; only the few
possible hits go through the exact join, which removes the false ones.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the filter, of 256 bits in four words. Beyond some two million keys more false hits pass.
BLOCKS = 1 << 16


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path; both empty for null and where there is no ://."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, parts, 2)


def canonical_key(host: Column, path: Column) -> Column:
    """The key of a listed page: without scheme, query, fragment, leading www. and closing slashes."""
    return F.concat(F.lit("="), F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def _bits(key: Column) -> tuple[Column, list[Column]]:
    """A key's block, and one bit for each word of the block."""
    spread = F.xxhash64(key, F.lit(1))
    masks = []
    for word in range(4):
        place = F.shiftrightunsigned(spread, 6 * word).bitwiseAND(F.lit(63)).cast("int")
        masks.append(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)), masks


def key_filter(keys: DataFrame) -> DataFrame:
    """The filter of a one-column table: at most BLOCKS rows, whatever the table's size."""
    block, masks = _bits(F.col(keys.columns[0]))
    return (
        keys.select(block.alias("block"), *(m.alias(f"word{i}") for i, m in enumerate(masks)))
        .groupBy("block")
        .agg(*(F.bit_or(f"word{i}").alias(f"word{i}") for i in range(4)))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to pages, which has a column url.

    rules has host, path and verdict. A rule fits its host and all subdomains
    where the path starts with the rule's; of several, the longest wins, and of
    equally long ones the last in text order. Pages without a fitting rule are
    blocked if their address is among the urls of listed, which are compared in
    the form canonical_key describes; one without host and path matches nothing. Columns of pages named like the four new
    ones are replaced. Nulls in rules and listed match nothing; repeated rows of
    pages are all returned. Any of the tables may be empty.
    """
    host, path = split_url(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("key"), F.length(F.concat("host", "path")).alias("size"), "verdict",
        F.length("path").alias("path_size"),
    )
    pages_listed = listed.select(canonical_key(*split_url(F.col("url"))).alias("key")).filter("key != '='")
    entries = rules.select("key", "size", "verdict").unionByName(
        pages_listed.select("key", F.lit(0).alias("size"), F.lit("block").alias("verdict"))
    ).distinct()

    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    # Paths have at most a few thousand lengths, however many rules there are.
    sizes = sorted(row[0] for row in rules.select("path_size").distinct().collect())
    addresses = pages.select("host", "path").distinct()
    fitting = F.filter(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda n: n <= F.length("path"))
    rule_keys = F.flatten(F.transform(hosts, lambda h: F.transform(fitting, lambda n: F.concat(h, F.substring("path", F.lit(1), n)))))
    keys = addresses.select(
        "host", "path", F.explode(F.array_append(rule_keys, canonical_key(F.col("host"), F.col("path")))).alias("key")
    )
    block, masks = _bits(F.col("key"))
    hit = F.lit(True)
    for i, mask in enumerate(masks):
        hit = hit & (F.col(f"word{i}").bitwiseAND(mask) != 0)
    possible = (
        keys.withColumn("block", block)
        .join(F.broadcast(key_filter(entries.select("key"))), "block")
        .filter(hit)
        .select("host", "path", "key")
    )
    best = (
        possible.join(entries, "key")
        .groupBy("host", "path")
        .agg(F.max(F.struct("size", "key", "verdict")).alias("best"))
        .select(
            "host", "path",
            F.when(F.col("best.size") > 0, F.col("best.key")).alias("rule"),
            F.col("best.verdict").alias("verdict"),
        )
    )
    return pages.drop("rule", "verdict").join(best, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit("allow"))
    )
