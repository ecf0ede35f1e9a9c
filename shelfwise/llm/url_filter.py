"""URL filter: host and path rules, then a long list of blocked URLs.

A rule decides every URL that it fits; the longest one wins. The other URLs are
compared with the list in canonical form. Almost none of them are on it, so a
blocked Bloom filter of the list goes first: each listed URL sets four bits in
one block of 256, and only URLs whose four bits are all set reach the exact join,
which removes the false positives. The filter's size is bounded, so it can always
be broadcast; a list too long for it only lets more URLs through to the join.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of filter per listed URL, and the most blocks a filter may have (2^18 blocks are 10 MB).
BITS_PER_URL, MAX_BLOCKS = 12, 1 << 18
LANES = range(4)
#: Query parameters that say where a visitor came from, not what the page holds.
TRACKING = r"(?:utm_[^=&#]*|ref|fbclid|gclid)(?:=[^&#]*)?"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www.``, fragment, tracking or final slash."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, f"(^|&){TRACKING}(?=&|$)", ""), "^&", "")
    address = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host_of(url) != "", F.concat(address, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def _block(url: str, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(F.xxhash64(url), 24), F.lit(blocks))


def _bit(url: str, lane: int) -> Column:
    return F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({url}), {6 * lane}) & 63 as int))")


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """Per block in use, the OR of the bits of the URLs (column ``canonical``) that fall into it."""
    return (listed.groupBy(_block("canonical", blocks).alias("block"))
            .agg(*[F.bit_or(_bit("canonical", i)).alias(f"bits{i}") for i in LANES]))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest of ``rules`` (verdict, host, path) that fits; null if none does."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fit = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        fits = F.when(fit, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each row of ``pages``.

    ``pages`` has page_id and url, ``listed`` a column url of blocked pages. A
    null url, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows are judged one by one; repeated and null list entries are harmless.
    """
    listed = listed.select(canonical(F.col("url")).alias("canonical")).filter("canonical IS NOT NULL").distinct()
    blocks = min(MAX_BLOCKS, listed.count() * BITS_PER_URL // 256 + 1)
    url = F.col("url")
    rows = (pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                         canonical(url).alias("canonical"))
            .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("block", F.when(F.col("fit").isNull(), _block("canonical", blocks))))
    probed = rows.join(F.broadcast(bloom_filter(listed, blocks)), "block", "left")  # at most MAX_BLOCKS rows
    hit = F.coalesce(reduce(Column.__and__, [F.col(f"bits{i}").bitwiseAND(_bit("canonical", i)) != 0 for i in LANES]),
                     F.lit(False))
    out = ["page_id", "host", "path", F.col("fit.rule").alias("rule")]
    decided = probed.filter(~hit).select(*out, F.coalesce("fit.verdict", F.lit("allow")).alias("verdict"))
    exact = (probed.filter(hit).join(listed.withColumn("found", F.lit(True)), "canonical", "left")
             .select(*out, F.when(F.col("found"), "block").otherwise("allow").alias("verdict")))
    return decided.unionByName(exact)
