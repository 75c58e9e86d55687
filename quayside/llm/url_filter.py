"""Allow and block rules for web addresses, looked up through a Bloom filter.

A rule is a listed canonical address: a host and the beginning of a path. It
fits all addresses of its host and of that host's subdomains whose path begins
so. Every address is cut back to the shapes (host labels, path letters) that
the list has, and each cut is probed in a blocked Bloom filter, where one key
sets bits of one 64-bit block only. Possible hits go on to an exact hash join
with the list, which removes the false ones. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.exact_dedup import LOWER, UPPER
from quayside.llm.tables import read_table
from quayside.operators.skew import salted_join

#: Crawling rules for example sites: host, beginning of the path, verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: The filter has a block for every four rules, 16 bits a rule, up to this many
#: blocks (some 16 MB). Beyond that more false hits reach the exact join.
MOST_BLOCKS = 1 << 20
#: A list of at most so many letters in all is copied to every task.
BROADCAST_LETTERS = 4_000_000

ADDRESS_RULES_SQL = """
WITH cut AS (
  SELECT page_id, CASE WHEN position('://' IN url) > 0 THEN substr(url, position('://' IN url) + 3) ELSE '' END AS rest FROM pages
), parts AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(substr(rest, length(regexp_extract(rest, '^[^/?#]*')) + 1), '^[^?#]*') AS path FROM cut
), rules(rule_host, rule_path, verdict) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), judged AS (
  SELECT page_id, host, path, rule_host || rule_path AS rule, verdict,
         row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) AS n
  FROM parts LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM judged WHERE n = 1
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, from the first "://" up to a slash, question mark or hash sign
    and with A-Z lower-cased, and the path up to a question mark or hash sign.
    Both are empty without "://"."""
    url = F.coalesce(url, F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    before_query = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    host = F.substring_index(before_query, "/", 1)
    path = F.substring(before_query, F.length(host) + 1, F.length(before_query))
    return F.translate(host, UPPER, LOWER), path


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _block_and_bits(key: Column, blocks: int) -> tuple[Column, Column]:
    """A key's block, and a word with up to four bits set for it."""
    hashed = F.xxhash64(key)
    places = (F.shiftrightunsigned(hashed, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12, 18))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return F.pmod(F.shiftrightunsigned(hashed, 24), F.lit(blocks)), reduce(Column.bitwiseOR, bits)


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """The blocks that hold any key: block and bits."""
    block, bits = _block_and_bits(F.col("key"), blocks)
    return keys.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))


def judge_addresses(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge every row of `pages` (page_id, url) by `rules` (host, path, verdict).

    Returns one row per input row: page_id, host, path, rule (host and path of
    the longest rule that fits, else null) and verdict (the rule's, and
    `otherwise` for addresses that are not listed). Null addresses and those
    without "://" have neither host nor path. Of rules for the same host and
    path, "block" counts. Rules with a null host or path fit nothing.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = rules.where("host IS NOT NULL AND path IS NOT NULL").withColumn("key", F.concat("host", "path")).groupBy("key").agg(
        F.max("verdict").alias("verdict"), F.first(_labels(F.col("host"))).alias("labels"), F.first(F.length("path")).alias("letters")
    )
    n, size = listed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("key")), F.lit(0))).first()
    # A number of labels and one of letters each: at most as many pairs as addresses have shapes.
    shapes = [(r.labels, r.letters) for r in listed.select("labels", "letters").distinct().collect()]
    shapes = F.array(*(F.struct(F.lit(labels).alias("labels"), F.lit(letters).alias("letters")) for labels, letters in shapes or [(1 << 30, 0)]))

    cuts = pages.select("*", F.inline(shapes)).where((F.col("labels") <= _labels(F.col("host"))) & (F.col("letters") <= F.length("path"))).select(
        "page_id", "host", "path", F.expr("concat(substring_index(host, '.', -labels), left(path, letters))").alias("key")
    )
    blocks = max(1, min(n // 4, MOST_BLOCKS))
    block, bits = _block_and_bits(F.col("key"), blocks)
    possible = cuts.withColumns({"block": block, "own": bits}).join(F.broadcast(bloom_filter(listed, blocks)), "block").where(
        F.col("bits").bitwiseAND(F.col("own")) == F.col("own")
    ).select("key", "page_id", "host", "path")
    named = listed.select("key", "verdict")
    hits = possible.join(F.broadcast(named), "key") if size <= BROADCAST_LETTERS else salted_join(named, possible, ["key"])

    # Each row once without a rule and once for each rule that fits: the longest rule stays.
    rule = F.struct(F.length("key").alias("length"), F.col("key").alias("rule"), "verdict")
    rows = pages.select("*", F.lit(1).alias("row"), F.lit(None).cast("struct<length:int,rule:string,verdict:string>").alias("best")).union(
        hits.select("page_id", "host", "path", F.lit(0), rule)
    )
    judged = rows.groupBy("page_id", "host", "path").agg(F.sum("row").alias("times"), F.max("best").alias("best"))
    return judged.withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every row of `pages`."""
    return judge_addresses(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
