"""Allow and block rules for web addresses, for whole hosts or parts of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import bounded_broadcast

#: (host, path, verdict): where a crawl may take pages from.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _folder(path: Column, depth: Column) -> Column:
    """``path`` up to its slash number ``depth``, that slash included; nothing for 0."""
    return F.when(depth > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/"))).otherwise("")


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _address(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty if it has no ``://``."""
    part = lambda group: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The rule that decides on each page's address, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host
    and all subdomains, for paths that start with its own. The longest rule that fits wins;
    of equally long ones, that with the longer host, then a block. Without one, ``default``
    holds and ``rule`` is null.

    Each address is expanded into its host suffixes and folders, no deeper than any rule
    goes. They meet the rules on 32 bits of their hash, and then the full digest and the
    path are confirmed. A page's expressions are reduced to the winner before the shuffle,
    so a host with most of the pages is no hot key.

    Returns ``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for every row, repeated
    rows and null ids included; other columns are ignored. A null address, and one without
    ``://``, has an empty host and path. Very long addresses cost no more expressions than
    others. Rules with a null part never fit.
    """
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")).dropna()
    deepest = rules.agg(F.max(_count(F.col("rule_host"), ".")).alias("dots"), F.max(_count(F.col("rule_path"), "/")).alias("slashes")).first()
    key = F.sha2(F.concat("rule_host", _folder(F.col("rule_path"), _count(F.col("rule_path"), "/"))), 256)
    rules = rules.withColumn("rule_key", key).withColumn("rule_short", F.substring("rule_key", 1, 8))

    host, path = _address(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    up_to = lambda column, character, most: F.least(_count(F.col(column), character), F.lit(most or 0))
    suffixes = F.transform(F.sequence(F.lit(1), up_to("host", ".", deepest.dots) + 1), lambda n: F.call_function("substring_index", "host", F.lit("."), -n))
    folders = F.transform(F.sequence(F.lit(0), up_to("path", "/", deepest.slashes)), lambda n: _folder(F.col("path"), n))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(folders, lambda f: F.sha2(F.concat(s, f), 256))))
    # The null stands for the row itself: it meets no rule and counts repeated rows.
    expressions = urls.withColumn("key", F.explode(F.concat(keys, F.array(F.lit(None).cast("string")))))

    fits = ((F.substring("key", 1, 8) == F.col("rule_short")) & (F.col("key") == F.col("rule_key")) & F.startswith("path", "rule_path"))
    rule = F.concat("rule_host", "rule_path")
    order = F.struct(F.length(rule).alias("length"), F.length("rule_host").alias("host_length"), (F.col("rule_verdict") == "block").alias("blocks"),
                     rule.alias("rule"), F.col("rule_verdict").alias("verdict"))
    best = (expressions.join(bounded_broadcast(rules), fits, "left").groupBy("id", "host", "path")
            .agg(F.max(F.when(F.col("rule_key").isNotNull(), order)).alias("best"), F.count_if(F.col("key").isNull()).alias("rows")))
    return best.select(F.col("id").alias(id_col), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                       F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("row")).drop("row")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a crawl may use each page, by the rules for its address."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


PAGE_VERDICTS_SQL = r"""
WITH u AS (SELECT row_number() OVER () AS r, page_id, coalesce(url, '') AS url FROM pages),
a AS (SELECT r, page_id, CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END AS rest FROM u),
p AS (SELECT r, page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
             regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM a),
rules(h, p, v) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
f AS (SELECT r, arg_max(h || rules.p, length(h || rules.p)) AS rule, arg_max(v, length(h || rules.p)) AS v
      FROM p JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, rules.p) GROUP BY r)
SELECT page_id, host, path, rule, coalesce(v, 'allow') AS verdict FROM p LEFT JOIN f USING (r)
"""
