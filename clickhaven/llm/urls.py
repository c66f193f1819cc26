"""URL filtering by host and path rules, extended by mined association rules.

Given rules judge the URLs they fit, and only those. From pages whose document is
labelled FP-growth mines which combinations of URL tokens (host labels and path
segments) go with a verdict, and rules of enough support and confidence judge the
remaining URLs. A URL names its document by the number that ends its path; tokens
leave numbers out, so no rule can learn a document by heart. Mined rules are
matched through an inverted index from token to rule, once for each distinct set of
tokens that rules know. Verdicts go back to the URLs by that set and a number from 0 to
15, so a host with a third of all URLs is dealt to several tasks. Everything runs on
DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven.llm.stored import stored

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
#: Parts of the URLs that share a set of tokens.
PARTS = 16
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host between the first ``://`` and the next ``/ ? #``, A-Z lower-cased; path from there up to ``?`` or ``#``. Both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _CAPITALS, _SMALL)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules that fits, or null. A rule is a host and the beginning of a path; subdomains are included."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def document_number(path: Column) -> Column:
    """The number that is a path's last segment, whatever file ending or slash follows; null without one."""
    return F.regexp_extract(path, r"/([0-9]+)(?:\.[^/]*)?/?$", 1).try_cast("long")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path segments, marked as such. Numbers in paths count as one token."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(F.lower(x), r"[0-9]+", "0")))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda t: ~t.isin("host:", "path:")))


def mined_rules(examples: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """rule_id, tokens, verdict, confidence and support, from examples with ``tokens`` and ``verdict``."""
    items = examples.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    outcome = F.col("consequent")[0]
    found = found.where(outcome.startswith("verdict:"))
    return found.select(
        F.xxhash64(F.array_sort("antecedent"), outcome).alias("rule_id"), F.col("antecedent").alias("tokens"), F.substr(outcome, F.lit(9)).alias("verdict"), "confidence", "support"
    )


def url_verdicts(
    pages: DataFrame,
    id: str,
    url: str,
    rules: dict[str, str],
    labels: DataFrame,
    default: str = "allow",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """``id``, host, path, rule and verdict for every row of ``pages``.

    rules: verdict of each rule, such as {"example.com/en/": "block"}. labels:
    ``number`` and verdict of the documents that are labelled. Where no given rule
    fits, the mined rule of highest confidence decides (then support, then fewest
    tokens), and without one ``default``. Null URLs have an empty host and path.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(id).alias("id"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None)) if rules else F.lit(None).cast("string")
    judged = judged.withColumn("given", by_rule).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    examples = judged.select("tokens", document_number(F.col("path")).alias("number")).join(labels, "number").select("tokens", "verdict")
    mined = stored(mined_rules(examples, min_support, min_confidence), "url-rules")

    # Tokens in mined rules: each has at least min_support, so their number is bounded.
    index = mined.select("rule_id", F.explode("tokens").alias("token"), F.size("tokens").alias("needs"), "verdict", "confidence", "support")
    known = [r["token"] for r in index.select("token").distinct().orderBy("token").collect()]
    held = F.array_sort(F.array_intersect("tokens", F.array(*map(F.lit, known)).cast("array<string>")))
    # URLs that need no mined verdict, or can have none, get keys that match nothing, and many of them.
    spread = F.xxhash64("id", "host", "path")
    none = F.array(F.concat(F.lit("none:"), F.pmod(spread, F.lit(1 << 16)).cast("string")))
    open_ = judged.withColumn("known", F.when(F.col("given").isNull() & (F.size(held) > 0), held).otherwise(none)).withColumn("part", F.pmod(spread, F.lit(PARTS)).cast("int"))
    sets = open_.where(~F.col("known")[0].startswith("none:")).select("known").distinct()
    hits = sets.select("known", F.explode("known").alias("token")).join(index, "token")
    full = hits.groupBy("known", "rule_id", "needs", "verdict", "confidence", "support").count().where("count = needs")
    best = full.groupBy("known").agg(F.max_by("verdict", F.struct("confidence", "support", -F.col("needs"), "rule_id")).alias("mined"))
    verdict = F.coalesce("given", "mined", F.lit(default))
    best = best.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return open_.join(best, ["known", "part"], "left").select(F.col("id").alias(id), "host", "path", "rule", verdict.alias("verdict"))
