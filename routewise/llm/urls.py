"""URL filtering: a list of host and path rules, and association rules mined by FP-growth for the rest.

Everything here is DataFrame expressions and Spark's own FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.session import stage

#: (verdict, rule). A rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
VERDICTS = ("allow", "block")
#: Share of the labelled URLs that hold all tokens of a mined rule and its verdict.
MIN_SUPPORT = 0.01
#: Share of the labelled URLs with a mined rule's tokens that have its verdict.
MIN_CONFIDENCE = 0.8
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path and the rest of a URL; all empty for null or without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, LETTERS, LETTERS.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.regexp_extract(rest, r"([?#][\s\S]*)$", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits the host or a domain above it and starts the path; null if none does."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column, rest: Column) -> Column:
    """Distinct tokens of a URL: host labels, path words and parameter names, digits as one sign."""

    def named(kind: str, text: Column, separators: str) -> Column:
        words = F.split(F.regexp_replace(text, r"\d+", "0"), separators)
        return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit(kind), w))

    names = F.regexp_replace(rest, r"=[^&#]*", "")
    return F.array_sort(F.array_distinct(F.concat(named("host:", host, r"\."), named("path:", path, r"[/._-]"), named("part:", names, r"[?&#]"))))


def token_classes(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """(token, class) of the tokens that enough of the labelled URLs have.

    Tokens that always occur together say the same, and rules over their
    combinations would grow exponentially, so they are one class. Rows are told
    apart by their tokens and verdict. Names begin with the class's number of
    URLs: the rarest sorts first.
    """
    content = [F.col("tokens"), F.col("verdict")]
    rows = labelled.select(F.explode("tokens").alias("token"), F.xxhash64(*content).alias("row"), F.xxhash64(F.lit(1), *content).alias("other"))
    where = rows.groupBy("token").agg(F.count("*").alias("urls"), F.sum(F.col("row").cast("decimal(38,0)")).alias("row"), F.sum(F.col("other").cast("decimal(38,0)")).alias("other"))
    where = where.where(F.col("urls") >= min_support * labelled.count())
    first = F.min("token").over(Window.partitionBy("urls", "row", "other"))
    return where.select("token", F.format_string("%015d %s", "urls", first).alias("class"))


def with_classes(token_sets: DataFrame, classes: DataFrame) -> DataFrame:
    """(tokens, classes) of each set that has a token of a class; one token is enough to have its class."""
    found = token_sets.select("tokens", F.explode("tokens").alias("token")).join(classes, "token")
    return found.groupBy("tokens").agg(F.array_sort(F.collect_set("class")).alias("classes"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Mine (needed, mined_verdict, confidence, support) from rows of ``classes`` and ``verdict``.

    A rule says that URLs with all of its classes have its verdict. Rules below
    the least support or confidence are pruned, and so are those that no row supports.
    """
    rows = labelled.select(F.concat("classes", F.array(F.concat(F.lit("="), F.col("verdict")))).alias("items"))
    rules = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(rows).associationRules
    verdict = F.col("consequent")[0]
    return rules.where(verdict.isin([f"={v}" for v in VERDICTS])).select(
        F.col("antecedent").alias("needed"), F.substring(verdict, 2, 100).alias("mined_verdict"), "confidence", "support"
    )


def judge_tokens(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the surest mined rule that each set of ``tokens`` and their ``classes`` fulfils: (tokens, mined_verdict).

    The rules are indexed by their rarest class. A set looks up its own classes
    there and checks what it finds in full. Equal confidence goes to the
    greater support, then to ``block``. Sets that fulfil no rule are left out.
    """
    index = rules.withColumn("class", F.array_min("needed"))
    looked_up = token_sets.select("tokens", "classes", F.explode("classes").alias("class")).join(index, "class")
    fulfilled = looked_up.where(F.size(F.array_except("needed", "classes")) == 0)
    best = fulfilled.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "mined_verdict")).alias("best"))
    return best.select("tokens", F.col("best.mined_verdict").alias("mined_verdict"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Allow or block every page by its URL.

    Reads ``page_id`` and ``url``; returns page_id, host, path, rule (the
    listed rule that decides, or null) and verdict. URLs that a listed rule
    decides are the labelled examples from which association rules are mined;
    these judge all others, and a URL that fits none of them is allowed.

    A null URL, or one without ``://``, has an empty host and path and is
    allowed. Repeated rows are judged alike. Other columns are ignored. With no
    labelled URL nothing is mined. An empty table gives an empty result.
    """
    host, path, rest = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), rest.alias("rest"))
    listed = F.lit(None).cast("string")
    for verdict, rule in rules:
        listed = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(listed)
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("verdict", listed)
    parts = stage(parts.withColumn("tokens", url_tokens(F.col("host"), F.col("path"), F.col("rest"))).drop("rest"), "url_tokens")
    labelled = parts.where("verdict IS NOT NULL")
    sets = stage(with_classes(parts.select("tokens").distinct(), token_classes(labelled)), "url_classes")
    examples = labelled.join(sets, "tokens", "left").select(F.coalesce("classes", F.array().cast("array<string>")).alias("classes"), "verdict")
    mined = stage(mine_rules(examples), "url_rules")
    judged = judge_tokens(sets.join(parts.where("verdict IS NULL"), "tokens", "left_semi"), mined)
    return parts.join(judged, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined_verdict", F.lit("allow")).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Allow or block all ``pages`` by URL."""
    return judge_urls(spark.read.parquet(f"{path}/pages.parquet"))
