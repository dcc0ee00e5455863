"""Allowing and blocking URLs: by rules first, else by boosted trees on how the URL is written."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfwise.llm.tables import keep, read_table

#: (host and path prefix, verdict); a host stands for its subdomains too.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_blocked", "suffix_share"]
#: Labelled URLs that the trees are fitted on.
SAMPLE = 50_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for a null URL or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest) + 1), "^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def with_features(urls: DataFrame) -> DataFrame:
    """Add what the trees look at, apart from the statistics of the host's suffix."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    signs = F.array_distinct(F.split(url, ""))
    return (urls.withColumn("length", F.length(url))
            .withColumn("depth", F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))))
            .withColumn("digits", F.length(F.regexp_replace(url, "[^0-9]+", "")) / size)
            .withColumn("entropy", -F.aggregate(F.filter(signs, lambda c: c != ""), F.lit(0.0),
                                                lambda sum_, c: sum_ + share(c) * F.log2(share(c))))
            .withColumn("parameters", F.length(F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), "[^=]+", "")))
            .withColumn("suffix", F.substring_index("host", ".", -1)))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], sample: int = SAMPLE) -> DataFrame:
    """Pages (page_id, url) -> (page_id, host, path, rule, verdict), one row each.

    The longest rule that fits decides. URLs that a rule decides are the labelled ones:
    about ``sample`` of them, chosen by a hash, train gradient-boosted trees that judge
    the rest. Suffix statistics count all URLs. Where the rules decide nothing or always
    the same, the rest gets that verdict, or ``allow``. Null and malformed URLs fit no
    rule and are judged like the rest. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    split = [(rule, *rule.split("/", 1), verdict) for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0]))]
    fits = lambda owner, prefix: (((F.col("host") == owner) | F.col("host").endswith(f".{owner}"))
                                  & F.col("path").startswith(f"/{prefix}"))
    choose = lambda part: reduce(lambda rest, r: F.when(fits(r[1], r[2]), r[part]).otherwise(rest),
                                 reversed(split), F.lit(None).cast("string"))
    urls = keep(with_features(urls.withColumn("rule", choose(0)).withColumn("ruled", choose(3))), "url-features")
    blocked = (F.col("ruled") == "block").cast("double")
    suffixes = urls.groupBy("suffix").agg(F.count(F.lit(1)).alias("all"), F.count("ruled").alias("labelled"),
                                          F.coalesce(F.sum(blocked), F.lit(0.0)).alias("blocked"))
    total, labelled, bad = suffixes.agg(F.sum("all"), F.sum("labelled"), F.sum("blocked")).first()
    if not labelled or bad in (0, labelled):
        rest = F.lit("block" if labelled and bad else "allow")
        return urls.select("page_id", "host", "path", "rule", F.coalesce("ruled", rest).alias("verdict"))
    rate = bad / labelled
    suffixes = keep(suffixes.select("suffix", (F.col("all") / total).alias("suffix_share"),
                                    ((F.col("blocked") + 20 * rate) / (F.col("labelled") + 20)).alias("suffix_blocked")),
                    "suffix-statistics")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(urls.join(suffixes, "suffix"))
    chosen = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < min(1.0, sample / labelled) * (1 << 20)
    train = keep(rows.where(F.col("ruled").isNotNull() & chosen).select("features", blocked.alias("label")), "labelled-urls")
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(train)
    judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(rows).select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"))


def run_judge_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked."""
    return judge_urls(read_table(spark, source_dir, "pages"), RULES)
