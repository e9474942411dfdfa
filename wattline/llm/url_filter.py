"""URL filters: host and path rules first, a learned score for all other addresses.

The score is a logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled addresses.  Everything runs in Spark's own
functions and feature transformers; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import constant_table, read_table

# (host, path, verdict): a rule covers its host and all subdomains.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Site names of the labelled table; every name appears with every address form.
UNWANTED_SITES = (
    "casino-bonus casino royal-casino bets-online betting sure-bets pills-discount pharma-pills buy-pills "
    "link-farm spam spam-mails adserver ads-network click-track track-pixel adult-video slots-jackpot poker-win"
).split()
WANTED_SITES = (
    "university library gardening weather history theatre thinking nation stories mother therapy tradition "
    "the-herald ethics recipes travel science museum northern other inheritance national station council "
    "shell-forum open-data city-news photo-club math-notes farmers-market football-club radio"
).split()
ADDRESS_FORMS = (
    "https://{}.example.com/en/12",
    "http://www.{}.example.org/fr/8.html",
    "https://blog.{}.example.net/es/853/",
    "http://m.{}.example.com/de/27",
    "https://{}.com/en/article-4",
    "https://www.{}.org/",
)
LABELLED_URLS = tuple(
    (form.format(site), label)
    for label, sites in ((1, UNWANTED_SITES), (0, WANTED_SITES))
    for site in sites
    for form in ADDRESS_FORMS
)
FEATURES = 1 << 14
NGRAMS = (3, 4, 5)


def host_of(url: Column) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that covers the address, as ``(rule, verdict)``, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(covers, rule).otherwise(found)
    return found


def featurize(addresses: DataFrame) -> DataFrame:
    """Add ``features``: hashed character n-grams of host and path.

    Digits in a path count as one zero per run, so page numbers carry no weight.
    """
    text = F.concat(
        F.lit("^"), F.col("host"), F.lit("$"), F.regexp_replace("path", "[0-9]+", "0"), F.lit("$")
    )
    split = addresses.withColumn("chars", F.split(text, ""))
    for n in NGRAMS:
        split = NGram(n=n, inputCol="chars", outputCol=f"grams_{n}").transform(split)
    grams = [f"grams_{n}" for n in NGRAMS]
    joined = split.withColumn("grams", F.concat(*grams)).drop("chars", *grams)
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(joined).drop("grams")


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on ``(url, label)``; label 1 marks addresses to leave out."""
    rows = labelled.select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("label").cast("double")
    )
    return LogisticRegression(regParam=0.01, maxIter=50).fit(featurize(rows))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules=RULES,
) -> DataFrame:
    """Host, path, rule and verdict of every row.

    A null url or one without ``://`` has an empty host and path; no rule covers
    it and nothing speaks against it, so it is allowed.  Repeated rows are judged
    alike.
    """
    url = F.col(url_col)
    rows = pages.select(
        F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path")
    )
    scored = fit_url_model(labelled).transform(featurize(rows))
    bad = vector_to_array("probability")[1]
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when((F.col("host") != "") & (bad >= 0.5), "block").otherwise("allow")
    return scored.withColumn("found", rule).select(
        F.col("page_id").alias(id_col),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"),
        bad.alias("block_score"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the address of every page."""
    labelled = constant_table(spark, LABELLED_URLS, ["url", "label"])
    return judge_urls(read_table(spark, data_dir, "pages"), labelled)
