"""URL filter: allow and block rules, and boosted trees where no rule fits.

The trees learn from labelled URLs. Their features are lexical: lengths, depth, digit ratio,
entropy, numbers of parameters and labels, and how often URLs of the same host suffix and
the same top folder are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcounts.llm.common import join_groups, read_columns, stage

#: Verdict, host and path of each rule.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LEXICAL = ["url_length", "host_length", "path_length", "labels", "hyphens", "depth", "digits",
           "entropy", "parameters"]
STATISTICS = ["suffix", "folder"]


def url_parts(urls: DataFrame) -> DataFrame:
    """Adds host and path; both are empty for a null url or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(url, AUTHORITY, 1), UPPER, LOWER),
        "path": F.regexp_extract(url, AUTHORITY, 2)})


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """Struct of the longest fitting rule and its verdict, else null; ``rules`` is a short list."""
    found = F.lit(None)
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (F.concat(F.lit("."), "host").endswith(f".{host}")
                & F.col("path").startswith(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(parts: DataFrame) -> DataFrame:
    """Adds the LEXICAL numbers and the keys of the STATISTICS."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")),
                         lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)
    return parts.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"),
        "path_length": F.length("path"),
        "labels": F.size(F.split("host", r"\.")),
        "hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
        "depth": F.length(F.regexp_replace("path", "[^/]", "")),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "entropy": F.aggregate(counts, F.lit(0.0),
                               lambda sum_, p: sum_ - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.length(F.regexp_replace(url, "[^=]", "")),
        "suffix": F.substring_index("host", ".", -1),
        "folder": F.coalesce(F.get(F.split("path", "/"), F.lit(1)), F.lit("")),
    })


class UrlClassifier:
    """Boosted trees with the block shares of host suffixes and top folders they rely on."""

    def __init__(self, labelled: DataFrame, max_rows: int = 20000, trees: int = 15,
                 depth: int = 4):
        """``labelled`` has url and blocked (0 or 1).

        The block shares come from all its rows; the trees are fitted to at most ``max_rows``.
        """
        def sample(rows: DataFrame) -> DataFrame:
            return rows.orderBy(F.xxhash64("url"), "url").limit(max_rows)

        labelled = labelled.select("url", "blocked")
        self.base = labelled.agg(F.avg("blocked")).first()[0]
        self.shares, self.model = {}, None
        if self.base is None:
            return
        features = lexical_features(url_parts(labelled))
        for key in STATISTICS:
            self.shares[key] = stage(features.groupBy(key).agg(
                ((F.sum("blocked") + 10 * self.base) / (F.count("*") + 10)).alias(f"{key}_share"),
                F.count("*").alias("urls")), f"{key}-shares")
        rows = self._with_shares(lexical_features(url_parts(sample(labelled))))
        rows = stage(sample(rows), "labelled-urls")  # in a fixed order again after the joins
        self.model = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=trees,
                                   maxDepth=depth, seed=1).fit(self._vectors(rows))

    def _with_shares(self, features: DataFrame) -> DataFrame:
        for key in STATISTICS:
            features = join_groups(features, self.shares[key], key, "urls").drop("urls").fillna(
                self.base, [f"{key}_share"])
        return features

    def _vectors(self, features: DataFrame) -> DataFrame:
        return VectorAssembler(
            inputCols=LEXICAL + [f"{key}_share" for key in STATISTICS],
            outputCol="features").transform(features)

    def blocked(self, parts: DataFrame) -> DataFrame:
        """``parts`` with the column ``blocked`` (0 or 1); 0 if nothing was labelled."""
        if self.model is None:
            return parts.withColumn("blocked", F.lit(0.0))
        return self.model.transform(self._vectors(self._with_shares(lexical_features(parts)))).select(
            *parts.columns, F.col("prediction").alias("blocked"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    The longest rule that fits decides. The URLs that rules decide are also the labelled
    URLs from which the trees learn to judge the others. Null and malformed urls have an empty
    host and path and are judged by the trees like any other.
    """
    parts = url_parts(pages.select("page_id", "url")).withColumn("found", matching_rule(rules))
    labelled = parts.where(F.col("found").isNotNull() & F.col("url").isNotNull()).select(
        "url", (F.col("found.verdict") == "block").cast("int").alias("blocked"))
    return UrlClassifier(labelled).blocked(parts).select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("blocked") == 1, "block").otherwise("allow"))
        .alias("verdict"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the url of every page."""
    return judge_urls(read_columns(spark, folder, "pages", "page_id", "url"))
