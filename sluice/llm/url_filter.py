"""Allow or block web addresses: by rule where one fits, else by a model of their spelling.

The model is a logistic regression on hashed character n-grams of host and path, trained from a
small table of labelled addresses. Everything runs as column expressions inside Spark's own
engine, without a shuffle: a host with very many pages makes no difference.

Defined results: an address that is null or has no ``://`` has an empty host and path, no rule
fits it, and the model judges it like any other. Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_SIZES = (3, 4, 5)
ALLOW, BLOCK = "allow", "block"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The host (A to Z in lower case) and the path, without query and fragment."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null; of two equally long ones, that with the longer host.

    A rule is a host and the beginning of a path, such as ``example.org/en/``; it also fits the
    host's subdomains. All rules with as many host labels and as long a path are looked up at
    once in a hash set, so the time for a row does not grow with their number.
    """
    by_shape: dict[tuple[int, int], list[str]] = {}
    for rule in rules:
        name, slash, _ = rule.partition("/")
        if not name:
            raise ValueError(f"a rule needs a host: {rule!r}")
        by_shape.setdefault((name.count(".") + 1, len(rule) - len(name)), []).append(rule)
    fits = []
    for (labels, length), group in by_shape.items():
        end = F.substring_index(host, ".", -labels)
        key = F.concat(end, F.substring(path, 1, length))
        fits.append(F.when(key.isin(group), F.struct(F.length(key).alias("size"), F.length(end).alias("host"), key.alias("rule"))))
    if not fits:
        return F.lit(None).cast("string")
    return F.array_max(F.array(*fits))["rule"]


def _with_grams(addresses: DataFrame, host: str, path: str) -> DataFrame:
    """Add ``grams``: every run of 3 to 5 characters of the host and of the path, each once."""
    letters = lambda text: F.filter(F.split(F.concat(F.lit("^"), text, F.lit("$")), ""), lambda c: c != "")

    def runs(letters: str, size: int) -> Column:
        run = lambda c, i: F.concat(c, *[F.get(F.col(letters), i + k) for k in range(1, size)])
        return F.filter(F.transform(letters, run), lambda g: g.isNotNull())

    # Columns of their own: the text is taken apart once a row, not once a letter.
    split = addresses.withColumns({"host_letters": letters(F.col(host)), "path_letters": letters(F.col(path))})
    grams = F.array_distinct(F.concat(*[runs(f"{part}_letters", size) for part in ("host", "path") for size in GRAM_SIZES]))
    return split.withColumn("grams", grams).drop("host_letters", "path_letters")


@dataclass(frozen=True)
class UrlModel:
    """Tells from the spelling of an address how likely it should be blocked."""

    pipeline: PipelineModel

    def add_score(self, addresses: DataFrame, host: str, path: str, score: str) -> DataFrame:
        """Add the column ``score``, from 0 (allow) to 1 (block)."""
        found = self.pipeline.transform(_with_grams(addresses, host, path))
        return found.select(*addresses.columns, vector_to_array("probability")[1].alias(score))


def fit_url_model(labelled: DataFrame, *, url: str = "url", blocked: str = "blocked", buckets: int = 1 << 14, penalty: float = 0.002) -> UrlModel:
    """Train on a small table of addresses with a boolean or 0/1 column ``blocked``.

    Rows without a label are left out. The table needs both kinds of addresses; each kind has the
    same weight, however many there are.
    """
    host, path = host_and_path(url)
    rows = labelled.select(host.alias("host"), path.alias("path"), F.col(blocked).cast("double").alias("label")).where("label IS NOT NULL")
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True)
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        raise ValueError("the labelled addresses need some to allow and some to block")
    weight = F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share))
    features = hashing.transform(_with_grams(rows, "host", "path")).select("label", weight.alias("weight"), "features")
    fit = LogisticRegression(regParam=penalty, maxIter=100, standardization=False, weightCol="weight").fit(features)
    return UrlModel(PipelineModel([hashing, fit]))


def judge_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], *, key: str = "page_id", url: str = "url", limit: float = 0.5
) -> DataFrame:
    """Judge every address: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` maps rules to ``allow`` or ``block``. Without a fitting rule an address is blocked
    from a score of ``limit``. Other columns of ``pages`` are ignored.
    """
    if unknown := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    host, path = host_and_path(url)
    parts = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    scored = model.add_score(parts, "host", "path", "score")
    found = scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    by_rule = F.when(F.col("rule").isin(blocking), BLOCK).otherwise(ALLOW)
    by_model = F.when(F.col("score") >= limit, BLOCK).otherwise(ALLOW)
    verdict = F.when(F.col("rule").isNotNull(), by_rule).otherwise(by_model)
    return found.select(F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict"), "score")
