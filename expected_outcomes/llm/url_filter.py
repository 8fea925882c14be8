"""URL filters: fixed rules first, then logistic regression on character n-grams.

The regression learns from a small table of labelled URLs. Its features are
the hashed character n-grams of host and path, kept apart by a prefix.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from expected_outcomes.llm.text import lower_ascii

FEATURES = 1 << 16


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(_part(url, 1))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule like `example.net/en/` fits its
    host and all subdomains where the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def ngrams(host: Column, path: Column) -> Column:
    """Character 3- to 5-grams of host and path, each text marked at both ends."""
    def of(text: Column, prefix: str, n: int) -> Column:
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        last = F.length(marked) - n + 1
        grams = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                            lambda i: F.concat(F.lit(prefix), F.substring(marked, i, F.lit(n))))
        return F.when(last >= 1, grams).otherwise(F.array().cast("array<string>"))

    return F.concat(*(of(text, prefix, n) for text, prefix in ((host, "h:"), (path, "p:")) for n in (3, 4, 5)))


def train(labelled: DataFrame, url_column: str = "url", blocked_column: str = "blocked") -> PipelineModel:
    """Fit on URLs marked 1 for blocked, 0 for allowed; other marks are left out."""
    rows = labelled.where(F.col(blocked_column).isin(0, 1)).select(
        ngrams(host_of(F.col(url_column)), path_of(F.col(url_column))).alias("grams"),
        F.col(blocked_column).cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50, standardization=False)]).fit(rows)


def judge(urls: DataFrame, model: PipelineModel, rules: dict[str, str], id_column: str = "page_id",
          url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, p_blocked) per row. `rules` maps rules to
    their verdicts; where none fits, the model decides. Null URLs and those
    without `://` have an empty host and path and are judged like any other."""
    url = F.col(url_column)
    parts = urls.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    scored = model.transform(parts.withColumn("grams", ngrams(F.col("host"), F.col("path"))))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    own = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select(
        "id", "host", "path", rule.alias("rule"),
        (F.coalesce(F.try_element_at(verdicts, rule), own) if rules else own).alias("verdict"),
        vector_to_array("probability")[1].alias("p_blocked"))
