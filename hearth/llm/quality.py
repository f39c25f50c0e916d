"""Document quality by hierarchical empirical Bayes.

A classifier judges each document by itself. Its verdicts over all documents are then
grouped by host and by path within the host; a host's mean shrinks towards the global
mean and a path's towards its host's, the more the fewer documents it has. The document
itself is left out of these means. What they say is then added, as log odds, to the
document's own evidence.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.texts import column, map_texts, stored, unused, without
from hearth.session import checkpoint_dir

#: Bounds of a probability before its log odds are taken.
SURE = 1e-6


def document_features(text: bytes | None) -> list[float]:
    """Shape of a text: size, kinds of characters, word lengths and repetition."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, words, lines = max(1, len(text)), text.split(), text.split(b"\n")
    n = max(1, len(words))
    return [
        np.log1p(len(words)), counts[65:91].sum() / size, counts[48:58].sum() / size,
        (counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum() - counts[44] - counts[46]) / size,
        counts[124] / n, counts[33] / n, (counts[44] + counts[46]) / n, counts[128:].sum() / size,
        size / n / 10, len(set(words)) / n, len(set(lines)) / len(lines),
    ]


def fit_document_classifier(featured: DataFrame, labels: DataFrame) -> LogisticRegressionModel | None:
    """Logistic regression over all labelled documents; None where no document of both classes has a label.

    ``featured`` has ``doc`` and ``features``, ``labels`` has ``labelled`` and ``label``.
    """
    known = featured.join(labels.where("label in (0, 1)"), F.col("doc") == F.col("labelled"))
    rows = known.select(array_to_vector("features").alias("vector"), "label").checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(featuresCol="vector", labelCol="label", regParam=1e-4, maxIter=50).fit(rows)


def _judged(featured: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """``row, host, path`` of ``featured`` with ``own``, the classifier's probability of good quality."""
    if model is None:
        return featured.select("row", "host", "path", F.lit(0.5).alias("own"))
    inputs = featured.select("row", "host", "path", array_to_vector("features").alias("vector"))
    judged = model.setProbabilityCol("chances").setRawPredictionCol("margins").setPredictionCol("guess").transform(inputs)
    own = F.least(F.greatest(vector_to_array("chances")[1], F.lit(SURE)), F.lit(1 - SURE))
    return judged.select("row", "host", "path", own.alias("own"))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame) -> float:
    """Documents that the prior counts as, by the method of moments over groups of ``n`` documents with the sum ``good``."""
    row = groups.agg(F.sum("n").alias("n"), (F.sum("good") / F.sum("n")).alias("m"), (F.sum(F.col("good") ** 2 / F.col("n")) / F.sum("n")).alias("q"),
                     F.count("*").alias("k")).first()
    if not row["n"]:
        return 1.0
    within = row["m"] * (1 - row["m"])
    between = row["q"] - row["m"] ** 2 - within * row["k"] / row["n"]
    return min(1e6, max(1.0, within / max(between, 1e-9) - 1))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, host_col: str, path_col: str,
                  label_col: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``document_score``, ``site_score``, ``quality`` (0 to 1) and ``accepted``.

    ``site_score`` is the posterior mean of the document's path, learned from its other
    documents. Documents without a host or path form groups of their own. ``accepted``
    means a quality of 0.5 or more. Null texts are judged as empty ones, and an empty text by
    the same features as any other; repeated rows count each time. Without labels of both
    classes every document scores 0.5. The ``keep`` columns are stored and shuffled beside
    the scores, so leave long texts out.
    """
    checkpoint_dir(docs.sparkSession)
    kept = without(keep, ["document_score", "site_score", "quality", "accepted"])
    rows = docs.select(F.struct(*[column(c) for c in kept]).alias("row"), column(id_col).alias("doc"), column(host_col).alias("host"),
                       column(path_col).alias("path"), column(text_col).alias("text"))
    featured = map_texts(rows, "text", {"features": "array<double>"}, lambda texts: ([document_features(t) for t in texts],),
                         ["row", "doc", "host", "path"]).checkpoint()
    known = labels.select(column(id_col).alias("labelled"), column(label_col).cast("double").alias("label"))
    judged = _judged(featured, fit_document_classifier(featured, known))
    paths = judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("good")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = min(1 - SURE, max(SURE, 0.5 if overall is None else overall))
    host_prior, path_prior = _strength(hosts), _strength(paths)
    of_hosts = hosts.select(F.col("host").alias("site_host"), F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    sites = paths.join(of_hosts, F.col("host").eqNullSafe(F.col("site_host"))).select(
        "site_host", F.col("path").alias("site_path"), "host_n", "host_good", F.col("n").alias("path_n"), F.col("good").alias("path_good"))
    scored = judged.join(sites, F.col("host").eqNullSafe(F.col("site_host")) & F.col("path").eqNullSafe(F.col("site_path")))
    others = (F.col("host_good") - F.col("own") + host_prior * overall) / (F.col("host_n") - 1 + host_prior)
    site = (F.col("path_good") - F.col("own") + path_prior * others) / (F.col("path_n") - 1 + path_prior)
    site = F.least(F.greatest(site, F.lit(SURE)), F.lit(1 - SURE))
    odds = _log_odds(F.col("own")) + _log_odds(F.col("site_score")) - _log_odds(F.lit(overall))
    return scored.withColumn("site_score", site).withColumn("quality", 1 / (1 + F.exp(-odds))).select(
        "row.*", F.col("own").alias("document_score"), "site_score", "quality", (F.col("quality") >= 0.5).alias("accepted"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, host_col: str, path_col: str, label_col: str) -> DataFrame:
    """``docs`` less the documents that ``score_quality`` does not accept.

    Only ids and digests of texts go through the scoring. A rejected row takes rows of the same
    id and text with it.
    """
    digest = unused("text_digest", docs.columns)
    scored = score_quality(docs.withColumn(digest, F.xxhash64(column(text_col))), labels, id_col, text_col, host_col, path_col, label_col, [id_col, digest])
    poor_id, poor_digest = unused("poor_id", docs.columns), unused("poor_digest", docs.columns)
    poor = stored(scored.where(~F.col("accepted")).select(column(id_col).alias(poor_id), F.col(digest).alias(poor_digest)).distinct(), "poor-documents")
    return docs.join(poor, column(id_col).eqNullSafe(F.col(poor_id)) & (F.xxhash64(column(text_col)) == F.col(poor_digest)), "left_anti")
