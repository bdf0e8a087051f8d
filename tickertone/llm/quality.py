"""Quality classifier with hierarchical empirical Bayes.

A document's own evidence comes from a few features that separate rejected from
accepted documents among labelled ones: words and their beginnings, pairs of punctuation
marks, and words said many times in a row.  Hosts, and paths within hosts, have posterior rates of
rejected documents, found by grouped sums of that evidence.  A path with few documents
shrinks towards its host, and a host towards the global rate.  A document's rate is
that of its path without itself, and its evidence moves it from there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import hashing
from tickertone.operators.joins import bounded_broadcast
from tickertone.session import cut_lineage
from tickertone.sources.tables import read_table

# The classifier is fitted on at most this many labelled documents, those with the
# least hashes of their ids.  Everything else covers all documents.
FITTED_DOCUMENTS = 10_000
# Weight of a site's prior and of a feature's, in documents.
PRIOR_DOCUMENTS = 20
FEATURE_PRIOR = 8
# A feature counts if it is this log-odds strong and unlikely to be one of chance.
LEAST_WEIGHT = 1.5
# Words of this many bytes also count by their beginning, so inflected forms count together.
PREFIX_BYTES = 5
# A word said so often in a row is a feature, whichever word it is.
REPEATS = 8
REJECT_ABOVE = 0.5


@dataclass
class Evidence:
    """Features with their log-odds, those of a document without any, and the prior rate."""

    features: np.ndarray
    weights: np.ndarray
    without: float
    rate: float


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of texts lying back to back, and the text of each."""
    found = hashing.words(data, bounds, hashing.PUNCTUATION)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(found.bounds))
    said = found.hashes
    same = np.concatenate([[0], np.cumsum((said[1:] == said[:-1]) & (rows[1:] == rows[:-1]))])
    stuck = np.flatnonzero(same[REPEATS - 1:] - same[:max(len(same) - REPEATS + 1, 0)] == REPEATS - 1)
    long = np.flatnonzero(found.ends - found.starts >= PREFIX_BYTES)
    prefixes = hashing.mix(hashing.byte_span_hashes(data, found.starts[long], found.starts[long] + PREFIX_BYTES))
    marks = hashing.PUNCTUATION[data] & ~hashing.SPACES[data]
    pairs = np.flatnonzero(marks[:-1] & (marks[1:] | hashing.SPACES[data[1:]]))
    pair_rows = np.searchsorted(bounds - bounds[0], pairs, "right") - 1
    within = pairs + 1 < (bounds - bounds[0])[pair_rows + 1]
    pairs, pair_rows = pairs[within], pair_rows[within]
    second = np.where(marks[pairs + 1], data[pairs + 1], 0x20)
    codes = hashing.mix(data[pairs].astype(np.uint64) * np.uint64(256) + second.astype(np.uint64) + np.uint64(1))
    return (np.concatenate([said, prefixes, codes, np.full(len(stuck), 1, np.uint64)]),
            np.concatenate([rows, rows[long], pair_rows, rows[stuck]]))


def _feature_lists(column: pa.Array) -> pa.Array:
    data, bounds = hashing.text_buffer(column)
    out = []
    for first, last in hashing.row_slices(bounds):
        hashes, rows = _features(data[bounds[first]:bounds[last]], bounds[first:last + 1])
        order = np.argsort(rows, kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(1, last - first))
        out += [np.unique(part).view(np.int64) for part in np.split(hashes[order], cuts)]
    return pa.array(out, pa.list_(pa.int64()))


def _log_odds(rejected: np.ndarray, all_docs: np.ndarray, rate: float) -> np.ndarray:
    """Log-odds of rejection beyond ``rate``, shrunk towards none for few documents."""
    share = (rejected + FEATURE_PRIOR * rate) / (all_docs + FEATURE_PRIOR)
    return np.log(share / (1 - share)) - math.log(rate / (1 - rate))


def _surprise(rejected: np.ndarray, accepted: np.ndarray, rate: float) -> np.ndarray:
    """How unlikely such counts are if a feature says nothing, as a log-likelihood ratio."""
    total = np.maximum(rejected + accepted, 1)
    share = np.clip(rejected / total, 1e-12, 1 - 1e-12)
    return np.where(share > rate, rejected * np.log(share / rate) + accepted * np.log((1 - share) / (1 - rate)), 0.0)


def choose_features(lists: list[np.ndarray], rejected: np.ndarray) -> Evidence:
    """Pick the features that mark most rejected documents still unmarked, one by one.

    So a word that adds no document to those of a telling one is not picked.  Over all
    documents, marked or not, a feature has to be more surprising than the best of as many
    features without meaning: words that often stand together are each known by all their
    documents.  With labels of one kind alone there is nothing to tell apart, and no
    document has evidence.
    """
    if not len(rejected) or rejected.all() or not rejected.any():
        return Evidence(np.zeros(0, np.uint64), np.zeros(0), 0.0, float(np.mean(rejected)) if len(rejected) else 0.0)
    rate = float(rejected.mean())
    docs = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    names, columns = np.unique(np.concatenate(lists), return_inverse=True)
    held = np.bincount(columns, minlength=len(names))
    accepted = np.bincount(columns[~rejected[docs]], minlength=len(names))
    weights = _log_odds(held - accepted, held, rate)
    telling = _surprise(held - accepted, accepted, rate) > math.log(len(names))
    unmarked, picked = rejected.copy(), []
    usable = weights[columns] >= LEAST_WEIGHT
    docs, columns = docs[usable], columns[usable]
    while True:
        left = np.bincount(columns[unmarked[docs]], minlength=len(names))
        worth = np.where(telling, left * weights, 0.0)
        best = int(np.argmax(worth))
        if worth[best] <= 0:
            break
        picked.append(best)
        unmarked[docs[columns == best]] = False
    marked = np.zeros(len(lists), bool)
    marked[docs[np.isin(columns, picked)]] = True
    without = _log_odds(np.array([(rejected & ~marked).sum()]), np.array([(~marked).sum()]), rate)[0]
    features = names[picked].view(np.uint64)
    order = np.argsort(features)
    return Evidence(features[order], weights[picked][order], float(without), rate)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Evidence:
    """Learn from ``labels`` (``id_col``, quality, toxic); low quality or toxic means rejected.

    A missing mark counts as harmless unless both are missing; then the row is unused.
    """
    usable = labels.where(F.col(id_col).isNotNull() & (F.col("quality").isNotNull() | F.col("toxic").isNotNull())).select(
        F.col(id_col).alias("labelled"),
        (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("rejected"))
    sample = usable.orderBy(F.xxhash64("labelled"), "labelled").limit(FITTED_DOCUMENTS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    table = texts.join(F.broadcast(sample), F.col("id") == F.col("labelled")).select(
        "rejected", F.arrow_udf(_feature_lists, "array<long>")("text").alias("features")).toArrow()
    lists = [x.values.to_numpy() for x in table.column("features")]
    return choose_features(lists, table.column("rejected").to_numpy(zero_copy_only=False).astype(bool))


def own_evidence(evidence: Evidence, text: Column | str) -> Column:
    """Log-odds of rejection that a text's own features give."""
    def total_weights(column: pa.Array) -> pa.Array:
        data, bounds = hashing.text_buffer(column)
        out = [np.zeros(0)]
        for first, last in hashing.row_slices(bounds):
            hashes, rows = _features(data[bounds[first]:bounds[last]], bounds[first:last + 1])
            at = np.searchsorted(evidence.features, hashes)
            hit = np.flatnonzero(np.append(evidence.features, np.uint64(0))[at] == hashes) if len(evidence.features) else []
            pairs = np.unique(rows[hit] * (len(evidence.features) + 1) + at[hit]) if len(hit) else np.zeros(0, np.int64)
            total = np.zeros(last - first)
            owner, feature = np.divmod(pairs, len(evidence.features) + 1)
            np.add.at(total, owner, evidence.weights[feature])
            total[np.bincount(owner, minlength=last - first) == 0] = evidence.without
            out.append(total)
        return pa.array(np.concatenate(out))

    # Spark copies a deterministic function into filters on its result, and each copy reads every
    # text again in a Python worker of its own.
    return F.arrow_udf(total_weights, "double").asNondeterministic()(text)


def free_prefix(columns: list[str]) -> str:
    """A prefix that no column name begins with."""
    prefix = "_"
    while any(name.startswith(prefix) for name in columns):
        prefix += "_"
    return prefix


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def score(docs: DataFrame, evidence: Evidence, text_col: str = "text", host_col: str = "source",
          path_cols: tuple[str, ...] = ("source", "lang"), prefix: str = "") -> DataFrame:
    """``docs`` with ``evidence``, ``site_rate`` and ``p_reject``, each name after ``prefix``.

    Null hosts and paths are sites of their own; null and empty texts have the evidence
    of a text without features.
    """
    rate = min(max(evidence.rate, 1e-6), 1 - 1e-6)
    prior = math.log(rate / (1 - rate))
    own = docs.select(F.col(host_col).alias("host"), F.struct(*path_cols).alias("path"),
                      own_evidence(evidence, text_col).alias("e")).withColumn("p", _probability(F.col("e") + prior))
    paths = own.groupBy("host", "path").agg(F.count(F.lit(1)).alias("path_n"), F.sum("p").alias("path_p"))
    paths = cut_lineage(paths)
    hosts = paths.groupBy(F.col("host").alias("_host")).agg(F.sum("path_n").alias("host_n"), F.sum("path_p").alias("host_p"))
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("host", "_host")
    names = {name: f"{prefix}{name}" for name in ("evidence", "site_rate", "p_reject")}
    # The documents may have columns of any name, so those joined to them get names of their own.
    own_name = free_prefix([*docs.columns, *names.values()])
    sites = sites.select(*[F.col(name).alias(f"{own_name}{name}") for name in sites.columns])
    site_value = lambda name: F.col(f"{own_name}{name}")
    scored = docs.withColumn(names["evidence"], own_evidence(evidence, text_col))
    own_p = _probability(F.col(names["evidence"]) + prior)
    host_rate = (site_value("host_p") - own_p + PRIOR_DOCUMENTS * rate) / (site_value("host_n") - 1 + PRIOR_DOCUMENTS)
    path_rate = (site_value("path_p") - own_p + PRIOR_DOCUMENTS * host_rate) / (site_value("path_n") - 1 + PRIOR_DOCUMENTS)
    site = F.struct(*path_cols)
    joined = scored.join(bounded_broadcast(sites), site == site_value("path"), "left")
    return joined.withColumn(names["site_rate"], F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), path_rate))).withColumn(
        names["p_reject"], _probability(F.col(names["evidence"]) + F.log(F.col(names["site_rate"]) / (1 - F.col(names["site_rate"]))))
    ).select(*docs.columns, *names.values())


def accepted(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that the classifier keeps, in the same columns."""
    prefix = free_prefix(docs.columns)
    scored = score(docs, fit(docs, labels, text_col=text_col), text_col, prefix=prefix)
    return scored.where(F.col(f"{prefix}p_reject") <= REJECT_ABOVE).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rejection probability of every document, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    scored = score(docs, fit(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", "source", "evidence", "site_rate", "p_reject",
                         (F.col("p_reject") <= REJECT_ABOVE).alias("kept"))
