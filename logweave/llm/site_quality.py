"""Document quality from the text and from the site that it was found on.

A classifier learnt from labelled documents judges each text.  Its results are
summed by host and by path; each host's share of good documents is shrunk
towards that of all documents, and each path's towards its host's, the more so
the fewer documents it has (empirical Bayes on beta distributions).  A
document's score combines its own evidence with its path's.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.contamination import words_of
from logweave.llm.sampling import hashed_sample

_SIGNS = b"#*$%&|<>!"
#: letters that related words have in common at their start
_STEM = 5
_STEPS = (0.02, 0.1, 0.3, 0.6)


def repetition(words: list[bytes], block: int = 400) -> float:
    """The share of words that repeat an earlier one of their block, on average over all blocks.

    Longer texts repeat more words by nature, so all blocks have one length; the
    last one reaches back into the one before.  A shorter text is one block.
    """
    starts = [*range(0, len(words) - block, block), max(0, len(words) - block)]
    different = sum(len(set(words[at:at + block])) for at in starts)
    return 1 - different / (len(starts) * max(1, min(block, len(words))))


def features_of(text: str | None) -> set[str]:
    """The different words and beginnings of words, and how much is signs, capitals and repetition."""
    raw = (text or "").encode()
    words = words_of(text)
    known = set(words)
    size = max(1, len(raw) - len(raw.translate(None, b" \t\n\r\x0b\x0c")) + 1)
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    shares = {"signs": (len(raw) - len(raw.translate(None, _SIGNS))) / size,
              "capitals": capitals / max(1, len(raw)),
              "repetition": repetition(words)}
    text_words = b"\n".join(known).decode(errors="replace").split("\n") if known else []
    return {*text_words, *(w[:_STEM] + "-" for w in text_words if len(w) > _STEM)} | {
        f"\x00{name} {sum(share > s for s in _STEPS)}" for name, share in shares.items()}


def learn_weights(documents: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_features: int = 5_000,
                  min_documents: int = 10, min_deviation: float = 5.0) -> dict[str, float]:
    """Weights of a logistic regression for telling features, and its intercept under "".

    ``labels`` has ``doc_id`` and ``good`` (boolean); nulls are ignored.  About
    ``max_documents`` of the labelled ``documents`` are read.  A feature is telling if its share differs between good and bad
    documents by ``min_deviation`` standard errors; the ``max_features`` that
    differ most are used.  Without labels of both kinds there are no weights.
    """
    @F.arrow_udf("array<string>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(features_of(t.as_py())) for t in texts], pa.list_(pa.string()))

    chosen = hashed_sample(labels.where("good is not null and doc_id is not null").select("doc_id", "good"),
                           max_documents, "doc_id")
    # the limit bounds the broadcast even if labels repeat
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen.limit(2 * max_documents)), "doc_id").select(
        F.col("good").cast("double").alias("good"), features("text").alias("features")).checkpoint()
    size = sample.agg(F.coalesce(F.sum("good"), F.lit(0.0)), F.count("*")).first()
    good, bad = size[0], size[1] - size[0]
    if not good or not bad:
        return {}
    counts = sample.select("good", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("good").alias("g"), F.count("*").alias("n")).where(F.col("n") >= min_documents)
    pooled = F.col("n") / (good + bad)
    error = F.sqrt(pooled * (1 - pooled) * (1 / good + 1 / bad))
    deviation = F.abs(F.col("g") / good - (F.col("n") - F.col("g")) / bad) / F.nullif(error, F.lit(0.0))
    telling = [r.feature for r in counts.withColumn("deviation", deviation).where(
        F.col("deviation") > min_deviation).orderBy(F.desc("deviation"), "feature").limit(max_features).collect()]
    if not telling:
        return {"": math.log(good / bad)}
    place = {f: i for i, f in enumerate(telling)}

    @F.udf(VectorUDT())
    def vector(found: list[str]) -> SparseVector:
        return Vectors.sparse(len(place), [(place[f], 1.0) for f in found if f in place])

    model = LogisticRegression(labelCol="good", featuresCol="vector", maxIter=100, regParam=0.0003,
                               elasticNetParam=0.5, standardization=False).fit(
        sample.select("good", vector("features").alias("vector")))
    return {"": model.intercept} | {f: float(w) for f, w in zip(telling, model.coefficients, strict=True) if w}


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def score_documents(documents: DataFrame, weights: dict[str, float], host: Column, path: Column) -> DataFrame:
    """Score every document by its text and site.

    Returns ``doc_id``, ``host``, ``path``, ``text_score`` (from the text
    alone), ``host_share`` and ``path_share`` (shrunken shares of good
    documents) and ``score``; all but the first three lie between 0 and 1.
    Documents without host or path form a site of their own.  Null and empty
    texts have no words.  Without weights every document scores 0.5.
    """
    prior = weights.get("", 0.0)
    evidence = {k: v for k, v in weights.items() if k}

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        telling = evidence.keys()
        return pa.array([prior + sum(evidence[f] for f in sorted(features_of(t.as_py()) & telling)) for t in texts],
                        pa.float64())

    # keeps shares off 0 and 1, where log odds are infinite
    share = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), judge("text")))))
    judged = documents.select(
        "doc_id", F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"), share.alias("text_score")).checkpoint()
    sites = site_shares(judged)
    joined = judged.join(sites, ["host", "path"])
    odds = _log_odds(F.col("text_score")) + _log_odds(F.col("path_share")) - _log_odds(F.col("all_share"))
    return joined.select("doc_id", "host", "path", "text_score", "host_share", "path_share",
                         (1 / (1 + F.exp(-odds))).alias("score"))


def site_shares(judged: DataFrame) -> DataFrame:
    """Shrunken shares of good documents by host and path; ``all_share`` is that of all documents."""
    paths = judged.groupBy("host", "path").agg(F.sum("text_score").alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    total = hosts.agg((F.sum("host_good") + 0.5) / (F.sum("host_n") + 1), F.lit(0)).first()[0] or 0.5
    between_hosts = _strength(hosts.select(F.col("host_good").alias("good"), F.col("host_n").alias("n"),
                                           F.lit(total).alias("mean")))
    shrunk = hosts.withColumn("host_share", (F.col("host_good") + between_hosts * total) /
                              (F.col("host_n") + between_hosts)).select("host", "host_share")
    placed = paths.join(shrunk, "host")
    within_hosts = _strength(placed.select("good", "n", F.col("host_share").alias("mean")))
    path_share = (F.col("good") + within_hosts * F.col("host_share")) / (F.col("n") + within_hosts)
    return placed.select("host", "path", "host_share", path_share.alias("path_share"), F.lit(total).alias("all_share"))


def _strength(groups: DataFrame, least: float = 1.0, most: float = 1e6) -> float:
    """How many documents the prior is worth, from how much groups differ beyond chance.

    A method of moments: the squared deviations of the groups' shares exceed
    their binomial variance by the variance of the groups' true shares.
    """
    share, spread = F.col("good") / F.col("n"), F.col("mean") * (1 - F.col("mean"))
    row = groups.agg(F.sum(F.col("n") * (share - F.col("mean")) ** 2 - spread), F.sum((F.col("n") - 1) * spread)).first()
    excess, scale = row[0] or 0.0, row[1] or 0.0
    if scale <= 0 or excess <= 0:
        return most
    between = min(excess / scale, 1.0)
    return min(max(1 / between - 1, least), most)
