"""The operators applied to whole tables: documents, benchmark and labels under one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.contamination import mark_contamination
from logweave.llm.licence_scan import scan_licences
from logweave.llm.periodic_runs import find_periodic_runs
from logweave.llm.phrases import best_phrases, mine_phrases
from logweave.llm.piece_segmentation import decode_pieces, encode_pieces
from logweave.llm.pseudonyms import pseudonymise
from logweave.llm.quality_ledger import POLICIES, add_ledger, passes
from logweave.llm.repeated_passages import remove_repeated_passages
from logweave.llm.secret_scan import PATTERNS, find_secrets, labelled_strings, learn_formats
from logweave.llm.simhash_groups import near_duplicate_groups
from logweave.llm.site_quality import learn_weights, score_documents
from logweave.llm.token_counts import byte_level_tokenizer, count_tokens


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all spans."""
    documents = _documents(spark, sf_dir)
    found = find_secrets(documents.select("doc_id", "text"), learn_formats(labelled_strings(documents)))
    return found.select("doc_id", *(
        F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS), F.sha2(_listed(_of_kinds(*PATTERNS)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict for every document."""
    ledger = add_ledger(_documents(spark, sf_dir).select("doc_id", "text"))
    return ledger.select(
        "doc_id", *(f"ledger.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~passes(POLICIES["basic"])).alias("base_failed"), passes(POLICIES["standard"]).alias("kept"),
        "ledger.failures")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three best segmentations of every document, and whether decoding gives back its exact text."""
    model = piece_model()
    coded = encode_pieces(_documents(spark, sf_dir).select("doc_id", "text"), model)
    decoded = decode_pieces("code.pieces", model)
    return coded.select("doc_id", F.size("code.pieces").cast("long").alias("n_pieces"), "code.*",
                        (decoded == F.coalesce("text", F.lit(""))).alias("exact"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether every document repeats a benchmark passage, and where."""
    marked = mark_contamination(_documents(spark, sf_dir).select("doc_id", "text"),
                                spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.select("doc_id", (F.size("overlaps") > 0).alias("contaminated"), "overlaps")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 50-word windows that an earlier one has."""
    cut = remove_repeated_passages(_documents(spark, sf_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"),
                      "removed")


def document_site_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its source's part in one language."""
    documents, labels = _documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    weights = learn_weights(documents, labels.select("doc_id", good.alias("good")))
    scored = score_documents(documents, weights, F.col("source"), F.col("lang"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = scan_licences(_documents(spark, sf_dir).select("doc_id", "text"))
    places, spans = F.col("licences.places"), F.col("licences.spans")

    def listed(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    coverage = F.array_max(F.concat(F.array(F.lit(0.0)), F.transform(spans, lambda s: s["coverage"])))
    return found.select(
        "doc_id", "licences.n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min("licences.places.start").alias("first_word"),
        F.array_max("licences.places.start").alias("last_word"), listed(F.col("licences.places.label")).alias(
            "base_labels"), listed(F.concat("licences.places.label", "licences.spans.label")).alias("labels"),
        F.least(F.lit(1.0), coverage).alias("score"), spans.alias("spans"))


def document_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced, and where that was."""
    named = pseudonymise(_documents(spark, sf_dir).select("doc_id", "text"), key="corpus")
    return named.select("doc_id", "pseudonymised.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by its SimHash fingerprint."""
    groups = near_duplicate_groups(spark, _documents(spark, sf_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    tokenizer = byte_level_tokenizer(os.environ["TOKENIZER_DIR"])
    counted = count_tokens(_documents(spark, sf_dir).select("doc_id", "text"), tokenizer)
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    phrases = best_phrases(mine_phrases(_documents(spark, sf_dir)), 2_000)
    return phrases.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Each document's most often repeated run, and digests of all its runs and of its text without them."""
    def order(left: Column, right: Column) -> Column:
        more = right["length"] * left["period"] - left["length"] * right["period"]
        return F.when(more != 0, F.signum(more).cast("int")).when(
            left["start"] != right["start"], F.signum(left["start"] - right["start"]).cast("int")).otherwise(
            F.signum(left["period"] - right["period"]).cast("int"))

    runs, best = F.col("periodic.runs"), F.col("best")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_periodic_runs(documents.select("doc_id", "text")).withColumn(
        "best", F.get(F.array_sort(runs, order), F.lit(0)))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))
