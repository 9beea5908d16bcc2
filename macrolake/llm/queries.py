"""Jobs over a folder of tables: each reads whole tables, runs one operator and returns its full result."""

from __future__ import annotations

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm import decontamination, mixing, personal_data, quality_classifier, quality_rules
from macrolake.llm.language_model import fit_language_model, language_scores
from macrolake.llm.license_scan import license_notices
from macrolake.llm.merkle_manifest import dataset_manifest, folded, proof_digest, record_digest
from macrolake.llm.near_duplicates import NearDuplicates, near_duplicate_groups
from macrolake.llm.repeated_text import repeated_text_report
from macrolake.llm.token_counts import prefix_steps, within_budget
from macrolake.llm.whitening import as_integers, whiten
from macrolake.sources.tables import read_table


def fold(folds: int) -> Column:
    """The fold of a document by its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned without the labels of one fold in three."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(3) == 1
    model = quality_classifier.fit_quality_model(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, whether it fails the two hard limits, and the verdict of the voting rules."""
    counted = quality_rules.with_counts(read_table(spark, folder, "documents"), "doc_id")
    judged = quality_rules.judge_documents(spark, counted)
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality_probability") >= 0.5)).alias("kept"), "quality_probability", "votes",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """All spans of personal data in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return personal_data.personal_data_report(docs, personal_data.fit_span_model(docs))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document."""
    return decontamination.contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's raked weight, its chance to be sampled and whether it is."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return mixing.with_mix(docs, mixing.plan_mix(docs))[0].drop("text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, on shingles of two words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(spark, docs, NearDuplicates(width=2)).drop("fingerprint")
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 20 words and more that stand earlier are gone."""
    return repeated_text_report(spark, read_table(spark, folder, "documents"))


def license_notices_found(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document that has any."""
    return license_notices(read_table(spark, folder, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every text under a model that has learned from nine folds of ten."""
    docs = read_table(spark, folder, "documents").select("doc_id", (fold(10) == 0).alias("held_out"), "text")
    return language_scores(spark, docs, *fit_language_model(spark, docs.where("NOT held_out")))


def token_totals(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and how much of it fits a limit in tokens.

    `tokenizer` is the path of a tokenizer file, by default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    path = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    steps = prefix_steps(F.col("text"), path.read_text(encoding="utf-8"))
    counted = read_table(spark, folder, "documents").select("doc_id", "text", within_budget(steps, limit).alias("t"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select(
        "doc_id", n_bytes.alias("n_bytes"), "t.n_tokens", (F.col("t.n_tokens") > limit).alias("over_limit"),
        "t.fitting_chars", "t.fitting_tokens",
    )


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Each embedding's whitened components, one a row, with how well the fit explains and whitens the table."""
    embeddings = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    rows, fit, error = whiten(spark, as_integers(embeddings, "embedding"), "embedding", components)
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("at", "c")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), "deviation",
        "c.whitened", "c.explained", F.lit(error).alias("identity_error"),
    )


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle tree, checked with a copy of the table in which some texts have been changed.

    In the copy, texts of every third document by a hash of its id are in lower case (A to Z only).
    """
    docs = read_table(spark, folder, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", ascii_uppercase, ascii_lowercase))
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf = record_digest([F.col(c) for c in (*fields, "text")])
    found = F.when(changed.isNull(), leaf).otherwise(record_digest([*map(F.col, fields), changed]))
    manifest = dataset_manifest(spark, docs.select("doc_id", "lang", leaf.alias("leaf"), found.alias("found")), "lang", "doc_id")
    result = manifest.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                             folded(F.col("found"), F.col("proof")).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
