"""From raw documents to a training sample: good, distinct, uncontaminated, redacted and well mixed.

Each stage takes the documents that the stage before it kept, and its result is
written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrolake.llm.decontamination import remove_contaminated
from macrolake.llm.mixing import plan_mix, sample_mix
from macrolake.llm.near_duplicates import one_of_each_group
from macrolake.llm.personal_data import fit_span_model, redact
from macrolake.llm.quality_classifier import fit_quality_model, keep_good_documents
from macrolake.llm.text import stored
from macrolake.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return keep_good_documents(docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_of_each_group(spark, docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return redact(docs, fit_span_model(docs))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples half of the tokens, with sources, languages and topics evened out."""
    return sample_mix(docs, plan_mix(docs))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("personal data", redacted_documents),
    ("mixing", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
