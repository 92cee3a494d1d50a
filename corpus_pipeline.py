"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.bpe import encode
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.quality_classifier import (
    labels_to_faults,
    filter_by_classifier,
    site_by_source,
)
from riskloom.llm.quality_rules import filter_by_rules
from riskloom.llm.tables import read_benchmark, read_documents, read_labels
from riskloom.llm.text_model import fit_text_models
from riskloom.llm.vocabulary import tokenizer_path
from riskloom.workspace import new_run_path, materialize_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return filter_by_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are classified as low quality or toxic, or have no words.

    The models are trained on the unfiltered labelled documents because few low-quality examples pass the rules.
    """
    models = fit_text_models(
        read_documents(spark, sf_dir), labels_to_faults(read_labels(spark, sf_dir))
    )
    return filter_by_classifier(docs, models, site_by_source())


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 over five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and their decoded text, which is what a model will see."""
    return encode(docs, tokenizer_path(), decoded=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result to the cluster's shared storage.

    The first stage drops null and empty texts, and the third drops duplicate rows. Empty input gives empty output.
    """
    run_dir = new_run_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
