"""Predefined queries over the text tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import encode
from riskloom.llm.decontamination import report_contamination
from riskloom.llm.jaccard_join import cluster_similar_documents
from riskloom.llm.keys import left_join_skewed
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.neighbourhoods import SimilarityConfig
from riskloom.llm.quality_classifier import classify, labels_to_faults, site_by_source
from riskloom.llm.quality_rules import evaluate_quality_rules
from riskloom.llm.style_tree import extract_main_text
from riskloom.llm.tables import read_benchmark, read_documents, read_labels, read_pages
from riskloom.llm.text_model import fit_text_models
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, evaluate_url_rules
from riskloom.llm.vocabulary import tokenizer_path
from riskloom.llm.warc import RESPONSE, REVISIT, WarcArchive
from riskloom.operators.frames import create_small_dataframe
from riskloom.workspace import materialize, new_run_path

CONTEXT_TOKENS = 2048
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    return cluster_similar_documents(
        read_documents(spark, data_dir), SimilarityConfig(words=3, percent=90)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    encoded = encode(
        read_documents(spark, data_dir), tokenizer_path(), packed=True, decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag outliers for its language and source."""
    return evaluate_quality_rules(read_documents(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_pages(spark, data_dir)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and checksum of matching items."""
    return report_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents for low quality and toxicity using source priors and models fitted on the labeled subset."""
    docs = read_documents(spark, data_dir)
    return classify(
        docs,
        fit_text_models(docs, labels_to_faults(read_labels(spark, data_dir))),
        site_by_source(),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return evaluate_url_rules(
        read_pages(spark, data_dir),
        create_small_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and the most restrictive one."""
    return scan_licenses(read_documents(spark, data_dir)).withColumn(
        "licenses", F.array_join("licenses", ",")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and resolve each revisit record to the response with its payload."""
    archive = WarcArchive(spark, new_run_path(spark, "warc"))
    archive.write(read_pages(spark, data_dir))
    records = archive.read(archive.index()).selectExpr(
        "page_id",
        "record_type",
        "coalesce(refers_to, record_id) AS response",
        "bigint(octet_length(payload)) AS payload_bytes",
        "payload_digest",
    )
    records = materialize(records, "warc-records")
    responses = records.filter(F.col("record_type") == RESPONSE).drop("record_type")
    responses = materialize(
        responses.withColumnRenamed("page_id", "original").distinct(), "warc-responses"
    )
    return left_join_skewed(
        records.select("page_id", "record_type", "response"),
        responses,
        "response",
        "page_id",
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == REVISIT, F.col("original")).alias("refers_to"),
    )
