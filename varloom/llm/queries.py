"""Queries that run the corpus operators on a folder of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32

from varloom.llm import neighbours
from varloom.llm.decontamination import flag_contaminated
from varloom.llm.html_extraction import extract_main_text
from varloom.llm.jaccard_join import find_similarity_classes
from varloom.llm.line_dedup import dedup_lines
from varloom.llm.packing import pack_documents
from varloom.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM,
    fit_secret_model,
    build_labelled_samples,
)
from varloom.llm.sharding import shard_documents
from varloom.llm.toxicity import SeverityModel, fit_severity_model
from varloom.llm.url_filter import ALLOW, BLOCK, filter_urls
from varloom.sources.tables import read_table, read_tables

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def train_severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Train a model on the folder's labels: grade 0 is clean and 1 to 3 are increasingly toxic."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    return fit_severity_model(
        docs, labels.selectExpr("doc_id", "toxic AS grade"), top_grades=3
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity flag, expected severity and severity grade."""
    graded = train_severity_model(spark, folder).grade(
        read_table(spark, folder, "documents")
    )
    return graded.select("doc_id", "is_toxic", "expected_severity", "severity_grade")


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each piece's position in 1,024-token sequences that match the corpus mixture."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        *piece_report_columns()
    )


def piece_report_columns() -> list[Column | str]:
    """Return the report columns for a packed piece, with a checksum in place of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    ]


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, co-locating duplicates."""
    return shard_documents(read_table(spark, folder, "documents"), shards=8).selectExpr(
        "doc_id",
        "n_bytes + 1 AS size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, with the best-covered item."""
    docs, benchmark = read_tables(spark, folder, "documents", "benchmark")
    flagged = flag_contaminated(docs.select("doc_id", "text"), benchmark)
    return flagged.select("doc_id", "contaminated", "coverage", "item_id")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the regex matches."""
    docs = read_table(spark, folder, "documents")
    scanned = fit_secret_model(build_labelled_samples(docs)).scan(
        docs, whole_matches=True
    )
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    count_template = "bigint(size(filter(secrets, s -> s.kind = '{0}'))) AS n_{0}"
    pattern_spans_sql = spans_template.format(
        f"filter(secrets, s -> s.kind <> '{RANDOM}')"
    )
    return scanned.selectExpr(
        "doc_id",
        *map(count_template.format, SECRET_PATTERNS),
        f"sha2({pattern_spans_sql}, 256) AS base_sha256",
        f"{spans_template.format('secrets')} AS spans",
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents connected by at least 85% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_similarity_classes(docs, shingle_words=4, threshold=0.85)


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by its longest match in `URL_RULES`, falling back to the models."""
    classified = filter_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.drop("url")
