"""Test the named corpus queries against reference SQL, and the full pipeline on injected cases."""

import random
import textwrap
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_tables_equal, run_sql
from tests.llm import corpora
from varloom.llm import queries
from varloom.llm.tokenizing import default_tokenizer_file
from varloom.plans.catalog import get_expected_sql


@pytest.mark.parametrize(
    "query",
    [queries.line_dedup, queries.ngram_jaccard_join, queries.nearest_neighbours],
)
def test_query_matches_reference_sql(spark, sample_tables, query):
    assert_tables_equal(
        query(spark, sample_tables), run_sql(sample_tables, get_expected_sql(query))
    )


def write_corpus(spark, output_dir, rows, labels=(), benchmark_items=()):
    docs = corpora.documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    tables = {
        "documents": corpora.with_conflicting_columns(docs),
        "labels": spark.createDataFrame(
            list(labels), "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            list(benchmark_items), "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_pipeline_applies_each_filter_and_packs_clean_documents_intact(spark, tmp_path):
    rng = random.Random(13)
    clean_docs = {i: " ".join(corpora.random_words(rng, 80)) for i in range(60)}
    item, unique_line, filler_words = (
        corpora.random_words(rng, count) for count in (30, 20, 200)
    )
    # "zorp" is a synthetic stand-in for a toxic term.
    toxic_docs = {
        i: " ".join([*corpora.random_words(rng, 80), "zorp"]) for i in range(100, 130)
    }
    injected_docs = {
        200: f"{clean_docs[0]} again\n{' '.join(unique_line)}",
        201: clean_docs[1],
        202: textwrap.fill(f"{clean_docs[2]} rewrapped", 150),
        203: " ".join([*filler_words, *item[15:], *item[:15]]),
    }
    labels = [(i, 1, int(i in toxic_docs)) for i in [*range(40), *range(100, 120)]]
    write_corpus(
        spark,
        tmp_path,
        (clean_docs | toxic_docs | injected_docs).items(),
        labels,
        [(1, " ".join(item))],
    )

    tokens_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    decoded_docs = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded_docs == clean_docs | {200: " ".join(unique_line)}


def test_stages_handle_edge_case_rows(spark, tmp_path):
    docs = input_df = write_corpus(
        spark, tmp_path, corpora.make_edge_case_rows(), [(1, None, None)], [(1, None)]
    )
    row_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.schema == input_df.schema and corpora.preserves_conflicting_columns(
            docs.collect()
        )
        row_counts.append(docs.count())
    assert row_counts == [11, 10, 9, 9]
    assert (
        corpus_pipeline.pack(spark, docs, str(tmp_path)).filter("start = 0").count()
        == 9
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
