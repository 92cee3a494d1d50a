"""Tests that each pipeline stage drops the expected rows and that clean documents pass every stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm.tables import read_documents
from riskloom.llm.vocabulary import tokenizer_path
from riskloom.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_row_multiset,
    make_document_rows,
    generate_text,
    write_corpus,
)

CLEAN_ROWS = [(n, generate_text(n), "en", f"source{n % 3}") for n in range(100)]
# 'grr' is a placeholder for a toxic word.
TOXIC_ROWS = [(n, f"{generate_text(n)} grr", "en", "source0") for n in range(100, 130)]
LOW_QUALITY_ROWS = [
    (n, generate_text(n).replace(" ", "### "), "en", "source1") for n in range(130, 140)
]
DUPLICATE_ROWS = [
    (140, generate_text(1), "en", "source2"),
    (141, f"{generate_text(2)} kalo", None, None),
]
CONTAMINATED_ROWS = [
    (142, f"{generate_text(142)} {generate_text(777, 15)}", "en", "source2")
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    labels = [
        (row[0], int(row not in LOW_QUALITY_ROWS), int(row in TOXIC_ROWS))
        for row in (CLEAN_ROWS + TOXIC_ROWS + LOW_QUALITY_ROWS)[::2]
    ]
    rows = make_document_rows(
        CLEAN_ROWS
        + TOXIC_ROWS
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + EDGE_CASE_ROWS
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark,
        data_dir,
        documents=rows,
        labels=labels,
        benchmark=[(1, generate_text(777, 30))],
    )


def test_each_stage_drops_expected_documents(spark, corpus):
    docs_df, dropped_ids = read_documents(spark, corpus), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus), name)
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {
                doc_id
                for doc_id, *_ in to_row_multiset(docs_df)
                - to_row_multiset(filtered_df)
            }
        )
        docs_df = filtered_df
    assert dropped_ids == [
        {*range(130, 140), 901, 902, 903, 904},
        set(range(100, 130)),
        {140, 141, 906},
        {142},
    ]

    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus).select(
        "doc_id", "token_ids"
    )
    assert to_row_multiset(encoded_df) == to_row_multiset(
        (row.doc_id, reference_tokenizer.encode(row.text).ids)
        for row in docs_df.collect()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_tokens", "token_ids", "decoded"],
        0,
    )
