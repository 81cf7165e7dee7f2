"""Per-stage and end-to-end tests for the corpus pipeline on synthetic data."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from heliofit.llm.queries import read_corpus_table
from heliofit.sources.tables import write_parquet
from tests.llm import corpus
from tests.llm.test_byte_bpe import tiktoken_encoding


@pytest.fixture(scope="module")
def outputs(spark, odd_corpus, tmp_path_factory):
    """Return the edge-case input with conflicting columns and each successive stage's output."""
    output_dir = tmp_path_factory.mktemp("stages")
    docs = corpus.add_conflicting_columns(read_corpus_table(spark, odd_corpus))
    tables = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = docs = write_parquet(
            stage(spark, docs, odd_corpus), str(output_dir / name)
        )
    return tables


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(outputs):
    assert len({df.schema.simpleString() for df in list(outputs.values())[:-1]}) == 1


def test_toxicity_stage_drops_only_toxic_documents(outputs):
    dropped_ids = ids(outputs["input"]) - ids(outputs["toxicity"])
    assert sorted(dropped_ids.elements()) == list(filter(corpus.is_toxic, range(120)))


def test_line_dedup_removes_common_footer_and_updates_lengths(outputs):
    input_df = outputs["toxicity"]
    output_df = outputs["line_dedup"]
    has_footer = col("text").contains("under the MIT")
    assert ids(output_df) == ids(input_df)
    assert (
        input_df.filter(has_footer).count() == 20
        and output_df.filter(has_footer).count() == 0
    )
    assert output_df.filter(~length("text").eqNullSafe(col("n_chars"))).count() == 0
    no_footer_df = input_df.filter(~has_footer.eqNullSafe(True)).select(
        "doc_id", "text"
    )
    assert no_footer_df.exceptAll(output_df.select("doc_id", "text")).count() == 0


def test_jaccard_join_keeps_one_document_per_duplicate_group(outputs):
    dropped_ids = ids(outputs["line_dedup"]) - ids(outputs["jaccard_join"])
    assert dropped_ids == {205: 1, 207: 1, 3: 1, None: 1, 8: 2}


def test_mixing_upsamples_documents_and_every_row_is_tokenized(outputs):
    mixed_rows = outputs["mixing"].collect()
    assert max(Counter((row.doc_id, row.text) for row in mixed_rows).values()) == 2
    expected = (
        (row.doc_id, tiktoken_encoding().encode_ordinary(row.text), True)
        for row in mixed_rows
    )
    encoded_df = outputs["byte_bpe"].select("doc_id", "token_ids", "decodes_to_text")
    assert corpus.sort_rows(encoded_df.collect()) == corpus.sort_rows(expected)


def test_run_applies_all_stages(spark, odd_corpus, outputs):
    result = corpus_pipeline.run(spark, odd_corpus)
    assert corpus.sort_rows(result.collect()) == corpus.sort_rows(
        outputs["byte_bpe"].collect()
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
