"""All documents in this module, including the abusive ones, are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from sitemill.plans.workspace import materialize
from sitemill.sources.tables import SCHEMAS
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, random_text
from tests.tables import write_tables


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write clean documents (IDs below 100, 20 with a footer) plus toxic, duplicate and contaminated ones."""
    rng = random.Random(13)
    clean_texts = {i: random_text(rng, 80) for i in range(100)}
    benchmark_text = random_text(rng, 30)
    texts = {
        i: text + "\nAll rights reserved" * (i < 20) for i, text in clean_texts.items()
    }
    texts |= {
        100 + i: random_text(rng, 80) + " stupid worthless scum" for i in range(10)
    }
    texts |= {
        200: clean_texts[0].upper(),
        201: clean_texts[50],
        300: f"{random_text(rng, 80)} {benchmark_text}",
    }
    rows = [(i, text, "en", f"source {i % 2}", len(text)) for i, text in texts.items()]
    labels = [(i, 1, int(100 <= i < 200)) for i in texts]
    data_dir = tmp_path_factory.mktemp("planted")
    return (
        clean_texts,
        rows,
        write_tables(
            data_dir, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
        ),
    )


def test_each_stage_drops_expected_rows_and_preserves_other_rows_and_schema(
    spark, planted
):
    clean_texts, rows, data_dir = planted
    edge_case_rows = [
        (doc_id, text, None, source) for doc_id, text, source in EDGE_CASE_DOCUMENTS
    ]
    docs_df = materialize(
        make_documents_df(spark, rows + edge_case_rows, SCHEMAS["documents"])
    )
    dropped_ids_by_stage = [set(range(100, 110)), set(), {200, 201, -1, -2, -4}, {300}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        expected = [
            row
            for row in input_df.drop("text", "n_chars").collect()
            if row.doc_id not in dropped_ids
        ]
        assert_rows(docs_df.drop("text", "n_chars"), expected)
    retained_df = docs_df.filter("doc_id BETWEEN 0 AND 999").select(
        "doc_id", "text", "n_chars"
    )
    assert_rows(retained_df, [(i, text, len(text)) for i, text in clean_texts.items()])
    mixed_df = corpus_pipeline.mix_sources(
        spark, docs_df.withColumn("copy_no", lit("extra")), data_dir
    )
    # The very long document inflates the word budget enough that all other sources are upsampled 3x.
    small_source_rows = docs_df.filter("NOT source <=> 'b'").collect()
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    assert_rows(
        mixed_df.filter("NOT source <=> 'b'"),
        [(*row, copy_no) for row in small_source_rows for copy_no in (1, 2, 3)],
    )


def test_end_to_end_run_mixes_clean_documents_by_weight(spark, planted):
    clean_texts, _, data_dir = planted
    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert all(row.text == clean_texts[row.doc_id] for row in mixed_rows)
    assert sum(row.source == "source 0" for row in mixed_rows) in (33, 34)
    assert sum(row.source == "source 1" for row in mixed_rows) in (66, 67)


def test_empty_input_produces_empty_output(spark, empty_data):
    assert corpus_pipeline.run(spark, empty_data).collect() == []
