import hashlib
import os

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from larkspur.plans.workspace import store
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edited, generate_text
from tests.support import assert_rows, write_data_folder

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def make_corpus_df(spark, rows: list[tuple]):
    return documents(spark, rows).withColumn("n_chars", length("text").cast("long"))


def test_each_stage_applies_its_transformation(spark):
    texts = {i: generate_text(i) for i in range(80)}
    # Dummy password, used only for this test.
    texts[104] = f"{generate_text(104)} password=hunter22"
    texts |= {
        100: generate_text(100).upper(),
        101: "too short",
        102: edited(texts[5], 0, 1),
    }
    docs_df = make_corpus_df(
        spark, [(i, text, "en", "ab"[i % 4 > 0]) for i, text in texts.items()]
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == make_corpus_df(spark, []).columns
        docs_df = store(stage(spark, docs_df, ""), name)
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, tokenized = stage_outputs
    assert {row.doc_id for row in filtered} == set(texts) - {100, 101}
    assert {row.doc_id for row in deduplicated} == set(texts) - {100, 101, 102}
    texts[104] = f"{generate_text(104)} [REDACTED]"
    expected = [
        (row.doc_id, texts[row.doc_id], len(texts[row.doc_id])) for row in deduplicated
    ]
    assert_rows([(row.doc_id, row.text, row.n_chars) for row in redacted], expected)
    assert sum(row.source == "a" for row in mixed) == pytest.approx(
        len(mixed) * 5 / 7, abs=1.5
    )
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    ]
    assert_rows([(row.doc_id, row.decoded_sha256) for row in tokenized], digests)


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    expected_count = {"quality_rules": 4, "source_mix": 9}.get(
        name, len(EDGE_CASE_ROWS)
    )
    assert (
        len(stage(spark, make_corpus_df(spark, EDGE_CASE_ROWS), "").collect())
        == expected_count
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(tmp_path, documents=make_corpus_df(spark, []))
    ).isEmpty()
