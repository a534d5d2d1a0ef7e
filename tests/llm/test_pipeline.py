import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    random_words,
)

BENCHMARK_ITEM = random_prose("item", 20)
# Fake credential for testing.
SECRET = "password=0f3a9c77b1d24e68aa"


def write_corpus(spark, folder, rows):
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (1, random_prose(1, 200)),
        (2, "Home | News | Shop\n" + random_prose(2)),
        (3, " | ".join(random_words(3, 80))),
        (4, random_prose(1, 200) + " The end."),
        (5, f"{random_prose(5)} {BENCHMARK_ITEM}"),
        (6, f"{SECRET} {random_prose(6)}"),
    ]
    write_corpus(spark, tmp_path, rows + edge_case_rows())
    batches_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    def read_stage_texts(stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert stage_df.columns == make_documents_df(spark, []).columns
        return dict(
            stage_df.filter("doc_id BETWEEN 1 AND 6").select("doc_id", "text").collect()
        )

    assert read_stage_texts("quality_rules").keys() == {1, 2, 4, 5, 6}
    assert read_stage_texts("near_duplicates").keys() == {1, 2, 5, 6}
    assert read_stage_texts("decontamination").keys() == {1, 2, 6}
    redacted = f"password=[REDACTED] {random_prose(6)}"
    assert read_stage_texts("secret_scan") == {
        1: random_prose(1, 200),
        2: random_prose(2),
        6: redacted,
    }
    assert {row.doc_id for row in batches_df.collect()} == {
        1,
        2,
        6,
        None,
        904,
        -(2**62),
    }


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_empty_or_all_null_corpus_returns_no_batches(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
