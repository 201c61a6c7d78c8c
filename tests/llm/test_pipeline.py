"""End-to-end tests for the corpus pipeline. The texts and the embedded secret are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.samples import documents, edge_case_rows, prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LETTERS = "aeiklmnot"


def run_pipeline(spark, data_dir, document_rows, benchmark_rows):
    documents(spark, document_rows, SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark_df = documents(spark, benchmark_rows, "item_id bigint, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [prose(i, 100, LETTERS) for i in range(30)]
    question = prose(50, 12, LETTERS)
    texts = [
        *enumerate(clean_texts),
        (40, clean_texts[0]),
        (41, f"{clean_texts[1]} tail"),
    ]
    texts.append((42, f"{prose(42, 100_000, LETTERS)} {question}"))
    texts.append((43, f"{prose(43, 90, LETTERS)} token=abcdef"))
    rows = [(*row, "aa", f"source{row[0] % 2}", len(row[1])) for row in texts]
    rows += [
        (*row, None, None, None)
        for row in edge_case_rows(prose(60, 90, LETTERS))
        if row[0] != 904
    ]
    output_df = run_pipeline(spark, tmp_path, rows, [(1, question)])

    stages = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        stage.dtypes == documents(spark, [], SCHEMA).dtypes for stage in stages[:-1]
    )
    assert [
        Counter(row.doc_id for row in stage.collect()) for stage in stages[:-1]
    ] == [
        Counter([*range(30), *extra_ids])
        for extra_ids in (
            [40, 41, 42, 43, None, 903, 903],
            [42, 43, 903],
            [43, 903],
            [43, 903],
        )
    ]
    redacted = stages[3].filter("doc_id = 43").first()
    assert redacted.text.endswith(" token=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    assert {row.doc_id for row in output_df.collect()} == {*range(30), 43, 903}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).count() == 0
