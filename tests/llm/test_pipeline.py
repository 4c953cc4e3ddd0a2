"""End-to-end tests of the corpus pipeline, using documents crafted to trigger each stage."""

from pyspark.sql.functions import col, length

import corpus_pipeline
from marketframe.llm import jobs
from tests.llm.corpus import documents, table, collect_sorted


def write_documents(spark, data_dir, docs, source_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    jobs.read_table(spark, source_dir, "benchmark").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_filters_or_redacts_bad_documents_and_keeps_clean_ones(
    spark, small_dir, tmp_path
):
    benchmark_text = jobs.read_table(spark, small_dir, "benchmark").first().text
    # Synthetic test data; the password is not a real credential.
    clean_text = "The other thing is that the reader then heard another rather interesting sentence."
    text_with_secret = "Here the password=k3J9x0Qm then."
    texts = [
        clean_text,
        None,
        "1234",
        clean_text.upper(),
        f"{clean_text} {benchmark_text}",
        text_with_secret,
    ]
    docs = table(
        spark,
        [(n, text, "en", "a") for n, text in [*enumerate(texts), (0, clean_text)]],
    )
    data_dir = write_documents(spark, tmp_path, docs, small_dir)
    packed_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    doc_ids_by_stage = [[row[0] for row in collect_sorted(df)] for df in stage_dfs]
    assert doc_ids_by_stage == [[0, 0, 3, 4, 5], [0, 4, 5], [0, 5], [0, 5]]
    assert [row[1] for row in collect_sorted(stage_dfs[-1])] == [
        clean_text,
        "Here the password=<SECRET> then.",
    ]
    assert stage_dfs[-1].filter(length("text") != col("n_chars")).isEmpty()
    assert collect_sorted(packed_df.select("doc_id", "sequence_id")) == [(0, 0), (5, 0)]


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    data_dir = write_documents(spark, tmp_path, documents(spark, []), small_dir)
    assert not corpus_pipeline.run(spark, data_dir).collect()
