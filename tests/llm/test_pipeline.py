"""Test the pipeline end to end, with documents for each stage to filter out."""

import corpus_pipeline
from tests.compare import values
from tests.llm.corpus import make_edge_case_documents, generate_text


def test_each_stage_removes_only_expected_documents(spark, corpus, tmp_path):
    benchmark_item = generate_text("item", 30)
    long_text = generate_text("long", 3000)
    rows = [
        (n, generate_text(n, 80, lang), lang, "good")
        for n, lang in enumerate(["en", "de", "fr"] * 10)
    ]
    rows += [
        (40, "buy now " * 30, "en", "good"),
        (
            41,
            " ".join(f"слово{'я' * n}ю{'ж' * m}" for n in range(6) for m in range(6)),
            None,
            "good",
        ),
        (42, long_text, "en", "good"),
        (43, f"{long_text} more", "en", "good"),
        (
            44,
            f"{generate_text(44, 200)} {benchmark_item} {generate_text(45, 200)}",
            "en",
            "good",
        ),
        *make_edge_case_documents(),
    ]
    data_dir = corpus(documents=rows, benchmark=[(1, benchmark_item)])
    packed_df = corpus_pipeline.run(spark, data_dir, tmp_path)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = values(docs_df, "doc_id")
    removed_ids_by_stage = [
        [40, 901, 902, 903, 904, 905, 906, None],
        [41],
        [43, 908],
        [44],
    ]
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage
    ):
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(str(tmp_path / stage_name))
        assert (stage_df.columns, values(stage_df, "doc_id")) == (
            docs_df.columns,
            remaining_ids,
        )
    assert values(packed_df.filter("piece = 0"), "doc_id") == remaining_ids


def test_no_documents(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).collect() == []
