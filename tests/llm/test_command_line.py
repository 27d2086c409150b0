from sightlake.llm.__main__ import main


def test_saves_query_result_as_parquet(spark, corpus_dir, table, tmp_path):
    main(["secret_spans", "--data", corpus_dir, "--save", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        table("documents", "doc_id")
    )
