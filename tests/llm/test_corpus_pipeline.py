"""Stages of the corpus pipeline on odd rows."""

import corpus_pipeline


def test_near_duplicates_with_repeated_and_null_ids(spark):
    rows = [(1, "one text of several words"), (1, "one text of several words"), (1, "quite another text about birds"), (None, "one text of several words"), (None, "a third text, on the sea")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4]], key=str)


def test_contaminated_rows_with_repeated_and_null_ids(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, passage), (1, "clean"), (None, passage), (None, "clean too")], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == ["clean", "clean too"]


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "Some words", None), (2, "12 !?", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_whole_run_with_null_ids_and_clashing_columns(spark, tmp_path):
    phrase = "the quick brown fox jumps over the lazy dog near the river bank while seven old"
    passage = " ".join(f"question{k}" for k in range(20))
    texts = [
        (1, f"{phrase} men watch\nA line that stands in more than one of these texts"),
        (2, f"{phrase} men watch\nA line that stands in more than one of these texts"),  # a copy
        (None, "A text without any id that nobody else has written, kept as it is"),
        (None, f"Asked before: {passage}"),  # holds a benchmark passage
        (5, "123 456"), (6, None), (7, ""),
        (8, "Something else entirely is told here\nA line that stands in more than one of these texts"),
    ]
    rows = [(i, t, "en", 1, 2, 3, "x") for i, t in texts]
    schema = "doc_id bigint, text string, lang string, n_dropped int, lang_pred int, row_key int, row string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema == docs.schema
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, texts[0][1]), (None, texts[2][1]), (8, "Something else entirely is told here")}
    assert all(r.ids for r in kept)
