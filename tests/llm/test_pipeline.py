"""Stages of the pipeline on made-up rows."""

import corpus_pipeline


def test_near_copies_go_and_repeated_ids_stay(spark):
    words = [f"w{i}" for i in range(60)]
    text, copy, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(reversed(words))
    rows = [(1, text, "x"), (2, copy, "x"), (3, copy + "!", "x"), (3, other, "x"), (None, text, "x"), (4, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "3", "4", "None"]


def test_labels_of_one_class_drop_nothing(spark, scratch):
    docs = spark.createDataFrame([(i, f"river stone {i}") for i in range(40)], "doc_id long, text string")
    docs.selectExpr("doc_id", "1 AS toxic").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == 40
