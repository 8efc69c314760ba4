import corpus_pipeline
from tests.llm.conftest import ODD, invented


def test_stages_take_effect_one_after_the_other(spark, make_docs, tmp_path):
    near = invented(100, 3)
    # The credential is made up for this test.
    rows = [(1, near), (2, near + " more"), (3, invented(80, 4)), (4, invented(80, 4)), (5, invented(50, 5) + " password: hunter2hunter2"), *ODD]
    docs = make_docs(rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    left = {r.doc_id: r.text for r in left.collect()}
    assert {1, 4, 5, 905} <= set(left) and not {2, 3} & set(left)
    assert left[5].endswith("[SECRET]")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(left)
