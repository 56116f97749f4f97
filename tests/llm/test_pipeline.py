"""Each stage of the document pipeline keeps columns and takes its decisions."""

import corpus_pipeline
from tests.llm.rows import prose


def test_stages_keep_clean_documents(spark, tmp_path):
    texts = [prose(k, 150) for k in range(30)] + [None, "", "?!"] + [prose(0, 149)]
    docs = spark.createDataFrame([(k, x, "xx", "s", len(x or "")) for k, x in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == 30


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    one, two = prose(1, 150), prose(2, 150)
    rows = [(7, one), (7, one), (8, two), (8, one), (3, two + " end"), (9, prose(3, 150))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == sorted([(7, one), (3, two + " end"), (9, prose(3, 150))])
    other = spark.createDataFrame([(1, one), (2, one), (2, two)], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, other, "").collect())) == [(1, one), (2, two)]
