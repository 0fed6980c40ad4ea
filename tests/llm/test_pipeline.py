"""The pipeline's stages, one after another, on stored tables."""

import corpus_pipeline
from lakeworks.session import stored


def test_stages_keep_clean_documents_once(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    docs, ids = documents, [{r.doc_id for r in documents.select("doc_id").collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, mid_dir), "stage")
        assert docs.columns == documents.columns
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert ids[-1] <= ids[-2]
    assert len(ids[3]) > 0.6 * len(ids[0])
    in_order = [r.doc_id for r in docs.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy(
        "file_name", "row_index").collect()]
    packed = corpus_pipeline.pack_tokens(spark, docs, mid_dir).orderBy("start").collect()
    assert [r.doc_id for r in packed] == in_order
