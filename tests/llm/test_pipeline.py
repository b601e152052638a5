"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline
from tillroll.llm.storage import documents


def test_stages_in_order_keep_the_columns(spark, sf0001):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality_rules", "line_dedup", "near_duplicates", "passage_dedup", "packing"]
    docs = documents(spark, sf0001)
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), name)
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.sequence_id for r in pieces if r.offset == 0} == {r.sequence_id for r in pieces}
    again = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in again.select("doc_id").collect()} == {r.doc_id for r in pieces}
