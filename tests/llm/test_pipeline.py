"""The corpus pipeline stage by stage, on tables with nulls and repeated rows."""

import corpus_pipeline
from quillstat.session import read_table


def test_every_stage_keeps_columns_and_whole_documents(spark, odd):
    docs = read_table(spark, odd, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, odd).checkpoint()
        assert after.columns[: len(columns)] == columns, name
        assert 0 < after.count() <= left, name
        docs, left = after, after.count()
    assert docs.where("NOT decodes_to_text").count() == 0
    assert docs.where("n_tokens < 1").count() == 0
    assert stage(spark, docs.select(*columns).limit(0), odd).count() == 0
