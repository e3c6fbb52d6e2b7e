import corpus_pipeline
from scorewright.llm.storage import table


def test_stages_keep_columns_and_pack_clean_documents(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, sf0001)
        assert rows.columns == docs.columns
        rows = rows.cache()
        assert 0 < rows.count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert sum(r.length for r in packed.select("length").collect()) == sum(len(r.ids) for r in packed.select("ids").collect()) > 1000


def test_empty_table(spark, sf0001):
    rows = table(spark, sf0001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, sf0001)
    assert rows.count() == 0
