import corpus_pipeline
from recordflow.llm.near_duplicates import near_duplicate_links


def test_stages_on_the_tables(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf01)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < docs.count()
    kept = docs.where(docs.doc_id.isin(list(ids)))
    assert near_duplicate_links(kept).where("links > 0").count() == 0


def test_every_stage_takes_no_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, sf01)
        assert found.count() == 0
        assert name == "packing" or found.columns == docs.columns
