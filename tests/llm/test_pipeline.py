import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test-stage")
        kept[name] = docs.count()
        assert docs.columns[:5] == corpus_pipeline.COLUMNS
    assert kept["language"] > 990
    assert kept["near duplicates"] < kept["language"]
    assert 0.9 * kept["near duplicates"] < kept["benchmark leaks"] < kept["near duplicates"]
    assert kept["sharding"] == kept["mixing"]
    assert docs.select("shard").distinct().count() == 8


def test_odd_and_empty_documents_go_through(spark, odd_folder, save_documents):
    none = spark.createDataFrame([(1, None)], "item_id long, text string")
    for rows in ([], [(1, None), (2, ""), (3, "One text that is long enough to stay."), (3, "Repeated id.")]):
        assert corpus_pipeline.run(spark, save_documents(rows, benchmark=none)).count() >= min(1, len(rows))
