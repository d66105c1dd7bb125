"""The pipeline's stages, one after the other and on odd tables."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.schema.names == docs.schema.names
        assert kept.join(docs, kept.columns, "left_anti").count() == 0
        docs = kept
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    packed = corpus_pipeline.run(spark, small)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_clashing_columns_and_empty_tables(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(1, prose, "en", "x", None), (1, prose, None, "y", 2), (None, None, "en", "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, component_id int")
    for table, left in ((docs, 1), (docs.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, "")
            assert table.columns == docs.columns
        assert table.count() == left
        assert corpus_pipeline.pack_sequences(spark, table, "").count() == left
