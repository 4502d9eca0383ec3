"""The stages from raw documents to packed sequences."""

import corpus_pipeline
from kestrel.llm.private_data import span_digests


def test_stages_take_effect_and_lose_nothing_else(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept, counts = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.through_table(stage(spark, kept, sf001), name)
        assert kept.columns == docs.columns
        counts.append(kept.count())
    assert counts[0] > counts[1] and counts[2] > counts[3] == counts[4] > 0
    assert span_digests(kept).where("spans <> ''").count() == 0
    pieces = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in kept.collect()}


def test_toxic_texts_go_and_others_of_the_same_id_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, sf001).collect()
    toxic = {r.text for r in docs.collect()} - {r.text for r in left}
    worst = max(toxic, key=len)
    # Made-up rows: the toxic text again without an id, and under the id of a text that stays.
    more = spark.createDataFrame([(None, worst), (left[0].doc_id, worst), (-1, None)], "doc_id long, text string")
    rows = docs.unionByName(more, allowMissingColumns=True)
    texts = [r.text for r in corpus_pipeline.drop_toxic(spark, rows, sf001).collect()]
    assert worst not in texts and left[0].text in texts and None in texts


def test_odd_and_empty_tables(spark, odd_docs, no_docs, sf001):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, sf001).count() == 0
        assert stage(spark, odd_docs, sf001).count() > 0
