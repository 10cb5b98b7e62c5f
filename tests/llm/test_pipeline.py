"""The whole corpus pipeline, stage by stage."""

import corpus_pipeline
from tessera.llm.store import stored


def test_stages_keep_columns_and_documents(spark, sf0001):
    documents = docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), name.replace(" ", "_"))
        assert docs.schema == documents.schema
        assert docs.exceptAll(documents).join(documents, "doc_id", "left_anti").count() == 0
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] > sizes[2] > sizes[3] > 0.3 * sizes[0]
    tokens = corpus_pipeline.write_tokens(spark, docs, sf0001).orderBy("start").collect()
    assert [r.doc_id for r in tokens] == sorted(r.doc_id for r in docs.collect())
    assert all(b.start == a.start + a.n_tokens for a, b in zip(tokens, tokens[1:]))
