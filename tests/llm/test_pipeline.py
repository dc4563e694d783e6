import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.rows import no_documents, odd_documents, sentence


def test_odd_rows_go_through_all_stages(spark, scratch):
    more = [(i, sentence(i, 120), "en", f"s{i % 3}", 1, "x") for i in range(100, 160)]
    copies = [(i, sentence(100, 120), "en", "s1", 1, "x") for i in range(200, 220)]
    docs = odd_documents(spark, [*more, *copies]).withColumns({"epoch": F.lit(7), "packed_tokens": F.lit("x"), "kept_id": F.col("doc_id"), "kept_hash": F.lit(None).cast("int")})
    labels = [(i, 1, 0) for i in range(100, 150)] + [(None, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    ids = [{r.doc_id for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.schema.names == docs.schema.names, name
        kept.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        ids.append({r.doc_id for r in docs.collect()})
        assert ids[-1] <= ids[-2]
    assert 100 in ids[3] and not ids[3] & set(range(200, 220))
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r.doc_id for r in pieces.collect()} == ids[-1]


def test_empty_table(spark, scratch):
    no_documents(spark).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
