"""The stages from documents to a tokenised mix, on the odd sample texts."""

from pyspark.sql import functions as F
from sample_texts import documents, none, texts

import corpus_pipeline
from gridlake.llm import language


def test_documents_without_a_clear_language_go(spark):
    # Invented sentences; half of the last text is in each language.
    english, german = "the weather was good and they went to the sea ", "das wetter war gut und sie gingen an die see "
    model = language.train(spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), ("привет мир " * 9, "ru")], "text string, lang string"))
    rows = [(1, english), (2, None), (3, "12 --"), (4, german), (4, german), (None, english), (6, english * 9 + "привет мир " * 3), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred", F.lit("x"))
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 4, 6]
    assert {r.doc_id for r in language.keep_identified(docs, model, least_score=0.95).collect()} == {None, 1, 4}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_run_on_odd_documents(spark, tmp_path):
    docs = documents(spark).select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    by_id = {3 * k + 1: t for k, t in enumerate(texts())}
    assert found and all(r.n_tokens == len(r.ids) for r in found)
    assert {r.doc_id for r in found} <= {k for k, t in by_id.items() if any(map(str.isalpha, t or ""))}
    none(spark).select(docs.columns[0], "text", "lang", "source", F.lit(1).cast("long").alias("n_chars")).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
