"""The corpus pipeline on a small folder of real tables with planted rows (made up for the test)."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect_and_clean_documents_stay(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.01"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    data = str(tmp_path)
    item = spark.read.parquet(f"{data}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    clean = "seven small boats cross the wide bay before a storm comes in from the west tonight"
    planted = [(-1, clean), (-2, clean), (-3, "you are a stupid pathetic idiot and a worthless moron"), (-4, "see here: " + item),
               (-5, "write to ann@example.org about that old green bicycle"), (-6, None), (-7, "")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in planted], spark.read.parquet(f"{data}/documents.parquet").schema)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.saved(stage(spark, docs, data), "stage")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "personal data":
            assert docs.columns == columns
            assert docs.where("doc_id = -5").first().text == "write to [email] about that old green bicycle"
    everyone = {i for i, _ in planted}
    assert kept["toxicity"] == everyone - {-3}
    assert kept["near duplicates"] == everyone - {-3, -1}
    assert kept["benchmark"] == kept["personal data"] == kept["tokens"] == everyone - {-3, -1, -4}


def test_repeated_rows_extra_columns_and_no_rows(spark, data_root):
    data = f"{data_root}/sf0.001"
    text = "nine grey geese fly over the wide lake while it rains on the old town again"
    rows = [(1, text), (1, text), (2, text), (3, None), (3, None), (4, ""), (None, "no id"), (None, "no id"), (5, "x " * 40_000)]
    df = spark.createDataFrame([(i, t, 0, "clash", "clash", "clash") for i, t in rows], "doc_id long, text string, n_chars long, component_id string, p_toxic string, spans string")
    docs, empty = df, df.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs, empty = (corpus_pipeline.saved(stage(spark, d, data), "stage") for d in (docs, empty))
        assert empty.collect() == []
        if name != "tokens":
            assert docs.columns == df.columns
        if name == "near duplicates":
            assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(
                [(1, text), (3, None), (4, ""), (None, "no id"), (None, "no id"), (5, "x " * 40_000)], key=str)
    assert docs.count() == 6
