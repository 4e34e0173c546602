from pyspark.sql import functions as F

from healthlake.llm import simhash, substrings
from healthlake.llm.common import row_key


def test_rows_with_maps_have_keys(spark):
    rows = [(1, {"a": 1}), (1, {"a": 1}), (1, {"a": 2}), (1, {"a": None}), (1, {}), (1, None)]
    df = spark.createDataFrame(rows, "doc_id long, tags map<string, int>")
    keys = [r.key for r in df.select(row_key(df).alias("key")).collect()]
    assert keys[0] == keys[1] and len(set(keys)) == 5


def test_documents_with_a_map_column(spark):
    text = "The quick brown fox jumps over the lazy dog near the old river bank and sleeps."
    rows = spark.createDataFrame([(1, text), (2, text), (3, "another text")], "doc_id long, text string")
    docs = rows.withColumn("tags", F.create_map(F.lit("part"), F.lit(1)))
    cleaned = {r.doc_id: r.text for r in substrings.without_repeats(docs).select("doc.doc_id", "new.text").collect()}
    assert cleaned == {1: text, 2: "", 3: "another text"}
    kept = simhash.one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3] and kept.columns == docs.columns
