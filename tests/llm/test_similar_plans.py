"""Finding similar documents moves few bytes: keys of copies once, and no text without a possible partner."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from shelfcast.llm.similar import _described, one_of_each_group


def test_copies_in_a_partition_have_their_keys_once():
    # Texts made up for this test.
    texts = ["one two three four five six seven", "ONE two three four five six seven", None, ""]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3, 4]), pa.array([7, 8, 9, 9]), pa.array(texts)], ["doc_id", "text_id", "text"])
    rows = [r for out in _described([batch, batch]) for r in out.to_pylist()]
    assert [r["set_id"] is None for r in rows] == [False, False, True, True] * 2
    assert len({r["set_id"] for r in rows if r["set_id"] is not None}) == 1
    assert [len(r["keys"] or []) for r in rows] == [2, 0, 0, 0, 0, 0, 0, 0]


def test_only_documents_with_a_smaller_partner_are_shuffled(spark, capsys):
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda k: F.hex(F.xxhash64("seed", k))))
    docs = spark.range(1, 301).select((F.col("id") % 290).alias("seed"), F.col("id").alias("doc_id")).select(text.alias("text"), "doc_id")
    docs = docs.union(spark.createDataFrame([(None, None)], "text string, doc_id long"))
    kept = one_of_each_group(docs)
    assert kept.columns == ["text", "doc_id"]
    capsys.readouterr()
    kept.explain()
    assert "Union" in capsys.readouterr().out  # documents that surely stay pass by the join
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == list(range(0, 291))
