"""The stages of the corpus pipeline keep what earlier stages decided."""

import corpus_pipeline
from stagelens.llm.packing import GROUP_PIECES


def test_sequences_follow_the_training_order(spark, scratch):
    n = 2 * GROUP_PIECES + 500
    docs = spark.range(n).selectExpr("(id * 7919) % {0} AS doc_id".format(n), "'a few words' AS text")
    docs.repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/mixed")
    rows = corpus_pipeline.packed(spark, spark.read.parquet(f"{scratch}/mixed"), scratch).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(n))
    held = {}
    for r in rows:
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["doc_id"]))
    groups = []
    for _, pieces in sorted(held.items()):
        read = [doc for _, doc in sorted(pieces)]
        assert read == sorted(read)
        assert len({doc // GROUP_PIECES for doc in read}) == 1
        groups.append(read[0] // GROUP_PIECES)
    assert groups == sorted(groups) and set(groups) == {0, 1, 2}
