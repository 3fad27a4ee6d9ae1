"""Places of mixed documents in the training run."""

from __future__ import annotations

from plantpulse.llm.queries import source_mix


def test_every_copy_has_a_place_in_the_order_of_its_position(spark, tmp_path):
    docs = [(i, " ".join(["word"] * (i % 7)), "abc"[i % 3]) for i in range(200)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = source_mix(spark, str(tmp_path)).collect()
    copies = sorted((position, r.doc_id, place) for r in rows for position, place in zip(r.positions, r.places, strict=True))
    assert sorted(r.doc_id for r in rows) == list(range(200))
    assert [place for *_, place in copies] == list(range(1, len(copies) + 1))
    assert all(not r.places for r in rows if r.size == 0)
