"""The corpus pipeline on made-up documents: what must go goes, the rest is packed whole."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, documents, prose, tmp_path):
    # The insults are invented words, and the junk is deliberately corrupted prose.
    clean = [(k, prose(k, 60)) for k in range(120)]
    junk = [(200 + k, prose(k + 500, 60).upper().replace(" ", "$$$ ")) for k in range(60)]
    toxic = [(300 + k, prose(k + 700, 40) + " grobble snarfed zark " + prose(k + 900, 20)) for k in range(60)]
    copies = [(400, clean[0][1].upper().lower()), (401, clean[1][1] + " more")]
    documents(clean + junk + toxic + copies).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in clean] + [(i, 0, 0) for i, _ in junk] + [(i, 1, 1) for i, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept == {i for i, _ in clean} - {0} | {400}


def test_near_copies_are_dropped_by_row(spark, documents, prose):
    # Made-up rows whose ids repeat or are missing.
    one, two, three = (prose(k, 80) for k in (1, 2, 3))
    rows = [(1, one), (7, one + " more"), (7, two), (None, one + " again"), (None, three), (None, three + " more"), (None, None)]
    kept = corpus_pipeline.drop_near_copies(spark, documents(rows), "").collect()
    found = {(r.doc_id, r.text) for r in kept}
    assert len(kept) == 4 and {(1, one), (7, two), (None, None)} < found
    assert len(found & {(None, three), (None, three + " more")}) == 1
