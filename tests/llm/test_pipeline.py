"""The corpus pipeline on a small folder of odd rows, all made up for the test."""

from __future__ import annotations

from rows import ODD_TEXTS, prose

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    folder = f"{scratch}/corpus"
    item = prose(900, 30)
    clean = [prose(k, 60) for k in range(40)]
    foul = [f"{prose(100 + k, 20)} vilest scumbag nonsense {prose(200 + k, 20)} vilest scumbag nonsense" for k in range(40)]
    texts = [*clean, *foul, clean[0], clean[1] + " tail", f"{prose(901, 40)} {item} {prose(902, 40)}", *ODD_TEXTS]
    docs = [(k, t, "en", "made up", None if t is None else len(t)) for k, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(40 <= k < 80)) for k in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    rows = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = corpus_pipeline.saved(stage(spark, rows, folder), name)
        assert set(rows.columns) == {"doc_id", "text", "lang", "source", "n_chars"}
        kept[name] = {r.doc_id: r.text for r in rows.collect()}
    assert len(set(kept["toxicity"]) & set(range(40, 80))) < 8 and set(range(40)) <= set(kept["toxicity"])
    assert len({0, 80} & set(kept["exact_dedup"])) == 1 and len({1, 81} & set(kept["near_dedup"])) == 1
    assert set(range(2, 40)) <= set(kept["decontamination"])
    assert item not in (kept["decontamination"].get(82) or "")
    packed = corpus_pipeline.STAGES[-1][1](spark, rows, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept["decontamination"])
