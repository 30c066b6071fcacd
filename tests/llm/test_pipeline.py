"""The whole corpus pipeline, stage by stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_stages_keep_clean_documents_and_whole_texts(spark, tmp_path):
    sentences = [f"The {a} {b} went over the {c} bridge and bought {d} loaves of bread" for a in ("old", "young", "tall") for b in ("man", "cook", "girl")
                 for c in ("stone", "narrow") for d in ("two", "seven")]
    docs = [(i, f"{s}. " * (3 + i % 5) + f"Number {i * 7919} said so, {s[::-1]}.", "en", f"s{i % 3}", None) for i, s in enumerate(sentences)]
    # A copy, a text of over a million characters, and odd rows.
    docs += [(100, docs[0][1], "en", "s0", None), (101, sentences[3] + " " + "and then the cook went home again. " * 32_000, "en", "s1", None),
             (102, None, None, None, None), (103, "", "en", "s1", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    table.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    kept, counts = table, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == table.columns
        counts[name] = Counter(r["doc_id"] for r in kept.select("doc_id").collect())
    assert set(range(len(sentences))) | {101} <= set(counts["language_id"]) and not {102, 103} & set(counts["language_id"])
    assert set(counts["language_id"]) - set(counts["near_duplicates"]) == {100} and counts["pseudonyms"] == counts["near_duplicates"]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.where("n_pieces = 0").count() == 0 and result.where("n_pieces > 200000").count() <= 3 and result.count() > 20
