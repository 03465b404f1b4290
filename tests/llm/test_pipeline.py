"""The chained stages on made-up documents: what is kept can be read back from the ids."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from sitelens.llm.storage import stored


def write_tables(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, "
                                "n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")


def test_sequences_hold_the_kept_text(spark, tmp_path, monkeypatch):
    pick = random.Random(4)
    words = ["river", "stone", "quiet", "morning", "letter", "garden", "window", "summer", "travel"]
    rows, labels = [], []
    for i in range(300):  # made-up words stand for insults, capitals for poor texts
        toxic, poor = i % 7 == 0, i % 5 == 0
        text = ". ".join(" ".join(pick.choices(words, k=8)) for _ in range(pick.randint(3, 9)))
        text = f"{text} zorgul {text}" if toxic else text
        rows.append((i, text.upper() + " !!! $$$ !!!" * 20 if poor else text, "en", "web", len(text)))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(1000, None, None, None, None), (1001, "", "en", "web", 0), rows[1], rows[1]]
    write_tables(spark, tmp_path, rows, labels)
    before = []
    monkeypatch.setattr(corpus_pipeline, "stored",
                        lambda df, name: before.append(stored(df, name)) or before[-1])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = before[-2].select("doc_id", "text").collect()
    assert 50 < len(kept) < 290
    ids: dict = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.token_ids, "<u4").tolist())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert ids == {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
                   for r in kept}


def test_no_documents(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
