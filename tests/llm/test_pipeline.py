"""The whole chain from documents to packed sequences, on a small made-up table with odd rows."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_drops_junk_and_copies(spark, tmp_path):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghiklmnop", k=rng.randint(2, 9))) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    clean, copied, passage = [text(rng.randint(60, 300)) for _ in range(30)], text(150), text(80)
    near = copied.split()
    near[70] = "changed"
    texts = [*clean, copied, copied, " ".join(near), text(90) + " " + passage, passage + " " + text(90), text(4000)]
    junk = [None, "", "too short", "same words again " * 60]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 2}", len(t or "")) for i, t in enumerate(texts + junk)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()

    gone = {31, 32} | {len(texts) + i for i in range(len(junk))}
    assert set(packed["doc_id"]) == set(range(len(rows))) - gone
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(sequence["length"])
        assert ends.iloc[-1] <= 1024 and sequence["offset"].tolist() == [0, *ends[:-1]]
    size = packed.groupby(["doc_id", "sequence_id", "offset"])["length"].sum().groupby("doc_id").sum()
    assert size[34] < size[33]  # the later document lost the shared passage
