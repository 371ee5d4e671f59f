"""Letter sequences keep counts of their own, and joined look-ups equal those in memory."""

from __future__ import annotations

import numpy as np

from tripyard.llm import toxicity


def test_no_two_letter_sequences_share_a_key():
    rng = np.random.default_rng(6)
    words = ["".join(map(chr, rng.integers(0x4E00, 0x9FFF, 12))) for _ in range(40_000)]
    keys, depth, _ = toxicity.letter_grams(words)
    text = b"".join(toxicity.START + w.encode() + toxicity.END for w in words)
    whole = np.flatnonzero(depth >= 4)
    assert len(np.unique(keys[4, whole])) == len({text[i - 4 : i + 1] for i in whole.tolist()})


def test_rare_sequences_and_words_count_as_if_held_in_memory(spark, monkeypatch):
    # Made-up texts, every third one with an invented insult.
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdeéo"), rng.integers(2, 7))) for _ in range(300)]
    texts = [" ".join([*rng.choice(words, 20), *["zwibbler"] * (i % 3 == 0)]) for i in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (None, texts[0])], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id bigint, toxic int")
    scores = []
    for grams, words_at_once in ((2_000_000, 50_000), (200, 20), (0, 50_000)):
        monkeypatch.setattr(toxicity, "COMMON_GRAMS", grams)
        monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", words_at_once)
        rows = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)).collect()
        assert len(rows) == len(texts) + 2
        scores.append(sorted((-1 if r.doc_id is None else r.doc_id, r.score) for r in rows))
    assert np.allclose(scores[0], scores[1]) and np.allclose(scores[0], scores[2])
    by_id = dict(scores[0][2:])
    assert min(by_id[i] for i in range(150, 200, 3)) > max(by_id[i] for i in range(150, 200) if i % 3)
