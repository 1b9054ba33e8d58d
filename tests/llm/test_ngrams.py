"""Hashes of words in texts of any size."""

import numpy as np

from phenoanchor.llm import ngrams


def test_equal_words_have_equal_hashes_wherever_they_stand():
    known = {}
    for fill in (0, 10, 70_000, 200_000):
        hashes, text = ngrams.words([None, "x" * fill, " One\ttwo\n", "", "ONE é"])
        own = [h for h, t in zip(hashes.tolist(), text.tolist()) if t > 1]
        assert text.tolist()[-4:] == [2, 2, 4, 4] and own[0] == own[2]
        known.setdefault("all", own)
        assert known["all"] == own
    many = np.unique(ngrams.words([" ".join(f"w{i}" for i in range(300_000))])[0])
    assert len(many) == 300_000
