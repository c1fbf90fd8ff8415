"""Language scores: exact counts, a sound model and better guesses than word
frequencies make."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from sparkfold.llm import attention, lm_scores

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, score string"
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def held(i):
    return i is not None and zlib.crc32(str(i).encode()) % 7 == 2


def tokens(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(LOWER)) + [None]


def plain(rows):
    counts = Counter(w for i, text, _ in rows if not held(i) for w in tokens(text))
    n, v = sum(counts.values()), len(counts)
    return sorted((str(i), held(i), len(tokens(text)), sum(counts[w] > 0 for w in tokens(text)), n,
                   round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(text)), 4)) for i, text, _ in rows)


def made_up(docs, seed):
    """Sentences in two invented languages, so that context helps."""
    r = random.Random(seed)
    tongues = [["ka", "lo", "mi", "tu"], ["berg", "stein", "wald", "hof"]]
    return [(i, " ".join("".join(r.choices(tongues[i % 2], k=r.randint(1, 3))) for _ in range(r.randint(5, 120))), "x") for i in range(docs)]


ODD = [(None, "No id", "x"), (5001, None, "x"), (5002, "", "x"), (5003, " \n\t ", "x"), (5004, "ÄÖ Äö é b 'tis don't \U0001F600", "x"),
       (5005, "a" * 3000 + " B", "x"), (5006, "twice", "x"), (5006, "twice", "x")]


@pytest.mark.parametrize("rows", [made_up(60, 1) + ODD, ODD, ODD[1:2]], ids=["mixed", "odd", "null"])
def test_counts_match_plain_ones(spark, rows, monkeypatch):
    monkeypatch.setattr(lm_scores, "PACK_BYTES", 1500)
    monkeypatch.setattr(lm_scores, "PACKS_PER_RANGE", 2)
    got = lm_scores.score_texts(spark.createDataFrame(rows, SCHEMA), RANKS, least=200).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == plain(rows)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)


def test_beats_word_frequencies_on_held_out_texts(spark):
    rows = made_up(800, 2)
    got = [r for r in lm_scores.score_texts(spark.createDataFrame(rows, SCHEMA), RANKS).collect() if r.held_out]
    assert len(got) > 50
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_several_trainers_learn_too(spark, monkeypatch):
    monkeypatch.setattr(lm_scores, "TRAINER_WINDOWS", 400)
    monkeypatch.setattr(lm_scores, "FAN_IN", 2)
    rows = made_up(800, 3)
    df = spark.createDataFrame(rows, SCHEMA)
    untrained = lm_scores.score_texts(df, RANKS, rounds=0).collect()
    trained = lm_scores.score_texts(df, RANKS, rounds=3).collect()
    assert sum(r.score for r in trained) > 0.9 * sum(r.score for r in untrained)


def test_learns_from_every_window_unless_told_otherwise(spark):
    df = spark.createDataFrame(made_up(300, 4), SCHEMA).coalesce(1)
    usual, whole = ({r.doc_id: r.score for r in lm_scores.score_texts(df, RANKS, least=1, **more).collect()} for more in ({}, {"share": 1}))
    assert usual == pytest.approx(whole)


def test_no_documents(spark):
    assert lm_scores.score_texts(spark.createDataFrame([], SCHEMA), RANKS).collect() == []


def test_gradient_and_probabilities():
    random_ = np.random.default_rng(0)
    model = attention.Attention(7, attention.Attention.fresh(np.array([50, 20, 10, 5, 5, 3, 2]), 1).weights.astype(np.float64))
    model.weights += random_.normal(0, 0.1, model.weights.shape)
    codes, wanted, use = random_.integers(0, 7, (3, 9)), random_.integers(0, 7, (3, 9)), random_.random((3, 9)) < 0.8
    loss, gradient = model.gradient(codes, wanted, use)

    def mean_loss(weights):
        return -attention.Attention(7, weights).score(codes, wanted, use).mean()

    assert loss == pytest.approx(mean_loss(model.weights))
    for i in random_.integers(0, len(gradient), 40):
        step = np.zeros_like(model.weights)
        step[i] = 1e-4
        assert gradient[i] == pytest.approx((mean_loss(model.weights + step) - mean_loss(model.weights - step)) / 2e-4, abs=1e-6)
    everything = sum(np.exp(model.score(codes, np.full((3, 9), c), use)) for c in range(7))
    assert everything == pytest.approx(np.ones(len(everything)))


def test_each_token_is_scored_once_and_sees_no_later_one():
    bounds = np.cumsum([0, 1, 5, 31, 32, 33, 36, 37, 500])
    codes = np.arange(bounds[-1])
    doc, start = lm_scores._windows(bounds)
    before, wanted, use = lm_scores._cut(codes, bounds, doc, start, -1)
    assert sorted(wanted[use]) == list(codes)
    first = np.isin(wanted, bounds[:-1])
    assert (before[use & first] == -1).all() and (before[use & ~first] == wanted[use & ~first] - 1).all()


def test_later_tokens_change_no_score_however_strong_the_attention():
    random_ = np.random.default_rng(5)
    model = attention.Attention.fresh(np.arange(90, 0, -1), 3)
    model.query *= 1000
    codes, wanted = random_.integers(0, 90, (70, attention.WINDOW)), random_.integers(0, 90, (70, attention.WINDOW))
    use = np.arange(attention.WINDOW) < 20 + np.zeros((70, 1))
    before = model.score(codes, wanted, use)
    codes[:, 20:] = 7
    assert np.isfinite(before).all()
    assert model.score(codes, wanted, use) == pytest.approx(before, rel=1e-5)
    assert np.isfinite(model.gradient(codes, wanted, use)[1]).all()


def test_a_step_changes_the_weights_without_copies_of_them_all():
    random_ = np.random.default_rng(6)
    model = attention.Attention.fresh(np.arange(40_000, 0, -1), 4)
    trainer = attention.Trainer(model)
    codes, wanted = random_.integers(0, 40_000, (4, attention.WINDOW)), random_.integers(0, 40_000, (4, attention.WINDOW))
    before, (loss, gradient) = model.weights.copy(), model.gradient(codes, wanted, codes >= 0)
    model.gradient = lambda *_: (loss, gradient)
    tracemalloc.start()
    try:
        trainer.step(codes, wanted, codes >= 0)
        assert tracemalloc.get_traced_memory()[1] < model.weights.nbytes
    finally:
        tracemalloc.stop()
    first = np.abs(gradient) > 1e-5
    assert (model.weights - before)[first] == pytest.approx(-0.02 * np.sign(gradient[first]), rel=0.02)
