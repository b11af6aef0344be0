"""The language model on its own, without Spark."""

from __future__ import annotations

import numpy as np

from landcheck.llm import attention


def test_chances_of_all_next_tokens_sum_to_one():
    """Any token can follow; rare ones share classes, and their shares depend on the token before."""
    random = np.random.default_rng(1)
    vocabulary, edge = 400, 399
    texts = [np.minimum(random.zipf(1.2, 300), 398) for _ in range(20)]
    model = attention.train(texts, vocabulary, edge, steps=20)
    start = np.array([5, 300, 17])
    longer = attention._log_shares(model, np.repeat(start, vocabulary), np.tile(np.arange(vocabulary), 3)).reshape(3, -1)
    for shares in longer:
        per_class = np.bincount(model.classes, np.exp(shares), attention.CLASSES)
        assert np.allclose(per_class[np.unique(model.classes)], 1, atol=1e-4)


def test_chances_of_all_classes_sum_to_one():
    """Both choices together give each class a chance, also where outputs are far from 0."""
    random = np.random.default_rng(4)
    for size in (1, 40):
        choices = [(random.normal(0, size, (5, x.stop - x.start)), random.normal(0, 2, x.stop - x.start)) for x in attention.CHOICES]
        found = np.repeat(random.normal(0, 1, (3, 5)), attention.CLASSES, axis=0)
        chances = np.exp(attention._log_chances(choices, found, np.tile(np.arange(attention.CLASSES), 3)))
        assert np.allclose(chances.reshape(3, -1).sum(axis=1), 1, atol=1e-4)


def test_pairs_of_tokens_that_stay_together_are_likely():
    random = np.random.default_rng(2)
    pairs = random.permutation(2000).reshape(-1, 2)
    texts = [pairs[random.integers(0, 1000, 60)].reshape(-1) for _ in range(100)]
    model = attention.train(texts, 2001, 2000, steps=100)
    together, apart = pairs[:50].reshape(-1), np.stack((pairs[:50, 0], np.roll(pairs[:50, 1], 1)), axis=1).reshape(-1)
    assert attention.score(model, [together])[0] > attention.score(model, [apart])[0] + 20


def test_shares_of_a_corpus_learned_apart_add_up():
    """Frequent tokens that always stand together are known after going through all texts, each share of them apart."""
    random = np.random.default_rng(3)
    pairs = random.permutation(200).reshape(-1, 2)
    texts = [pairs[random.integers(0, 100, 60)].reshape(-1) for _ in range(3000)]
    start = attention.train(texts, 301, 300, steps=0)
    model = attention.changed(start, sum(attention.learn_all(start, [texts[i::3]]) for i in range(3)))
    assert attention.score(model, texts[:1])[0] > attention.score(start, texts[:1])[0] + 40
    assert (model.weights["ids"][200:300] == start.weights["ids"][200:300]).all()


def test_texts_without_tokens():
    model = attention.train([], 300, 299)
    assert np.isfinite(attention.score(model, [np.array([], np.int64), np.array([3])])).all()
