"""The string kernel against a plain version, and insults in spellings that training never saw. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from clickhaven.llm import toxicity, words

SYLLABLES = ("ka", "lo", "mi", "ster", "un", "pre", "ro", "ta", "li", "ven")


def sentence(rng):
    harmless = ["head", "block", "road", "rotten", "turnip"]
    made = [rng.choice(SYLLABLES) + rng.choice(SYLLABLES) + rng.choice("nds") for _ in range(rng.randrange(4, 30))]
    return " ".join(w if rng.random() < 0.95 else rng.choice(harmless) for w in made)


@pytest.fixture(scope="module")
def machine():
    rng = random.Random(1)
    labels = np.array([int(rng.random() < 0.4) for _ in range(800)])
    texts = [f"{sentence(rng)} {rng.choice(['blockhead', 'rotten turnip']) if toxic else ''} {sentence(rng)}" for toxic in labels]
    return toxicity.StringKernelMachine(pa.array(texts), labels)


@pytest.mark.parametrize("spelling", ["blockhead", "blockheads", "BLOCK-HEAD!", "b l o c k h e a d", "b--l--o--c--k--h--e--a--d", "b.l.o.c.k.h.e.a.d", "bxlockhead", "rotten turnip", "Rotten, turnip"])
def test_unseen_spellings_of_insults_are_toxic(machine, spelling):
    rng = random.Random(2)
    texts = [f"{sentence(rng)} {spelling} {sentence(rng)}" for _ in range(20)]
    assert np.median(machine.probabilities(pa.array(texts))) >= 0.7


def test_harmless_words_and_empty_texts_are_clean(machine):
    rng = random.Random(3)
    clean = machine.probabilities(pa.array([sentence(rng) for _ in range(300)]))
    assert (clean < 0.7).mean() >= 0.99
    assert (machine.probabilities(pa.array([None, "", " \n", "--!?", "a", "rotten road", "a turnip. Rotten"])) < 0.7).all()


def test_long_texts_count_like_short_ones(machine):
    rng = random.Random(4)
    long = " ".join(sentence(rng) for _ in range(300))
    assert machine.probabilities(pa.array([long + " blockhead " + long])) >= 0.7


def plain_scores(text, weights):
    """Stretches of one sentence in order of their first letter, and the score of each by its definition."""
    letters = [(m.start(), ord(m[0])) for m in re.finditer("[a-z0-9]", text)]
    spans = [[k for k, (at, _) in enumerate(letters) if m.start() <= at < m.end()] for m in re.finditer("[a-z0-9]+", text)]
    code = lambda *own: weights[int(np.bitwise_xor.reduce([toxicity._CODES[k][c] for k, c in enumerate(own)]))]
    out = []
    for k, word in enumerate(spans):
        stretches = {word[-1]: None}
        for reach in toxicity.STRETCHES:
            last = [w[-1] for w in spans[k + 1 :] if w[-1] < word[0] + reach]
            if last:
                out.append((word[0], last[-1]))
        out += [(word[0], e) for e in stretches]
    found = []
    for first, last in sorted(out):
        value = square = 0.0
        for start in range(first, max(last + 1 - 3, first + 1)):
            for places, weight in toxicity.PATTERNS:
                if start + places[-1] < len(letters):
                    skipped = letters[start + places[-1]][0] - letters[start][0] - places[-1]
                    weight *= toxicity.DECAY**skipped if skipped <= toxicity.MAX_SKIPPED else 0
                    value += weight * code(*(letters[start + p][1] for p in (0, *places)))
                    square += weight * weight
            for word in spans:
                edge = [letters[w][1] for w in word]
                if len(word) >= 3 and word[0] == start:
                    value += toxicity.EDGE * code(256, *edge[:3])
                    square += toxicity.EDGE**2
                if len(word) >= 3 and max(word[-1] - 3, word[0]) == start:
                    value += toxicity.EDGE * code(*edge[-3:], 256)
                    square += toxicity.EDGE**2
        found.append((first, last + 1, value / max(square, 1) ** 0.5))
    return found


@pytest.mark.parametrize("text", ["one word and more words follow here", "b l o c k  head", "a", "x-ray: it is 42 degrees; or" + " " * 30 + "so"])
def test_scores_follow_the_definition(text):
    weights = np.random.default_rng(6).normal(size=1 << toxicity.HASH_BITS).astype(np.float32)
    (part,) = toxicity._texts(pa.array([text]))
    got = sorted(zip(part.starts.tolist(), part.ends.tolist(), part.scores(weights).tolist(), strict=True))
    want = sorted(plain_scores(text, weights))
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g[2] for g in got], [w[2] for w in want], atol=1e-4)


def test_slices_do_not_change_scores(machine, monkeypatch):
    rng = random.Random(5)
    texts = pa.array([sentence(rng) + rng.choice(["", ". blockhead", "!\nrotten turnip"]) for _ in range(60)])
    whole = machine.probabilities(texts)
    monkeypatch.setattr(words, "SLICE_BYTES", 100)
    assert np.allclose(machine.probabilities(texts), whole)
