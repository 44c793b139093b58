"""The phrase automaton: exact counts, and a size in keeping with the sample."""

import pickle
import random
import tracemalloc

from rillflow.llm.language_id import fit, letters_only, phrase_counts


def _text(seed: int, letters: str, words: int) -> str:
    """Prose made up for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(words))


def _phrases(text: bytes, sample: bytes) -> int:
    count, begin = 1, 0
    for i in range(len(text)):
        if text[begin:i + 1] not in sample:
            count, begin = count + (i > begin or begin > 0 or i > 0), i
    return count


def test_phrases_are_counted_as_by_search():
    samples = {"one": _text(1, "abcde", 60), "two": _text(2, "defgh", 60)}
    model = fit(samples)
    texts = [letters_only(_text(seed, "abcdefgh", 40)) for seed in range(3, 9)]
    found = phrase_counts(texts, model)
    for text, row in zip(texts, found.tolist()):
        assert len(text) < 512
        assert row == [_phrases(text, letters_only(samples[lang])) for lang in model["langs"]]


def test_the_model_stays_small():
    sample = _text(1, "abcdefghijklmnopqrstuvwxyzäöüßéèñ", 6000)
    assert len(pickle.dumps(fit({"one": sample}), 5)) < 100 * len(sample)


def test_more_languages_take_little_more_memory():
    """Only one language's automaton may be held at a time."""
    def peak(samples):
        tracemalloc.start()
        fit(samples)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    samples = {str(seed): _text(seed, "abcdefgh", 3000) for seed in range(4)}
    assert peak(samples) < 2 * peak({"0": samples["0"]})
