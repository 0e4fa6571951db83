"""The passage search finds exactly what a plain edit-distance search finds.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from quartier.llm.decontaminate import EDITS, GRAM, WINDOW, Index, plain


def _fewest_edits(pattern: np.ndarray, text: np.ndarray) -> int:
    # Edits between the pattern and the stretch of the text nearest to it.
    steps = np.arange(len(pattern) + 1)
    column = steps.copy()
    best = int(column[-1])
    for c in text:
        new = np.append(0, np.minimum(column[:-1] + (pattern != c), column[1:] + 1))
        column = np.minimum.accumulate(new - steps) + steps
        best = min(best, int(column[-1]))
    return best


def _expected(items, texts):
    found = set()
    for i, item in enumerate(items):
        item = plain([item])[0][:-1]
        w = min(len(item), WINDOW)
        edits = min(w * EDITS // WINDOW, max(0, (w + 1) // GRAM - 2))
        for t, text in enumerate(texts):
            text = plain([text])[0][:-1]
            if any(_fewest_edits(item[k:k + w], text) <= edits for k in range(0, len(item) - w + 1)):
                found.add((t, i))
    return found


def _changed(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        k = rng.randrange(len(text))
        rng.choice([lambda: text.insert(k, "q"), lambda: text.pop(k), lambda: text.__setitem__(k, "z")])()
    return "".join(text)


def _search(items, texts):
    codes, _, starts = plain(texts)
    return {(t, m.item) for t, matches in Index(items).search(codes, starts) for m in matches}


@pytest.mark.parametrize("seed", range(4))
def test_equals_plain_edit_distance_search(seed):
    rng = random.Random(seed)
    letters = "abcdefghij "
    items = ["".join(rng.choices(letters, k=n)) for n in (95, 120, 84, 40)]
    texts = ["".join(rng.choices(letters, k=rng.randrange(5, 200))) for _ in range(6)]
    for edits in (0, 2, 4, 5, 6, 8, 12):
        item = rng.choice(items)
        texts.append(texts[edits % 6] + _changed(rng, item[-WINDOW:], edits) + "ij ab")
    assert _search(items, texts) == _expected(items, texts)


def test_texts_with_fewer_hits_than_any_match():
    rng = random.Random(9)
    item = "".join(rng.choices("abcdefghijklmnop", k=120))
    least = Index([item]).fewest
    for hits in (0, 1, least - 2, least - 1):
        text = "zzz" + item[:GRAM - 1 + hits] if hits else "zzz"
        assert _search([item], [text]) == set()
    assert _search([item], ["", "z"]) == set() and _search([], ["some text"]) == set()


def test_short_items_match_texts_that_hold_nothing_else():
    texts = ["Yes, it is", " yes \n", "yes", "no", "", "a longer text that says yes in between"]
    assert _search(["Yes", "", "n" * 120], texts) == {(1, 0), (2, 0)}
