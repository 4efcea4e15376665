"""Spelling variants against all pairs of words, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from billsight.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one code point inserted, deleted or replaced makes b of a."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def by_all_pairs(texts: list[str | None]) -> list[tuple]:
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(w.translate(small) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return sorted((w, n, len(near[w]), form.get(w, ""), words[form[w]] if w in form else 0, root(w)) for w, n in words.items())


def found(docs, **options) -> list[tuple]:
    rows = spelling.spelling_variants(docs, **options).collect()
    return sorted((r.word, r.n, r.n_near, r.form or "", r.form_n or 0, r.root) for r in rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    texts = [None, "", " \n", "Ärger ärger ärger Ärger", "aaaaa " * 12 + "aaaaaa " * 6 + "aaaaaaa aaaaaaa AAAAAAA", "÷×÷×÷ " * 3, "é" * 3000 + " "]
    texts += ["é" * 3000 + " " + "é" * 2999] * 3
    for _ in range(60):
        word = "".join(rng.choice("abcdeéß") for _ in range(rng.randint(4, 9)))
        for copies in (rng.choice([3, 6, 20, 50]), 3, 7):
            texts.append(f"{word}, " * copies)
            place, letter = rng.randrange(len(word)), rng.choice(["", "a", "x", "ÿ"])
            word = word[:place] + letter + word[place + rng.randint(0, 1) :]
    return texts


@pytest.mark.parametrize("symbols", [2, 8])
def test_variants_match_all_pairs(spark, texts, symbols):
    docs = spark.createDataFrame([(t, 1, "a", 5) for t in texts], "text string, n int, word string, key int")
    expected = by_all_pairs(texts)
    assert any(root not in (word, form) for word, _, _, form, _, root in expected)
    assert found(docs, symbols=symbols) == expected


def test_no_texts_hold_no_words(spark):
    assert found(spark.createDataFrame([], "text string")) == []
    assert found(spark.createDataFrame([(None,), ("",)], "text string")) == []
