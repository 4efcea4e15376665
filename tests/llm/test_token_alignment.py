"""Aligned tokens against a walk over both token lists, on small texts made up here."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from billsight.llm import token_alignment

TEXTS = [
    None, "", " ", "one", "One two  three\n four\t five \n", "  two before", "no break ▁ mark", "tab\tand ▁",
    "<s> and </s> or <|endoftext|> <0x41>", "naïve Übergröße, ciónar 😀😀 日本語 " * 20, "aaaa" * 500, "the cat " * 700, "the cat " * 3, "the cat " * 3,
    "\x1c odd \x85 white　space ", "don't  'll we've 12345 678",
]


def walked(texts: list[str | None]) -> list[tuple]:
    own = token_alignment.default_tokenizers()
    reference = Tokenizer.from_str(own.first)
    reference.encode_special_tokens = True
    groups, links = [], []
    for text in texts:
        ids = ([], []) if not text else (reference.encode(" " + text, add_special_tokens=False).ids, own.b.encode(text))
        data = [[vocabulary[i] for i in side] for vocabulary, side in zip((own.bytes_a, own.bytes_b), ids, strict=True)]
        if text and not all(b"".join(side) == (" " + text).encode() for side in data):
            ids = ([], [])
        spans = []
        for side, tokens in zip(ids, data, strict=True):
            ends = [sum(map(len, tokens[: i + 1])) for i in range(len(side))]
            spans.append([(end - len(token), end, i) for end, token, i in zip(ends, tokens, side, strict=False)])
        links.append([(a, b) for i, j, a in spans[0] for k, m, b in spans[1] if i < m and k < j])
        both = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
        groups.append([[[i for start, end, i in side if low <= start and end <= high] for side in spans] for low, high in zip([0, *both], both, strict=False)])
    counts = Counter(pair for own in links for pair in own)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [
        (
            sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(pairs),
            sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs),
            sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in own).encode()).hexdigest() if own else "",
        )
        for own, pairs in zip(groups, links, strict=True)
    ]


@pytest.mark.parametrize("hot", [0, 8, 1 << 20])
def test_alignments_match_a_walk(spark, monkeypatch, hot):
    """Whether the counts of a pair are sent out or joined must not matter."""
    monkeypatch.setattr(token_alignment, "_HOT_PAIRS", hot)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, a_ids string, row int")
    found = token_alignment.aligned_documents(token_alignment.encode_with_both(docs)).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == walked(TEXTS)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.aligned_documents(token_alignment.encode_with_both(docs)).collect() == []
