"""The text operators against brute force, round trips and held-out rows, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from billsight.llm import byte_bpe, decontamination, embedding_dedup, ngram_join, quality, sharding, substring_dedup, toxicity, url_filter, warc
from billsight.llm.components import connected_components
from billsight.session import work_path

DOCS = "doc_id long, text string, n_chars long, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice("abdegiklmnorstuy") for _ in range(rng.randint(2, 9))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts with near-copies, repeats, NULLs and blanks."""
    rng = random.Random(1)
    texts = []
    for _ in range(25):
        words = invented(rng, rng.randint(1, 120))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(["new", "Word", "x"])
            texts.append("\n ".join(words) if rng.random() < 0.3 else " ".join(words))
    texts += [None, "", " \n\t", "one", "ONE", "one two", texts[0], "é ß 😀 " * 30, "a" * 200_000]
    return [(i, text, 0, "kept") for i, text in enumerate(texts)] + [(3, texts[3], 0, "kept"), (4, "another text", 0, "kept"), (None, texts[5], 0, "kept")]


def families(rows, size, percent):
    """Component of every row by comparing all pairs."""
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    own = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                own = [own[j] if x == own[i] else x for x in own]
    smallest = [min((r[0] for r, o in zip(rows, own, strict=True) if o == mine and r[0] is not None), default=None) for mine in own]
    return sorted(((r[0], len(s), c) for r, s, c in zip(rows, sets, smallest, strict=True)), key=str)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 50)])
def test_near_duplicates_match_brute_force(spark, rows, size, percent):
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS), size, percent).drop("row_key").collect()
    assert sorted(map(tuple, found), key=str) == families(rows, size, percent)


def test_one_document_of_each_group_stays(spark, rows):
    kept = ngram_join.without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "n_chars", "shard"]
    groups = {c for i, n, c in families(rows, 5, 80) if n}
    assert kept.where("text rlike '[^\\\\s]'").count() == len(groups)


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_shards_hold_every_row_once_and_grow_by_one(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    sharded = sharding.with_slots(sharding.write_shards(docs, work_path(spark, "t"), 5, bucket_bytes=3000)).collect()
    assert sorted(str((r.doc_id, r.text)) for r in sharded) == sorted(str(r[:2]) for r in rows)
    for shard in {r.shard for r in sharded}:
        slots = sorted(r.slot for r in sharded if r.shard == shard)
        assert slots == list(range(len(slots)))
    moved = spark.range(2000).select(sharding.shard_of("id", 5).alias("a"), sharding.shard_of("id", 6).alias("b")).where("a <> b")
    assert {r.b for r in moved.distinct().collect()} == {5}
    assert sharding.write_shards(docs.limit(0), work_path(spark, "t")).count() == 0


def test_passages_planted_anywhere_are_found(spark):
    rng = random.Random(2)
    texts = [invented(rng, 200) for _ in range(40)]
    for i in range(0, 20, 2):
        passage, at = invented(rng, 55), rng.randint(5, 150)
        texts[i][at:at] = texts[i + 1][at // 2 : at // 2] = passage
    docs = spark.createDataFrame([(i, " ".join(t), 0, "") for i, t in enumerate(texts)] + [(90, None, 0, ""), (91, "", 0, "")], DOCS)
    found = substring_dedup.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(20))
    left = {r.doc_id: r for r in substring_dedup.without_repeated_passages(docs).collect()}
    assert len(left) == 42
    assert left[0].text == " ".join(texts[0]) and len(left[1].text) < len(" ".join(texts[1])) and left[1].n_chars == len(left[1].text)


@pytest.mark.parametrize("length", [20, 21, 34, 60])
def test_shared_passages_are_cut_whole_in_lines_and_across_them(spark, length):
    rng = random.Random(length)
    rows, expected = [], {}
    for i in range(0, 60, 2):
        passage = invented(rng, length)
        # Made-up passages: in a running line, or in short lines that break elsewhere in each copy.
        for number, step in ((i, 7), (i + 1, 9 if i % 4 else 1000)):
            lines = "\n".join(" ".join(passage[k : k + step]) for k in range(0, length, step))
            before, after = (" ".join(invented(rng, rng.randint(0, 40))) for _ in range(2))
            rows.append((number, f"{before} {lines} {after}", 0, ""))
            expected[number] = (len(before) + 1, len(before) + 1 + len(lines), length, number != i, i)
    docs = spark.createDataFrame(rows, DOCS)
    found = substring_dedup.repeated_passages(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.start, r.end, r.words, r.removed, r.first_doc_id) for r in found} == expected


@pytest.mark.parametrize("block", [2, 100])
def test_paragraphs_that_stand_apart_meet_their_whole_band(spark, monkeypatch, block):
    monkeypatch.setattr(substring_dedup, "_BLOCK", block)
    # Made-up paragraphs: one family of five, one of two, and two without a copy.
    family = [0, 0, 0, 0, 1, 1, 0, 2, 3]
    texts = [(i, " ".join(f"w{f}x{k}" for k in range(40)) + f" end{i}") for i, f in enumerate(family)]
    met = spark.createDataFrame([(7, i, i > 3) for i in range(len(family))], "band long, print long, apart boolean")
    links = substring_dedup._links_in_blocks(spark.createDataFrame(texts, "row_key long, text string"), met, 80)
    known = spark.createDataFrame([(1, 0), (2, 0), (3, 0)], "a long, b long")
    found = {r.node: r.component for r in connected_components(known.union(links)).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 6: 0, 4: 4, 5: 4}


def test_benchmark_items_are_found_and_clean_documents_left(spark):
    rng = random.Random(3)
    items = [invented(rng, n) for n in (6, 15, 30, 58, 140)]
    texts = [invented(rng, 150) for _ in range(30)]
    for i, item in enumerate(items):
        texts[i][70:70] = item
    changed = list(items[3])
    changed[-1] = "changed"
    texts[10][20:20] = changed
    docs = spark.createDataFrame([(i, " ".join(t).upper(), 0, "") for i, t in enumerate(texts)] + [(90, None, 0, ""), (91, "", 0, "")], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, " ")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(5)} | {(10, 3)}
    assert decontamination.without_benchmark_items(docs, benchmark).count() == 32 - 6
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [1, 2000])
def test_changed_copies_of_items_listed_more_than_once_are_found(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "_ITEMS_AT_ONCE", at_once)
    item = invented(random.Random(7), 59)
    changed = [*item[:30], "changed", *item[31:]]
    docs = spark.createDataFrame([(1, " ".join(changed), 0, "")], DOCS)
    other = " ".join([*item[:55], *"this one ends differently".split()])
    items = spark.createDataFrame([(i, " ".join(item)) for i in range(3)] + [(3, other)], "item_id long, text string")
    found = {r.item_id: r.similarity for r in decontamination.benchmark_matches(docs, items).collect()}
    assert {0, 1, 2} <= set(found) and min(found.values()) >= 0.8


def test_tokens_agree_with_tiktoken_and_decode_to_the_text(spark, rows):
    import base64

    import tiktoken

    with open(byte_bpe.default_vocabulary(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*(r[1] for r in rows[:-4]), "  two  spaces ", "\n \n x\t y ", "it's <|endoftext|> 12 345!?", " lead"]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect():
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_archives_return_every_payload(spark):
    long = "made-up page " * 20
    pages = [(5, "http://a.b/x y", long), (2, None, long), (9, "http://a.b/\r\nX: y", long), (3, "u", "short"), (4, "u", "short"), (7, "u", None), (None, "u", "é")]
    path = work_path(spark, "t")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, file_bytes=600)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for number, _, html in pages:
        payload = (html or "").encode()
        assert (found[number].payload_bytes, found[number].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert found[number].refers_to == (2 if number in (5, 9) else None)


def test_url_rules_and_model(spark):
    urls = [f"http://s{i}.example.{'org' if i % 2 else 'com'}/{'fr' if i % 3 else 'de'}/{i}" for i in range(60)]
    cases = {
        "http://X.Example.ORG/es/1?a": ("example.org/es/", "block"), "http://example.org/es": ("org/", "allow"),
        "http://notexample.org/es/": ("org/", "allow"), "http://org": (None, None), "no scheme": (None, None), None: (None, None),
    }
    found = url_filter.judged_urls(spark.createDataFrame([(u, "clash") for u in [*urls, *cases]], "url string, host string")).collect()
    for row in found:
        if row.url in cases:
            rule, verdict = cases[row.url]
            assert row.rule == rule and row.verdict in ((verdict,) if verdict else ("allow", "block"))
    assert url_filter.judged_urls(spark.createDataFrame([("http://a.net/",)], "url string")).head().verdict == "allow"


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(60, 16)), 3, axis=0) + rng.normal(scale=0.12, size=(180, 16))
    vectors[5] = vectors[4]
    labels = [None if i % 29 == 0 else i // 60 for i in range(180)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, [1.0, 2.0], 1), (205, [], 1)]
    data = [(i, v.tolist(), lab) for i, (v, lab) in enumerate(zip(vectors, labels, strict=True))] + odd
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in range(180):
        near = [j for j in range(180) if j != i and labels[i] is not None and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93]
        assert found[i].n_links == len(near)
        assert all(found[j].component_id == found[i].component_id for j in near)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(200, 206))


@pytest.mark.parametrize(("block", "window"), [(1000, 500), (20, 500), (1000, 100)])
def test_close_vectors_are_found_where_all_point_one_way(spark, monkeypatch, block, window):
    monkeypatch.setattr(embedding_dedup, "_BLOCK", block)
    rng = np.random.default_rng(6)
    # Made-up vectors of one label: unrelated ones have a cosine of about 0.7, the pairs one of about 0.95.
    own = np.repeat(rng.normal(size=(2000, 64)), 2, axis=0) + rng.normal(scale=0.42, size=(4000, 64))
    unit = own * 0.6 / 8 + np.eye(64)[0]
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    data = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_vectors(data, window=window).collect()}
    close = (unit @ unit.T >= 0.93).sum(1) - 1
    assert (close > 0).sum() > 3000
    assert sum(found.values()) >= 0.98 * close.sum()


def test_close_vectors_are_found_beside_a_large_family(spark):
    rng = np.random.default_rng(8)
    # Made-up vectors of one label: a third are near copies of one, and one is so long that its square is infinite.
    pairs = np.repeat(rng.normal(size=(1000, 32)), 2, axis=0) + rng.normal(scale=0.15, size=(2000, 32))
    unit = np.vstack([pairs, rng.normal(size=32) + rng.normal(scale=0.1, size=(1000, 32))])
    data = [(i, v.tolist(), 1) for i, v in enumerate(unit)]
    data[0] = (0, (unit[0] * 1e200).tolist(), 1)
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"), window=50).collect()}
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93).sum(1) - 1
    assert found[0].n_links == close[0] == 1
    assert all(found[i].n_links == close[i] and found[i].component_id == 2000 for i in range(2000, 3000))
    assert sum(found[i].n_links for i in range(2000)) >= 0.98 * close[:2000].sum()


@pytest.mark.parametrize("rows", [[], [(1, None, 3), (2, [0.5, 1.0], None)]])
def test_vectors_that_link_with_nothing(spark, rows):
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, found)) == [(r[0], 0, r[0], True) for r in rows]


def test_classifiers_tell_held_out_rows_apart(spark):
    rng = random.Random(5)
    docs = []
    for i in range(600):
        words = invented(rng, 60)
        if i % 3 == 0:
            words[rng.randrange(60)] = "nastyword"  # made up for the test
        docs.append((i, " ".join(w.upper() + "!!" if i % 2 else w for w in words), 0, ""))
    docs += [(1000, None, 0, ""), (1001, "", 0, "")]
    frame = spark.createDataFrame(docs, DOCS)
    labels = spark.createDataFrame([(i, int(i % 2 == 0), int(i % 3 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    statistics = quality.statistics_table(frame)
    good = {r.doc_id: r.score for r in quality.scored(statistics, quality.fit_quality(statistics, labels)).collect()}
    weights = toxicity.train_toxicity(frame.join(labels, "doc_id"))
    toxic = {r.doc_id: r.score for r in toxicity.scored(frame, weights).collect()}
    assert np.mean([(good[i] >= 0.5) == (i % 2 == 0) for i in range(400, 600)]) > 0.95
    assert np.mean([(toxic[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600)]) > 0.95
    assert all(0 <= s[i] <= 1 for s in (good, toxic) for i in (1000, 1001))
    empty = quality.fit_quality(statistics, labels.limit(0))
    assert {r.score for r in quality.scored(statistics, empty).collect()} == {0.5}


@pytest.mark.parametrize("words", range(6))
def test_short_texts_crash_nothing(spark, words):
    """One row of a few words, with columns named like the operators' own."""
    text = " ".join(["word"] * words)
    docs = spark.createDataFrame([(1, text, "a", "b", "c")], "doc_id long, text string, _row string, _cuts string, __row string")
    items = spark.createDataFrame([(1, "another text of some words")], "item_id long, text string")
    stages = [ngram_join.without_near_duplicates, substring_dedup.without_repeated_passages, lambda d: decontamination.without_benchmark_items(d, items)]
    for stage in stages:
        assert list(map(tuple, stage(docs).collect())) == [(1, text, "a", "b", "c")]
    written = sharding.write_shards(docs, work_path(spark, "t"), 2)
    assert written.select("_row", "_cuts", "__row").first() == ("a", "b", "c")
    assert toxicity.scored(docs, {3: 1.0}).count() == 1
    assert byte_bpe.encode_texts(docs).first()["_row"] == "a"


def test_toxicity_weights_are_the_mean_of_equal_parts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(invented(rng, 8)) + (" curse" if i % 3 == 0 else " praise"), int(i % 3 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        found = []
        for partitions in ("3", "211"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(toxicity.train_toxicity(labelled, parts=2))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == pytest.approx(found[1])
    one = toxicity.train_toxicity(labelled, parts=1)
    heaviest = max(one, key=lambda f: abs(one[f]))
    assert found[0][heaviest] == pytest.approx(one[heaviest], rel=0.4)
