"""Near duplicates, benchmark items, quality and language on small made-up tables."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import near_duplicates
from starforge.llm.contamination import EDITS, ItemIndex, drop_contaminated, edit_end, find_items
from starforge.llm.dart_minhash import dart_signatures
from starforge.llm.language import fit_languages, identify_language
from starforge.llm.near_duplicates import keep_one, near_duplicate_classes
from starforge.llm.quality import fit_quality, keep_good, score_quality
from starforge.llm.texts import mix

SCHEMA = "doc_id long, text string, node string, key string, score double"


def prose(seed, n, words="river stone cloud paper window garden letter engine silver morning".split()):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + draw.choice(["", "s", "ed", "ing", str(draw.randrange(50))]) for _ in range(n))


def table(spark, texts):
    """Rows with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "n", "k", 0.5) for i, t in texts], SCHEMA)


def jaccard(a, b):
    a, b = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split()))
    return len(a & b) / len(a | b)


def test_signatures_estimate_weighted_similarity():
    elements = mix(np.arange(300, dtype=np.uint64))
    a, b = np.r_[np.full(200, 2.0), np.full(100, 0.5)], np.r_[np.full(100, 1.0), np.full(200, 3.0)]
    both = dart_signatures(np.repeat([0, 1], 300), np.r_[elements, elements], np.r_[a, b], 3, 2000)
    assert abs((both[0] == both[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04
    assert not both[2].any()


def test_near_duplicate_classes_equal_brute_force(spark):
    texts = [(i, prose(i, 120)) for i in range(12)]
    for i, (_, text) in enumerate(list(texts[:6])):
        words = text.split()
        for copy in range(i + 1):  # some stay over the threshold, some fall under it
            for at in random.Random(i * 9 + copy).sample(range(120), copy):
                words[at] = "changed"
            texts.append((100 + 10 * i + copy, " ".join(words)))
    texts += [(500, None), (501, ""), (502, "one two"), (503, "one two"), (None, texts[3][1]), (3, texts[3][1])]
    found = near_duplicate_classes(table(spark, texts)).collect()
    assert len(found) == len(texts)
    label = list(range(len(texts)))
    for i, (_, a) in enumerate(texts):
        for j in range(i):
            b = texts[j][1]
            if (a or "") == (b or "") or (a and b and jaccard(a, b) >= 0.8):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    keys = {}
    for (key, _), x in zip(texts, label):
        keys.setdefault(x, []).append(key)
    expected = sorted((str(key), min(k for k in keys[x] if k is not None)) for (key, _), x in zip(texts, label))
    assert sorted((str(r.doc_id), r.class_id) for r in found) == expected
    kept = keep_one(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "node", "key", "score"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in expected})


@pytest.mark.parametrize("weight", [400_000, 60_000])
def test_classes_of_a_large_group_without_its_original(spark, monkeypatch, weight):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", weight)
    original, draw, texts = prose(7, 200).split(), random.Random(4), []
    for i in range(600):
        words = list(original)
        for at in draw.sample(range(200), draw.choice([2, 3, 3, 4, 4])):
            words[at] = f"changed{draw.randrange(10**6)}"
        texts.append((i, " ".join(words)))
    sets = [{tuple(w[i : i + 5]) for i in range(196)} for w in (t.split() for _, t in texts)]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert len(set(label)) > 5
    assert sorted(map(tuple, near_duplicate_classes(table(spark, texts)).collect())) == list(enumerate(label))


def test_edit_distance_of_best_stretch():
    def slow(pattern, text):
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            before, row = row, [i] + [0] * len(text)
            for j, t in enumerate(text, 1):
                row[j] = min(before[j - 1] + (p != t), before[j] + 1, row[j - 1] + 1)
        return min(row), row.index(min(row))

    draw = random.Random(2)
    for _ in range(300):
        pattern, text = ("".join(draw.choice("abc") for _ in range(draw.randrange(low, 14))) for low in (1, 0))
        assert edit_end(pattern, text) == slow(pattern, text)


def test_benchmark_items_are_found_when_edited(spark):
    items = [(i, prose(1000 + i, 30)) for i in range(20)]
    benchmark = spark.createDataFrame([*items, (99, None), (98, " ")], "item_id long, text string")
    draw, docs = random.Random(1), []
    for i, text in items:
        letters = list(text)
        for _ in range(i % 5 * len(text) // 100):
            letters[draw.randrange(len(letters))] = draw.choice("abcdef é")
        docs.append((i, prose(i, 40) + " é " + "".join(letters) + " " + prose(i + 50, 40)))
    clean = [(100 + i, prose(5000 + i, 100)) for i in range(20)] + [(200, None), (201, "")]
    docs_table = table(spark, docs + clean + [docs[0]])
    found = find_items(docs_table, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted([(i, i) for i, _ in items] + [(0, 0)])
    for r in found:
        assert edit_end(dict(items)[r.item_id], dict(docs)[r.doc_id][r.start : r.end])[0] == r.edits <= EDITS * len(dict(items)[r.item_id])
    assert sorted(r.doc_id for r in drop_contaminated(docs_table, benchmark).collect()) == [i for i, _ in clean]
    assert find_items(docs_table, benchmark.limit(0)).count() == 0


def test_benchmark_search_reaches_its_recall():
    items = [(i, prose(i, 35)) for i in range(150)]
    draw, texts = random.Random(8), []
    for _, text in items:
        letters = list(text)
        for _ in range(int(0.08 * len(text))):
            letters[draw.randrange(len(letters))] = draw.choice("xyz")
        texts.append("before it " + "".join(letters))
    hits = {hit[0] for hit in ItemIndex(items).matches(pa.array(texts))}
    assert len(hits) >= 0.97 * len(items)


@pytest.mark.parametrize("size", [12, 60, 1500])
def test_benchmark_search_needs_no_spaces(size):
    def unspaced(seed, n):
        draw = random.Random(seed)
        return "".join(chr(0x4E00 + int(3000 * draw.random() ** 2)) for _ in range(n))

    items, draw = [(i, unspaced(i, size)) for i in range(60)], random.Random(8)
    for share in (0, 0.08):
        texts = []
        for i, text in items:
            letters = list(text)
            for at in draw.sample(range(size), int(share * size)):
                letters[at] = draw.choice(["", "x", letters[at] + "y"])
            texts.append(unspaced(100 + i, 40) + "".join(letters) + unspaced(200 + i, 40))
        found = [hit[:2] for hit in ItemIndex(items).matches(pa.array(texts))]
        assert all(text == item for text, item in found) and len(found) >= (0.95 if share else 1) * len(items)


def test_benchmark_items_of_any_length():
    names = [f"{w:x}" for w in mix(np.arange(5000, dtype=np.uint64)).tolist()]
    items = [(0, prose(3, 20_000, names)), (1, "köln"), (2, "")]
    texts = pa.array(["é " + items[0][1] + " and more", "in köln", "", None, "kölm"])
    length = len(items[0][1])
    assert sorted(ItemIndex(items).matches(texts)) == [(0, 0, 2, 2 + length, 0), (1, 1, 3, 7, 0)]


def test_quality_separates_held_out_texts(spark):
    # Made up: good prose, and the same with marks after every word.
    docs = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "%%% ")) for i in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality(table(spark, docs), labels)
    scores = {r.doc_id: r.score for r in score_quality(table(spark, docs), model).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]
    assert np.mean([(scores[i] > 0.5) == bool(i % 2) for i in range(200, 400)]) > 0.97
    assert {r.doc_id for r in keep_good(table(spark, docs[200:400]), model).collect()} >= {i for i in range(200, 400) if scores[i] >= 0.5}
    plain = fit_quality(table(spark, []), labels)
    assert score_quality(table(spark, docs[:3]), plain).count() == 3


def test_language_of_held_out_texts(spark):
    words = {"en": "the and of this with that from have".split(), "fr": "le la des une avec pour dans être".split(), "xx": "кот дом мир лес".split()}
    docs = [(i, prose(i, 20, words[lang]), lang) for i, lang in enumerate(list(words) * 60)]
    odd = [(900, None, None), (901, "12 !!", "en"), (902, "", "fr")]
    rows = spark.createDataFrame(docs[:90] + odd, "doc_id long, text string, lang string")
    model = fit_languages(rows)
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(docs[90:] + odd, rows.schema), model).collect()}
    assert all(found[i].nearest == lang and 0 < found[i].score <= 1 for i, _, lang in docs[90:])
    assert {found[i].nearest for i in (900, 901, 902)} == {"und"}
    assert identify_language(rows, fit_languages(rows.limit(0))).where("nearest != 'und'").isEmpty()


@pytest.mark.parametrize("operator", [near_duplicate_classes, keep_one])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0
