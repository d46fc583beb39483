"""Spelling variants against a comparison of all pairs of words."""

import random

from tillroll.llm import spelling


def apart(a: str, b: str) -> bool:
    """One edit, by trying all deletions and replacements."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_groups_equal_all_pairs(spark, monkeypatch):
    """Made-up words; blocks are cut into small parts, so that pairs across parts occur."""
    monkeypatch.setattr(spelling, "PART", 20)
    rng = random.Random(3)
    counts = {}
    for _ in range(60):
        base = "".join(rng.choice("abeé") for _ in range(rng.randrange(7, 11)))
        counts[base] = rng.choice((100, 1000, 10_000))
        for _ in range(8):
            at, letter = rng.randrange(len(base)), rng.choice("abeé")
            for variant in (base[:at] + base[at + 1 :], base[:at] + letter + base[at:], base[:at] + letter + base[at + 1 :]):
                counts.setdefault(variant, rng.choice((1, 3, 20, 200)))
    found = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(found) == set(counts)
    near = {w: [x for x in counts if apart(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    for word, r in found.items():
        root = word
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[word], root, counts[word], len(near[word]), counts.get(form[word]))


def test_words_are_counted_in_whole_texts(spark):
    """Made-up texts with nulls, letter case, other alphabets and one word of a million letters."""
    rows = [("Straßen-BAHNHOF bahnhof", 1), (None, 2), ("", 3), ("ÉCLAIRS Éclairs éclairs short", 4), ("z" * 10**6, 5), ("z" * 10**6, 5)]
    docs = spark.createDataFrame(rows, "text string, word int")
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {"bahnhof": 2, "Éclairs": 2, "z" * 10**6: 2}


def test_no_words(spark):
    assert spelling.group_variants(spelling.count_words(spark.createDataFrame([], "text string"))).collect() == []
