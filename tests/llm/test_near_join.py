"""The similarity join against a comparison of all pairs."""

import random

import pyarrow.parquet as pq
import pytest

from tillroll import storage
from tillroll.llm import near_join


def all_pairs(rows: list[tuple[int, str]], width: int, percent: int) -> dict[int, int]:
    """The smallest id that each text reaches over links, by comparing every pair."""
    words = {i: text.lower().split() for i, text in rows}
    sets = {i: {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} for i, w in words.items()}
    lowest = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            break
    return lowest


@pytest.mark.parametrize("few", [20, 1000])
def test_crowded_texts_and_widespread_passages(spark, monkeypatch, few):
    """Made-up texts: one text edited more and less, and one passage inside otherwise different texts."""
    monkeypatch.setattr(near_join, "FEW", few)
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    base, passage = [word() for _ in range(120)], [word() for _ in range(60)]
    texts = []
    for n in range(150):
        edited = list(base)
        for _ in range(n % 12):
            edited[rng.randrange(len(edited))] = word()
        texts += [edited, passage + [word() for _ in range(n % 25)], [word() for _ in range(rng.randrange(1, 9))]]
    for text in rng.sample(texts, 40):
        texts.append([*text, word()])
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for width, percent in ((4, 85), (5, 80), (2, 60)):
        found = near_join.link_documents(docs, width, percent).collect()
        assert {r.doc_id: r.component_id for r in found} == all_pairs(rows, width, percent)


def test_sets_are_removed_after_use(spark, tmp_path, monkeypatch):
    """Made-up texts. The sets take as much room as the texts, and the result outlives them."""
    folder = lambda session, name: f"{tmp_path}/{name}/{len(list(tmp_path.rglob('*')))}"
    for module in (storage, near_join):
        monkeypatch.setattr(module, "work_dir", folder)
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"{text} more"), (4, "other words")], "doc_id long, text string")
    found = near_join.link_documents(docs)
    left = list(tmp_path.rglob("*.parquet"))
    assert left and not [p for p in left if "keys" in pq.read_schema(p).names]
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 1, 4: 4}
