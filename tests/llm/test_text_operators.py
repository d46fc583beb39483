"""Small cases, made up for these tests, with odd rows among them."""

import os

import numpy as np
import pytest

from tillroll.llm import chat, decontaminate, near_join, packing, quality, shards, token_counts, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, row_number int"
WORDS = [f"w{i}" for i in range(60)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", 1) for i, t in texts], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutation_hits_every_place_once(size):
    assert sorted(shards.permute(np.arange(size), size, 5)) == list(range(size))


def test_plan_holds_every_piece():
    histogram = np.bincount(np.random.default_rng(0).integers(1, 65, 5000), minlength=65)
    held = np.zeros(65, int)
    for kind, times in packing.plan_sequences(histogram):
        assert sum(kind) <= 64
        np.add.at(held, list(kind), times)
    assert (held == histogram).all()


def test_planes_are_undone():
    ids = np.array([0, 1, 255, 256, 70000, 2**32 - 1], np.uint32)
    assert (token_files.unpack_planes(token_files.pack_planes(ids), len(ids)) == ids).all()


def test_long_texts_count_like_whole_ones():
    model = token_counts.load_pieces(tokenizer("piece_bpe_32k.model"))
    for text in ("größer  a\n b " * 300, "x" * 3000, "ab cd " * 500, "🙂 " * 400):
        assert token_counts.count_long(model, text, 200, 4) == len(model.encode(text))


def test_token_files_round_trip(spark, tmp_path):
    path = str(tmp_path / "ids")
    docs = table(spark, [(5, "a b"), (None, None), (2, ""), (5, "a b")])
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"), 2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 1), (2, 1, 1), (5, 2, 3), (5, 5, 3)]


def test_near_copies_are_grouped(spark):
    base = " ".join(WORDS)
    rows = [(9, base), (4, base.upper()), (7, " ".join([*WORDS[:-1], "other"])), (1, "short"), (3, None), (2, " ")]
    found = {r.doc_id: r.component_id for r in near_join.link_documents(table(spark, rows)).collect()}
    assert found == {9: 4, 4: 4, 7: 4, 1: 1, 3: 3, 2: 2}


def test_benchmark_items_are_found(spark):
    item = " ".join(WORDS[:20])
    docs = table(spark, [(1, f"before it, {item.upper()}! and after"), (2, "clean text"), (3, None), (None, item)])
    benchmark = spark.createDataFrame([(8, item), (9, None), (7, "")], "item_id long, text string")
    found = decontaminate.find_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 8), (None, 8)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {2, 3}


def test_quality_counts_and_columns(spark):
    docs = table(spark, [(1, " ".join(WORDS)), (2, "again " * 50), (3, None), (4, "a\nb\na $#")])
    counts = {r.doc_id: r.c for r in quality.count_words(docs, "c").collect()}
    assert (counts[2].n_words, counts[2].n_repeat_words, counts[3].n_words) == (50, 50, 0)
    assert (counts[4].n_dup_lines, counts[4].n_symbols) == (0, 2)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def test_small_groups_have_ranges_of_their_own(spark):
    texts = {"short": " ".join(WORDS), "long": " ".join(f"lengthy{w}" for w in WORDS)}
    docs = spark.createDataFrame([(t, "en", s) for s, t in texts.items() for _ in range(30)], "text string, lang string, source string")
    high = {r.source: r.high_word_length for r in quality.group_ranges(quality.count_words(docs, "c"), "c").collect()}
    assert high["short"] < high["long"]


def test_toxic_words_are_tagged():
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS, 40)) for _ in range(200)]
    toxic = [i % 2 == 0 for i in range(200)]
    texts = [t.replace(" ", " badword ", 2) if x else t for t, x in zip(texts, toxic, strict=True)]
    model = toxicity.train(texts, toxic)
    scores = model.score(model.tag(["w1 w2 badword w3 badword", "w1 w2 w3", "", None]))
    assert scores[0] > 0.5 and max(scores[1:]) < 0.5


def test_long_texts_are_tagged_as_a_whole():
    rng = np.random.default_rng(4)
    weights = {f"=w{i}": float(w) for i, w in enumerate(rng.normal(0, 2, 60))}
    model = toxicity.ToxicityModel(weights, -0.5, np.array([[1.0, -1.5], [-1.0, 2.0]]), np.zeros(3))
    texts = [list(rng.choice(WORDS, n * toxicity.RUN)) for n in (3, 1, 7, 2)]
    for words, found in zip(texts, model.tag([" ".join(t) for t in texts]), strict=True):
        whole = toxicity.marginals(np.array([[model.emission(w) for w in words]]), model.moves)[0][0]
        assert np.allclose(found, whole)


def test_blank_transcripts_have_no_turns():
    even = chat.RoleModel(*(np.ones(s) for s in (6, (6, 6), (6, 5), (6, 4))))
    assert even.turns(None) == even.turns(" \n") == []
    assert "".join(t for _, t in even.turns("some\nlines")).replace("\n", "") == "somelines"


def test_toxicity_scores_do_not_rise_with_length():
    # Made up for the test: "slur" and words that begin with it are toxic, and rare in clean texts.
    rng = np.random.default_rng(5)
    texts = [list(rng.choice(WORDS, rng.integers(30, 400))) for _ in range(400)]
    for i, words in enumerate(texts):
        for at in range(0, len(words), 25) if i % 4 == 0 else ():
            words[at] = f"slur{rng.integers(9)}"
    model = toxicity.train([" ".join(t) for t in texts], [i % 4 == 0 for i in range(400)])
    score = lambda words: model.score(model.tag([" ".join(words)]))[0]
    for size in (100, 10_000, 100_000):
        clean = list(rng.choice([*WORDS, "new", "other"], size))
        assert score(clean) < 0.1
        assert abs(score([*clean, "unknown"]) - score(clean)) < 0.01
        if size > 1000:  # a stray word now and then
            clean[::8000] = ["slur1"] * len(clean[::8000])
            assert score(clean) < 0.5
    spread = list(rng.choice(WORDS, 100_000))
    spread[::25] = ["slur2"] * 4000
    assert score(spread) > 0.5
