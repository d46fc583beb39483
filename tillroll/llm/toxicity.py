"""Toxic words and documents, found with a linear-chain conditional random field.

The field tags each word as toxic or not, from the word, its first letters and the tags around
it. It learns from labelled tokens. Where only whole documents are labelled, words are labelled
first: a word is toxic if it, or what it begins with, stands behind many different words in
toxic documents and hardly any in clean ones. Counting what stands before, not how often it
occurs, keeps copied documents from making all their words look toxic.

Forward-backward gives each word's probability of being toxic. The stretches of the text with
most toxic words give the document's score. The more stretches a text has, the likelier one looks
toxic by accident, so its odds are divided by their number: the score doesn't rise with the length
of a text. Words over one half are its offending spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.worker import text_slices
from tillroll.runtime import ship_package_code

#: Words are handled in runs of so many, in step for all runs. What lies before and after a run is carried into it.
RUN = 64
KEPT_WORDS = 500_000
#: A document is judged by its worst stretches of so many words.
STRETCHES = (32, 256)
WORD = re.compile(r"\S+")


def word_features(word: str) -> list[str]:
    """The word in lower case without marks around it, and its first three to six letters."""
    plain = word.lower().strip(".,;:!?\"'()[]*#$%&|<>-_")
    return [f"={plain}", *(plain[:n] for n in range(3, 7) if len(plain) > n)] if plain else []


def in_runs(values: np.ndarray, lengths: np.ndarray, fill: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts' values as rows of ``RUN``, padded with ``fill``: the rows, and each value's row and column."""
    runs = -(-lengths // RUN)
    starts = np.cumsum(lengths) - lengths
    within = np.arange(len(values)) - np.repeat(starts, lengths)
    row = np.repeat(np.cumsum(runs) - runs, lengths) + within // RUN
    out = np.full((int(runs.sum()), RUN), fill)
    out[row, within % RUN] = values
    return out, row, within % RUN


def messages(emissions: np.ndarray, moves: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the rest of its text says about the tags at the start and at the end of each row.

    ``runs`` has the number of rows of each text, in order. Each row is summed up as a matrix from
    the tags before it to those of its last word; these are then multiplied along all texts in step.
    """
    rows, size = emissions.shape
    odds, move = np.exp(np.clip(emissions, -30, 30)), np.exp(moves)
    through = np.repeat(np.eye(2)[:, :, None], rows, axis=2)
    for t in range(size):
        if t:
            through = np.stack([move[0, b] * through[0] + move[1, b] * through[1] for b in (0, 1)])
        through[1] *= odds[:, t]
        through /= through.sum(axis=(0, 1))
    before, behind = np.ones((2, rows)), np.ones((2, rows))
    longest = np.argsort(-runs, kind="stable")
    first, counts = (np.cumsum(runs) - runs)[longest], runs[longest]
    for k in range(1, int(runs.max(initial=0))):
        many = np.searchsorted(-counts, -k)  # texts with more than k rows
        at = first[:many] + k
        now = move.T @ (through[:, :, at - 1] * before[:, at - 1]).sum(axis=1)
        before[:, at] = now / now.sum(axis=0)
        at = first[:many] + counts[:many] - k
        now = move @ (through[:, :, at] * behind[:, None, at]).sum(axis=0)
        behind[:, at - 1] = now / now.sum(axis=0)
    return before, behind


def marginals(
    emissions: np.ndarray, moves: np.ndarray, before: np.ndarray | float = 1.0, behind: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of words, in step for all rows.

    ``emissions`` are log-odds of a toxic tag, ``moves[a, b]`` the weight of tag b after a.
    ``before`` and ``behind`` weigh the tags of each row's first and last word, as ``messages``
    gives them; without them a row is a whole text. Returns each word's probability of being
    toxic and the expected number of each move.
    """
    rows, size = emissions.shape
    odds, move = np.exp(np.clip(emissions, -30, 30)), np.exp(moves)
    ahead = np.empty((size, 2, rows))
    now = np.stack([np.ones(rows), odds[:, 0]]) * before
    ahead[0] = now / now.sum(axis=0)
    for t in range(1, size):
        now = move.T @ ahead[t - 1]
        now[1] *= odds[:, t]
        ahead[t] = now / now.sum(axis=0)
    toxic, moved = np.empty((size, rows)), np.zeros((2, 2))
    behind = np.ones((2, rows)) * behind
    for t in range(size - 1, -1, -1):
        both = ahead[t] * behind
        toxic[t] = both[1] / both.sum(axis=0)
        if t:
            reach = behind * np.stack([np.ones(rows), odds[:, t]])
            back = move @ reach
            total = (ahead[t - 1] * back).sum(axis=0)
            moved += move * ((ahead[t - 1] / total) @ reach.T)
            behind = back / back.sum(axis=0)
    return toxic.T, moved


def worst_stretches(probability: np.ndarray) -> list[float]:
    """What a text's score is made of, to be weighed and summed up.

    A 1, the most toxic words expected in any stretch of each of the ``STRETCHES``, and less for
    the number of stretches, all but the first as logarithms.
    """
    total = np.concatenate([np.zeros(1), np.cumsum(probability)])
    most = [(total[size:] - total[:-size]).max() if size < len(total) else total[-1] for size in STRETCHES]
    return [1.0, *np.log1p(most), -np.log(max(len(probability) / STRETCHES[-1], 1))]


@dataclass
class ToxicityModel:
    """Weights of features and moves, and of the document score (see ``worst_stretches``)."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    document: np.ndarray
    words: dict[str, float] = field(default_factory=dict)

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))

    def tag(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each word's probability of being toxic, for every text."""
        split = [(t or "").split() for t in texts]
        new = set().union(*split).difference(self.words)
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            new = set().union(*split)
        self.words.update((w, self.emission(w)) for w in new)
        lengths = np.array([len(w) for w in split], np.int64)
        if not lengths.sum():
            return [np.zeros(0)] * len(texts)
        values = np.fromiter((e for words in split for e in map(self.words.__getitem__, words)), float, int(lengths.sum()))
        rows, row, column = in_runs(values, lengths, -30.0)
        probability = marginals(rows, self.moves, *messages(rows, self.moves, -(-lengths // RUN)))[0]
        return np.split(probability[row, column], np.cumsum(lengths)[:-1])

    def score(self, tagged: list[np.ndarray]) -> np.ndarray:
        """Document scores from 0 to 1; a text without words gets that of a clean one."""
        seen = np.array([worst_stretches(p) for p in tagged]).reshape(-1, len(self.document))
        return 1 / (1 + np.exp(-np.clip(seen @ self.document, -30, 30)))


def _neighbours(tokens: np.ndarray, previous: np.ndarray, of_word: np.ndarray, of_feature: np.ndarray, size: int) -> np.ndarray:
    """For each feature, before how many different words the words with it stand.

    ``of_word`` (ascending) and ``of_feature`` list the features of each word.
    """
    word, before = np.divmod(np.unique(tokens * (1 << 32) + previous), 1 << 32)
    first, last = np.searchsorted(of_word, word), np.searchsorted(of_word, word, side="right")
    count = last - first
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    feature = of_feature[np.repeat(first, count) + within]
    return np.bincount(np.unique(feature * (1 << 32) + np.repeat(before, count)) >> 32, minlength=size)


def train(texts: list[str], toxic: list[bool], steps: int = 120, least: int = 6, ratio: float = 20.0) -> ToxicityModel:
    """Fit the field to words labelled from ``toxic`` documents, and the score to the documents.

    A word is labelled toxic if one of its features follows at least ``least`` different words
    in toxic documents, and ``ratio`` times as many as in clean ones. Without both toxic and
    clean documents every score is the share of toxic ones.
    """
    rate = float(np.mean(toxic)) if len(toxic) else 0.0
    if rate in (0.0, 1.0):
        odds = np.log((rate + 1e-6) / (1 - rate + 1e-6))
        return ToxicityModel({}, -10.0, np.zeros((2, 2)), np.array([odds, 0.0, 0.0, 0.0]))
    words: dict[str, int] = {}
    coded = [np.array([words.setdefault(w, len(words)) for w in t.split()], np.int64) for t in texts]
    lengths, tokens = np.array([len(c) for c in coded], np.int64), np.concatenate(coded)
    previous = np.concatenate([np.append(len(words), c[:-1]) for c in coded if len(c)])
    number: dict[str, int] = {}
    pairs = [(i, number.setdefault(f, len(number))) for w, i in words.items() for f in word_features(w)]
    of_word, of_feature = np.array(pairs, np.int64).reshape(-1, 2).T
    del pairs, coded
    bad = np.repeat(np.array(toxic, bool), lengths)
    clean_count, bad_count = (_neighbours(tokens[m], previous[m], of_word, of_feature, len(number)) for m in (~bad, bad))
    odds = (bad_count + 0.5) / (clean_count * rate / (1 - rate) + 0.5)
    marks, known = (bad_count >= least) & (odds >= ratio), bad_count >= least
    marked = np.bincount(of_word, marks[of_feature], minlength=len(words)) > 0
    names = [f for f, i in number.items() if known[i]]
    of_word, of_feature = of_word[known[of_feature]], (np.cumsum(known) - 1)[of_feature[known[of_feature]]]
    number = {f: i for i, f in enumerate(names)}

    truth, row, column = in_runs((marked[tokens] & bad).astype(float), lengths, 0.0)
    useful = truth.any(axis=1) | (np.arange(len(truth)) % 10 == 0)
    inside = useful[row]
    place, tokens = (np.cumsum(useful)[row[inside]] - 1, column[inside]), tokens[inside]
    truth = truth[useful]
    tags = truth.astype(int)
    moved = np.bincount((tags[:, :-1] * 2 + tags[:, 1:]).ravel(), minlength=4).reshape(2, 2)

    theta = np.concatenate([np.zeros(len(number)), [-3.0], np.zeros(4)])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        by_word = np.bincount(of_word, theta[:-5][of_feature], minlength=len(words)) + theta[-5]
        emissions = np.full(truth.shape, -30.0)
        emissions[place] = by_word[tokens]
        guess, moves = marginals(emissions, theta[-4:].reshape(2, 2))
        gap = np.bincount(tokens, (guess - truth)[place], minlength=len(words))
        slope = np.concatenate(
            [np.bincount(of_feature, gap[of_word], minlength=len(number)), [gap.sum()], (moves - moved).ravel()]
        )
        slope = slope / len(truth) + 1e-5 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = {f: float(theta[i]) for f, i in number.items()}
    model = ToxicityModel(weights, float(theta[-5]), theta[-4:].reshape(2, 2).copy(), np.array([0.0, 0.0, 0.0, 1.0]))

    tagged = [p for i in range(0, len(texts), 500) for p in model.tag(texts[i : i + 500])]
    seen = np.array([worst_stretches(p) for p in tagged])
    learned = slice(3)  # the number of stretches has a fixed weight
    for _ in range(30):  # Newton's method for a logistic score
        p = 1 / (1 + np.exp(-np.clip(seen @ model.document, -30, 30)))
        curve = (seen[:, learned].T * (p * (1 - p))) @ seen[:, learned] + 1e-2 * np.eye(3)
        slope = seen[:, learned].T @ (np.array(toxic) - p) - 1e-2 * model.document[learned]
        model.document[learned] += np.linalg.solve(curve, slope)
    model.words.clear()
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> ToxicityModel:
    """Train on the ``text`` of labelled ``docs``: at most ``sample`` labels, half of each kind.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). They are chosen by a hash of the id, so the
    same tables give the same model. Rows with a null text, id or label are left out.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    half = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for k in (0, 1)]
    chosen = F.broadcast(half[0].unionAll(half[1]))  # at most ``sample`` rows
    rows = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").dropDuplicates(["doc_id"])
    found = rows.select("doc_id", "text", "toxic").collect()
    found.sort(key=lambda r: r.doc_id)
    return train([r.text for r in found], [bool(r.toxic) for r in found])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``score``, ``predicted`` and ``spans``.

    ``predicted`` is 1 for a score of 0.5 or more. ``spans`` has the places of toxic words in
    the text, from ``start`` to before ``stop``. Null and empty texts count as clean. Other
    columns are ignored.
    """
    ship_package_code()
    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1), 1 << 22):
                texts = batch.column(1)[start:stop].to_pylist()
                tagged = model.tag(texts)
                scores = model.score(tagged)
                spans = [
                    [m.span() for i, m in enumerate(WORD.finditer(text)) if p[i] > 0.5] if len(p) and p.max() > 0.5 else []
                    for text, p in zip(texts, tagged, strict=True)
                ]
                spans = [[{"start": a, "stop": b} for a, b in s] for s in spans]
                columns = [batch.column(0)[start:stop], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(spans, span)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "spans"])

    schema = "doc_id long, score double, predicted int, spans array<struct<start:int,stop:int>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` (``text``, any others) that score under 0.5, unchanged.

    Each row is judged by its own text, so rows without an id or with the same one don't affect each other.
    """
    ship_package_code()
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(place), 1 << 22):
                part = batch.slice(start, stop - start)
                yield part.filter(pa.array(model.score(model.tag(part.column(place).to_pylist())) < 0.5))

    return docs.mapInArrow(run, docs.schema)
