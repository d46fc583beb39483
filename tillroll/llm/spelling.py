"""Groups words with their spelling variants: words one letter away from a far more frequent one.

Words that differ by one inserted, deleted or replaced letter agree in their first or in their
second half, so only words with such a half in common, and of equal or neighbouring lengths, are
put into one block. Within blocks, products of letter-count matrices give the squared distances of
all counts at once: one edit changes them by two at most. The few pairs left are then compared
letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.worker import text_slices
from tillroll.runtime import ship_package_code
from tillroll.storage import stage

#: Words of a large block that are compared with so many others at once.
PART = 1024
#: Small blocks are put together until they have so many words.
BATCH = 512
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 1 << 20
#: Letters with a column of their own in the count matrices: a to z and U+00C0 to U+00FF.
_COLUMN = np.zeros(256, np.intp)
_COLUMN[97:123] = np.arange(26)
_COLUMN[192:] = np.arange(26, 90)


def count_words(docs: DataFrame, least_letters: int = 7, least_times: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences in the column ``text``, of long and repeated enough words.

    Words are unbroken runs of the letters A to Z, a to z and U+00C0 to U+00FF, with only A to Z
    put in lower case. A null text has none.
    """
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: Counter = Counter()
        for batch in batches:
            for start, stop in text_slices(batch.column(0), 1 << 22):
                for text in pc.ascii_lower(batch.column(0)[start:stop]).to_pylist():
                    times.update(runs.findall(text or ""))
                if len(times) > COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(times), "n": list(times.values())})
                    times.clear()
        yield pa.RecordBatch.from_arrays([pa.array(times, pa.string()), pa.array(times.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def one_edit_apart(short: str, long: str) -> bool:
    """Whether one replaced letter, or one inserted into ``short``, makes it ``long``."""
    at = next((i for i, (a, b) in enumerate(zip(short, long, strict=False)) if a != b), len(short))
    return short != long and short[at + (len(short) == len(long)) :] == long[at + 1 :]


def _letter_counts(words: list[str]) -> np.ndarray:
    sizes = np.fromiter(map(len, words), np.intp, len(words))
    letters = _COLUMN[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    cells = np.repeat(np.arange(len(words)) * 90, sizes) + letters
    return np.bincount(cells, minlength=len(words) * 90).reshape(-1, 90).astype(np.float64)


def near_pairs(rows: list[tuple], blocks: list[int]) -> Iterator[tuple]:
    """The two rows of each pair of words one edit apart within a block, the shorter word first.

    Rows are (block, word, n, longer, part). Words marked ``longer`` meet only words that aren't.
    """
    words = [row[1] for row in rows]
    counts = _letter_counts(words)
    squares = np.einsum("ij,ij->i", counts, counts)
    distances = squares[:, None] + squares - 2 * (counts @ counts.T)
    block, longer, part = (np.array(x) for x in (blocks, [row[3] for row in rows], [row[4] for row in rows]))
    close = (distances <= 2) & (block[:, None] == block) & ~longer[:, None]
    close &= longer | np.triu(np.ones_like(close), 1)
    for a, b in np.argwhere(close).tolist():
        own_part = rows[a][0].endswith("=")
        if (own_part or part[a] != part[b]) and one_edit_apart(words[a], words[b]):
            half = len(words[a]) // 2
            # A word with a doubled letter can agree in both halves; the block of the first one counts.
            if rows[a][0][0] == "<" or words[a][:half] != words[b][:half]:
                yield rows[a], rows[b]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``n``) one inserted, deleted or replaced letter apart.

    Each pair is returned in both directions, as ``word``, ``near`` and ``near_n``.
    """
    ship_package_code()

    def blocks(length: F.Column, longer: bool) -> list[F.Column]:
        half = F.floor(length / 2).cast("int")
        first = F.concat(F.lit("<"), length, F.lit(":"), F.substring("word", F.lit(1), half))
        second = F.concat(F.lit(">"), length, F.lit(":"), F.right("word", length - half))
        return [F.struct(key.alias("key"), F.lit(longer).alias("longer")) for key in (first, second)]

    length = F.length("word")
    keys = F.array(*blocks(length, False), *blocks(length - 1, True))
    posted = stage(words.select("word", "n", F.explode(keys).alias("k")).select("k.*", "word", "n"), "word-blocks")
    large = stage(posted.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > PART), "large-blocks")

    # A large block becomes one block for each pair of its parts, so no task gets all of it.
    parts = F.coalesce(F.ceil(F.col("size") / PART), F.lit(1))
    own = F.pmod(F.xxhash64("word"), parts)
    cut = posted.join(large, "key", "left").withColumn("parts", parts).withColumn("part", own)
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.concat_ws(",", F.least("part", "other"), F.greatest("part", "other"))
    name = F.concat("key", F.lit("/"), pair, F.when(F.col("part") == F.col("other"), "=").otherwise("+"))
    blocked = cut.select(name.alias("block"), "word", "n", "longer", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        together: list[tuple] = []
        numbers: list[int] = []
        for number, (_, block) in enumerate(groupby(rows, key=itemgetter(0))):
            block = list(block)
            if len(block) > 1:
                together += block
                numbers += [number] * len(block)
            if len(together) >= BATCH:
                yield found(together, numbers)
                together, numbers = [], []
        if together:
            yield found(together, numbers)

    def found(rows: list[tuple], numbers: list[int]) -> pa.RecordBatch:
        pairs = list(near_pairs(rows, numbers))
        both = [(a[1], b[1], b[2]) for a, b in (*pairs, *((b, a) for a, b in pairs))]
        columns = zip(*both, strict=True) if both else ((), (), ())
        types = (pa.string(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "near", "near_n"])

    spread = blocked.repartition("block").sortWithinPartitions("block")
    return spread.mapInArrow(compare, "word string, near string, near_n long")


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """The usual form of each of ``words`` (distinct ``word``, ``n``) that looks like a misspelling.

    Words are near if one inserted, deleted or replaced letter makes one the other. The form of a
    word is its most frequent near word, the first in code-point order among equals, if that is at
    least ``factor`` times as frequent (2 or more). ``root`` is where one gets by going from form
    to form. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (number of near words) and
    ``form_n``; a word without a form has nulls there and is its own root.
    """
    words = stage(words.select("word", "n"), "words")
    order = F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(order).alias("best"))
    usual = -F.col("best.order") >= factor * F.col("n")
    named = words.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n"),
    )
    named = stage(named, "word-forms")

    # Each round doubles the number of steps taken; frequencies grow with every step, so there are few.
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    rooted = named.join(roots, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
