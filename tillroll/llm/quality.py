"""Quality rules whose thresholds come from the documents themselves.

What is normal differs between languages and sources, so there are no fixed cutoffs. Quantile
sketches of a few measures are kept per language and source. They can be merged, so a group also
leans on its whole language, and that on everything, the more so the fewer documents it has. A
document goes if one of its measures lies far outside the middle half of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.worker import unused_name
from tillroll.storage import stage

WORD_BREAK = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: The measures, each with the distance from its group that is never held against a document.
MEASURES = {"word_length": 1.0, "symbols": 0.2, "repeats": 0.1, "stutters": 0.1, "repeated_lines": 0.35, "capitals": 0.15}


def _steps(df: DataFrame, *columns: tuple[str, Column]) -> DataFrame:
    """``df`` with columns that build on each other, each computed once."""
    for name, column in columns:
        df = df.withColumn(name, column)
    return df


def count_words(docs: DataFrame, into: str) -> DataFrame:
    """``docs`` with a struct column ``into`` of counts over the words of each whole ``text``.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of ``#*$%&|<>``;
    ``n_lines``, lines with a word, and ``n_dup_lines``, those equal to an earlier one;
    ``n_repeat_words``, words in windows of eight that the text has twice or more; ``n_capitals``,
    the letters A to Z; ``n_stutters``, words equal to the one before. A null or empty text has zero of each. Windows are compared by 64-bit hash.
    """
    t = {k: unused_name(f"_{k}", docs.columns) for k in ("text", "words", "windows", "sorted", "places")}
    words, windows, ordered, places = (F.col(t[k]) for k in ("words", "windows", "sorted", "places"))
    text = F.col(t["text"])
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    hashed = unused_name("_hashes", docs.columns)
    at = lambda array, i: F.get(array, i)
    repeated = F.size(F.array_distinct(windows)) < F.size(windows)
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.filter(ordered, lambda p, j: (at(ordered, j - 1)["h"] == p["h"]) | (at(ordered, j + 1)["h"] == p["h"]))
    gap = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(at(places, k + 1) - p, F.lit(WINDOW))))
    counted = _steps(
        docs,
        (t["text"], F.coalesce("text", F.lit(""))),
        (t["words"], F.filter(F.split(text, WORD_BREAK), lambda w: w != "")),
        (hashed, hashes),
        (
            t["windows"],
            F.when(
                F.size(hashed) >= WINDOW,
                F.transform(
                    F.sequence(F.lit(1), F.size(hashed) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(F.col(hashed), i, WINDOW))
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        ),
        (t["sorted"], F.when(repeated, pairs)),
        (t["places"], F.array_sort(F.transform(twice, lambda p: p["i"]))),
        (f"{into}_lines", lines),
    )
    long = lambda column, name: F.coalesce(column.cast("long"), F.lit(0).cast("long")).alias(name)
    counts = F.struct(
        long(F.size(words), "n_words"),
        long(F.length(F.concat_ws("", words)), "word_chars"),
        long(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")), "n_symbols"),
        long(F.size(f"{into}_lines"), "n_lines"),
        long(F.size(f"{into}_lines") - F.size(F.array_distinct(f"{into}_lines")), "n_dup_lines"),
        long(F.when(places.isNotNull(), F.aggregate(gap, F.lit(0), lambda a, b: a + b)), "n_repeat_words"),
        long(F.length(F.regexp_replace(text, r"[^A-Z]+", "")), "n_capitals"),
        long(F.size(F.filter(F.col(hashed), lambda h, i: at(F.col(hashed), i - 1) == h)), "n_stutters"),
    )
    return counted.withColumn(into, counts).drop(*t.values(), hashed, f"{into}_lines")


def base_failed(c: str) -> Column:
    """Whether a text is too short or repeats itself too much in any group."""
    return (F.col(f"{c}.n_words") < 20) | (100 * F.col(f"{c}.n_repeat_words") > 30 * F.col(f"{c}.n_words"))


def measures(c: str) -> dict[str, Column]:
    """The compared measures from a struct of counts; 0 where there is nothing to divide by."""
    over = lambda a, b: F.coalesce(F.try_divide(F.col(f"{c}.{a}").cast("double"), F.col(f"{c}.{b}")), F.lit(0.0))
    return {
        "word_length": over("word_chars", "n_words"),
        "symbols": over("n_symbols", "n_words"),
        "repeats": over("n_repeat_words", "n_words"),
        "stutters": over("n_stutters", "n_words"),
        "repeated_lines": over("n_dup_lines", "n_lines"),
        "capitals": over("n_capitals", "word_chars"),
    }


def group_ranges(counted: DataFrame, counts: str, even: int = 300, reach: float = 4.0) -> DataFrame:
    """The allowed range of each measure by ``lang`` and ``source``: ``low_<measure>``, ``high_<measure>``.

    It reaches from the quartiles outward by ``reach`` times their distance, and by the
    measure's own slack. A group's quartiles are averaged with those of its language, and these
    with those of all documents. With ``even`` documents both sides weigh the same; with more, the
    narrower one gains weight steadily, so no single document changes a range by much.
    """
    kinds = list(MEASURES)
    rows = counted.where(~base_failed(counts)).select("lang", "source", *(m.alias(k) for k, m in measures(counts).items()))
    groups = rows.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(k).alias(k) for k in kinds))
    groups = stage(groups, "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(k).alias(k) for k in kinds)]
    everything = groups.agg(*merged)
    languages = groups.groupBy("lang").agg(*merged)
    renamed = lambda df, mark: df.select(*("lang" for c in df.columns if c == "lang"), *(F.col(c).alias(f"{mark}_{c}") for c in ("n", *kinds)))
    wider = renamed(languages, "l").withColumnRenamed("lang", "l_lang").crossJoin(renamed(everything, "a"))  # one row on the right
    near = groups.join(wider, F.col("lang").eqNullSafe(F.col("l_lang")))
    middle = lambda k: F.kll_sketch_get_quantile_double(k, F.array(F.lit(0.25), F.lit(0.75)))
    blend = lambda n, own, wider: F.zip_with(own, wider, lambda a, b: (F.col(n) * a + even * b) / (F.col(n) + even))
    quartiles = near.select(
        "lang", "source", *(blend("n", middle(k), blend("l_n", middle(f"l_{k}"), middle(f"a_{k}"))).alias(k) for k in kinds)
    )
    width = lambda k: (F.col(k)[1] - F.col(k)[0]) * reach + MEASURES[k]
    lows = ((F.col(k)[0] - width(k)).alias(f"low_{k}") for k in kinds)
    highs = ((F.col(k)[1] + width(k)).alias(f"high_{k}") for k in kinds)
    return quartiles.select("lang", "source", *lows, *highs)


def judge(counted: DataFrame, counts: str, verdict: str) -> DataFrame:
    """``counted`` with a boolean column ``verdict``: whether to keep the document.

    False for a text that fails the base rules, else whether all measures are within the range
    of its group. ``counted`` should be a stored table, because it is read twice.
    """
    ranges = stage(group_ranges(counted, counts), "quality-ranges")
    names = {c: unused_name(f"_{c}", counted.columns) for c in ranges.columns}
    ranges = ranges.select(*(F.col(c).alias(n) for c, n in names.items()))
    same = F.col("lang").eqNullSafe(F.col(names["lang"])) & F.col("source").eqNullSafe(F.col(names["source"]))
    inside = F.lit(True)
    for k, measure in measures(counts).items():
        inside &= measure.between(F.col(names[f"low_{k}"]), F.col(names[f"high_{k}"]))
    judged = counted.join(ranges, same, "left")
    return judged.withColumn(verdict, ~base_failed(counts) & F.coalesce(inside, F.lit(False))).drop(*names.values())


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``, ``source``, any others) that pass, unchanged.

    Null languages and sources form groups of their own. Repeated rows are judged alike.
    """
    counts = unused_name("quality_counts", docs.columns)
    verdict = unused_name("quality_verdict", docs.columns)
    counted = stage(count_words(docs, counts), "quality-counts")
    return judge(counted, counts, verdict).where(verdict).select(*(F.col(f"`{c}`") for c in docs.columns))
