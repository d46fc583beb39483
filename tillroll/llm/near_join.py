"""Groups of near-identical texts, by an exact similarity join on word shingles.

A text is the set of hashes of its shingles, sorted so that shingles common in many texts come
last. Two sets that are similar enough must share one of their first few hashes, their prefixes,
so only such pairs are compared, and texts are not compared for a widespread passage alone.
Marks that count hashes per bucket rule out most pairs that share a rare shingle by chance.
Prefixes that would cost too many comparisons, because many different texts share a hash, are
lengthened, and then several neighbouring hashes in a row must be shared at once. Texts found
to be linked are merged before the next comparison, so large groups never become all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.worker import text_slices
from tillroll.runtime import ship_package_code
from tillroll.storage import remove_own, stage, stage_at, work_dir

#: Up to so many texts with one key are compared directly; beyond, prefixes are lengthened.
FEW = 1024
#: So many of the most common shingles are sorted last. Another number changes the cost, not the result.
COMMON = 1 << 18
#: So many neighbouring hashes at most form one key of a lengthened prefix.
RUN = 4
#: Columns that tell apart most texts that share a shingle but little else; see ``odd_buckets``.
MARKS = ("mark0", "mark1", "mark2", "mark3")
#: Bytes of text that are hashed in one go.
SLICE = 1 << 18
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACE = _mix(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbours in ``hashes``."""
    count = max(len(hashes) - width + 1, 0)
    out = np.full(count, width, np.uint64)
    for i in range(width if count else 0):
        out += hashes[i : i + count] * _PLACE[i]
    return _mix(out)


def _sort_sets(hashes: np.ndarray, ends: np.ndarray) -> None:
    """Sort each text's part of ``hashes`` in place."""
    for start, stop in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
        hashes[start:stop].sort()


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted 58-bit hashes of each text's distinct shingles of ``width`` words, and where each text's end.

    Letters A to Z count as lower case; words are divided by ASCII white space. A text with
    fewer words is one shingle, one without words has none. All texts are hashed in one go, as
    calling numpy for each would take most of the time.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = _LOWER[np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = ~_BLANK[letters]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[bounds < len(letters)]
    begins[edges] = inside[edges]
    ends = np.searchsorted(np.flatnonzero(begins), bounds[1:])
    letters, first = letters[inside], np.flatnonzero(begins[inside])
    if not len(first):
        return np.zeros(0, np.uint64), ends
    sizes = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    words = _mix(np.add.reduceat(_LETTER[letters] * _PLACE[place & (len(_PLACE) - 1)], first) + sizes.astype(np.uint64))
    counts = np.diff(ends, prepend=0)
    hashes = np.zeros(len(words), np.uint64)
    whole = _runs(words, width)
    hashes[: len(whole)] = whole
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        hashes[ends[i] - counts[i]] = _runs(words[ends[i] - counts[i] : ends[i]], counts[i])[0]
    kept = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    hashes = hashes[np.arange(len(words)) < np.repeat(ends - counts + kept, counts)] >> np.uint64(6)
    ends = np.cumsum(kept)
    _sort_sets(hashes, ends)
    fresh = np.diff(hashes, prepend=~hashes[:1]) != 0
    fresh[(ends - kept)[kept > 0]] = True
    return hashes[fresh], np.cumsum(fresh)[ends - 1] * (ends > 0)


def rare_first(hashes: np.ndarray, ends: np.ndarray, common: np.ndarray, ranks: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """``hashes`` with the rank of those in ``common`` above their own bits, each text's sorted.

    ``likely`` marks the low bits of the common ones, so that few others must be looked up.
    """
    at = np.flatnonzero(likely[hashes & np.uint64(len(likely) - 1)])
    place = np.searchsorted(common, hashes[at])
    place[place == len(common)] = 0
    found = common[place] == hashes[at] if len(at) else at
    if np.any(found):
        hashes = hashes.copy()
        hashes[at[found]] |= ranks[place[found]]
        _sort_sets(hashes, ends)
    return hashes


def common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles' hashes, at most ``COMMON``, and their ranks by rough frequency.

    Only shingles that several texts of one slice share are counted, so few rows are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(0), 1 << 22):
                texts = batch.column(0)[start:stop]
                sets = [shingle_sets(texts[a:b], width)[0] for a, b in text_slices(texts, SLICE)]
                found, times = np.unique(np.concatenate(sets), return_counts=True)
                often = times > 2
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], ["key", "n"])

    counted = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "key").limit(COMMON).toArrow().sort_by("key")
    ranks = np.log2(top["n"].to_numpy()).astype(np.uint64) << np.uint64(58)
    return top["key"].to_numpy().view(np.uint64), np.minimum(ranks, np.uint64(31 << 58))


def odd_buckets(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of 256 buckets hold an odd number of a text's hashes, as bits of four numbers per text.

    Two texts differ in at least as many hashes as they do in such bits.
    """
    texts = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    buckets = texts * 256 + (_mix(hashes) >> np.uint64(56)).astype(np.intp)
    odd = np.bincount(buckets, minlength=len(ends) * 256).reshape(-1, 256) & 1
    return np.packbits(odd.astype(bool), axis=1).view(np.int64)


def prefix(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The hashes of which a set shares one with every set that is ``percent`` similar."""
    size = len(hashes)
    return hashes[: size + (-percent * size // 100) + 1] if size else hashes


def long_prefix(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a few neighbouring hashes each, one of which every similar set shares.

    Keys are taken in the order of their first hashes, so those with rare shingles come first.
    A hash that one set lacks spoils as many keys as they have hashes, and one that it has in
    addition one less. Similar sets have few enough of both to leave a key in common, unless they
    are tiny; the less similar sets may be, the shorter the keys. Tiny sets, and those just large
    enough to be similar to one, have their plain prefix as well.
    """
    size, gap = len(hashes), 100 - percent
    run = min(RUN, 99 // max(gap, 1))
    spoilt = lambda n: max(run * gap * n // 100, (run - 1) * gap * n // percent)
    keys = _runs(hashes, run)[: spoilt(size) + 1] if spoilt(size) + 1 <= size - run + 1 else hashes[:0]
    least = next(n for n in count(run) if spoilt(n) <= n - run)
    tiny = size * percent <= least * 100 + 100
    return np.concatenate([keys, _mix(prefix(hashes, percent))]) if tiny else keys


def most_in_common(sizes: list[np.ndarray], keys: list[pa.ListArray]) -> np.ndarray:
    """How many hashes the two sets of each pair can share at most, judged by their prefixes.

    Up to the lower end of the two prefixes both sets are known in full. A hash that only one
    of them has there is not common, and any hash above may be.
    """
    counts = [k.value_lengths().to_numpy() for k in keys]
    pairs = [np.repeat(np.arange(len(c)), c) for c in counts]
    hashes = [k.flatten().to_numpy() for k in keys]
    end = np.minimum(*(h[np.cumsum(c) - 1] for h, c in zip(hashes, counts, strict=True)))
    known = [h <= end[p] for h, p in zip(hashes, pairs, strict=True)]
    marks = [_mix(h.view(np.uint64) + _mix(p.astype(np.uint64)))[k] for h, p, k in zip(hashes, pairs, known, strict=True)]
    places = [p[k] for p, k in zip(pairs, known, strict=True)]
    both = np.bincount(places[0][np.isin(marks[0], marks[1])], minlength=len(end))
    return both + np.minimum(*(s - np.bincount(p, minlength=len(end)) for s, p in zip(sizes, places, strict=True)))


def _sets(docs: DataFrame, width: int, percent: int, kind: str, common: Broadcast) -> DataFrame:
    """``id``, ``size``, two checksums and ``keys`` (all hashes, or one of the prefixes) of each text."""
    cut = {"all": lambda h, _: h, "short": prefix, "long": long_prefix}[kind]
    names = ["id", "size", "sum", "mixed", *MARKS, "keys"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.zeros(16 * COMMON, bool)
        likely[common.value[0] & np.uint64(len(likely) - 1)] = True
        for batch in batches:
            for start, stop in text_slices(batch.column(1), SLICE):
                hashes, ends = shingle_sets(batch.column(1)[start:stop], width)
                hashes = rare_first(hashes, ends, *common.value, likely)
                sizes = np.diff(ends, prepend=0)
                totals = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)]) for h in (hashes, _mix(hashes))]
                sums = [(t[ends] - t[ends - sizes]).view(np.int64) for t in totals]
                marks = odd_buckets(hashes, ends).T
                keys = [cut(s, percent).view(np.int64) for s in np.split(hashes, ends[:-1])]
                stops = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(stops), pa.array(np.concatenate(keys)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *map(pa.array, (sizes, *sums, *marks)), lists], names)

    return docs.mapInArrow(run, ", ".join(f"{name} long" for name in names[:-1]) + ", keys array<long>")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``group`` of every end of ``edges`` (``a``, ``b``); ends that are connected share a group.

    In each round every node merges into a neighbour or stays. The first round takes the
    lowest id, which settles stars around it; later ones go by a fresh hash, which removes a
    good part of all nodes, whatever the shape of the groups.
    """
    merges: list[DataFrame] = []
    edges = stage(edges.select("a", "b").where("a != b").distinct(), "links")
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.xxhash64 if merges else lambda c, _: F.col(c)
        rank = lambda c: F.struct(order(c, F.lit(len(merges))).alias("order"), F.col(c).alias("to"))
        best = both.groupBy(F.col("a").alias("id")).agg(F.min(F.least(rank("a"), rank("b"))).alias("first"))
        merges.append(stage(best.select("id", F.col("first.to").alias("group")), "merges"))
        for end in ("a", "b"):
            to = merges[-1].select(F.col("id").alias(end), F.col("group").alias("_to"))
            edges = edges.join(to, end).drop(end).withColumnRenamed("_to", end)
        edges = stage(edges.select("a", "b").where("a != b").distinct(), "links")
    if not merges:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
    groups = merges.pop()
    while merges:
        later = groups.select(F.col("id").alias("group"), F.col("group").alias("last"))
        groups = merges.pop().join(later, "group", "left").select("id", F.coalesce("last", "group").alias("group"))
    return stage(groups, "groups")


class _Join:
    """The steps of one join over different sets, ``texts`` (``id``, ``text``) and their ``sets``."""

    def __init__(self, texts: DataFrame, sets: DataFrame, width: int, percent: int, common: Broadcast):
        self.texts, self.sets, self.width, self.percent, self.common = texts, sets, width, percent, common
        self.groups: DataFrame | None = None

    def _enough(self, common: Column) -> Column:
        return 100 * common >= self.percent * (F.col("a_size") + F.col("b_size") - common)

    def _with_keys(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            own = sets.select(F.col("id").alias(end), F.col("size").alias(f"{end}_size"), F.col("keys").alias(f"{end}_keys"))
            pairs = pairs.join(own, end)
        return pairs

    def compare(self, pairs: DataFrame) -> None:
        """Add those ``pairs`` (``a``, ``b``) that are similar to the links, and merge the groups anew.

        Most pairs fall by what their prefixes can have in common; only the others' whole texts
        are compared.
        """
        percent = self.percent

        def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    part = batch.slice(start, 1000)
                    sizes = [part.column(f"{e}_size").to_numpy() for e in ("a", "b")]
                    most = most_in_common(sizes, [part.column(f"{e}_keys") for e in ("a", "b")])
                    yield part.select(["a", "b"]).filter(pa.array(100 * most >= percent * (sum(sizes) - most)))

        spark, own = pairs.sparkSession, work_dir(pairs.sparkSession, "compared-texts")
        near = stage_at(self._with_keys(pairs, self.sets).mapInArrow(promising, "a long, b long"), f"{own}/pairs")
        if self.groups is None:
            self.groups = near.select(F.col("a").alias("id"), F.col("b").alias("group")).limit(0)
        if near.isEmpty():
            return
        wanted = stage_at(near.select(F.col("a").alias("id")).unionAll(near.select("b")).distinct(), f"{own}/texts")
        whole = _sets(self.texts.join(wanted, "id").select("id", "text"), self.width, self.percent, "all", self.common)
        whole = stage_at(whole, f"{own}/sets")
        same = self._with_keys(near, whole).where(self._enough(F.size(F.array_intersect("a_keys", "b_keys"))))
        found = stage(same.select("a", "b"), "found-links")
        remove_own(spark, own)
        if not found.isEmpty():
            self._merge(found)

    def _merge(self, links: DataFrame) -> None:
        """Join the groups that ``links`` connect; only these take part, not all earlier links."""
        for end in ("a", "b"):
            own = self.groups.select(F.col("id").alias(end), F.col("group").alias("_to"))
            links = links.join(own, end, "left").withColumn(end, F.coalesce("_to", end)).drop("_to")
        merged = components(links)
        later = merged.select(F.col("id").alias("group"), F.col("group").alias("last"))
        known = self.groups.join(later, "group", "left").select("id", F.coalesce("last", "group").alias("group"))
        self.groups = stage(known.unionAll(merged.join(self.groups, "id", "left_anti").select("id", "group")), "groups")

    def grouped(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``group`` of their ``id``, itself if it has no link."""
        return rows.join(self.groups, "id", "left").withColumn("group", F.coalesce("group", "id"))

    def pass_over(self, sets: DataFrame, few: int | None) -> DataFrame:
        """Compare texts that share a key; return ``id`` and ``place`` of those with a key that over ``few`` share.

        What comes before the first hash that two sets share is not common to them, which rules
        out most pairs. ``place`` is the first place of such a key. It holds for lengthened
        prefixes too (``few`` is None), as texts with an earlier hash in common were compared.
        """
        keys = [F.posexplode("keys").alias("place", "key")] if few is not None else ["place", F.explode("keys").alias("key")]
        posted = sets.select("id", "size", *keys)
        counts = posted.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("place", "id")).alias("first")).where("n > 1")
        possible = 100 * (F.col("size") - F.col("place")) >= self.percent * (F.col("size") + F.col("first.place"))
        shared = posted.join(counts, "key").where(possible).withColumn("first", F.col("first.id"))
        shared = stage(shared, "shared-keys")
        # First everything against one text per key: a large group falls into one piece, at little cost.
        stars = shared.where("id != first").groupBy(F.col("first").alias("a"), F.col("id").alias("b")).count()
        self.compare(stars.select("a", "b"))
        left = self.grouped(shared)
        split = left.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        left = stage(left.join(split.select("key"), "key"), "open-keys")
        direct = left if few is None else left.where(F.col("n") <= few)
        # Two texts with the same key before this one have met there, so long runs of common keys make one pair.
        before = F.lag("key").over(Window.partitionBy("id").orderBy("place", "key"))
        direct = direct.withColumn("before", before)
        direct = direct.join(self.sets.select("id", *MARKS), "id")
        a, b = (direct.select("key", *(F.col(c).alias(f"{e}_{c}") for c in ("id", "size", "place", "group", "before", *MARKS))) for e in ("a", "b"))
        unlike = reduce(Column.__add__, (F.bit_count(F.col(f"a_{m}").bitwiseXOR(F.col(f"b_{m}"))) for m in MARKS))
        most = F.least(
            F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"), F.floor((F.col("a_size") + F.col("b_size") - unlike) / 2)
        )
        cross = a.join(b, "key").where("a_id < b_id and a_group != b_group and not coalesce(a_before = b_before, false)").where(self._enough(most))
        self.compare(cross.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct())
        crowded = left.where(F.col("n") > few) if few is not None else left.limit(0)
        return crowded.groupBy("id").agg(F.min("place").alias("place"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by near-identical text.

    Two texts are linked if ``percent`` % or more of their distinct shingles of ``width`` words
    are common. Returns ``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that can
    be reached over links. Texts without words are linked with nothing. Rows with one id count
    as one document's texts, and each is returned. A row without id is returned without a
    component. Other columns are ignored.

    The result gives groups only, not links or their number: texts that are already in one group
    are not compared with each other, so most links within large groups are never looked at.
    """
    ship_package_code()
    spark, own = docs.sparkSession, work_dir(docs.sparkSession, "linked-texts")
    docs = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))
    every = stage_at(_sets(docs, width, percent, "short", common), f"{own}/shingle-sets")
    same = ["size", "sum", "mixed"]
    usable = every.where("size > 0 and id is not null")
    distinct = usable.groupBy(*same).agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in (*MARKS, "keys")))
    distinct = stage_at(distinct, f"{own}/distinct-sets")
    copies = distinct.select(*same, F.col("id").alias("first"))
    joined = _Join(docs.withColumnRenamed("doc_id", "id"), distinct.select("id", "size", *MARKS, "keys"), width, percent, common)
    crowded = stage(joined.pass_over(joined.sets, FEW), "crowded-texts")
    if not crowded.isEmpty():
        longer = _sets(joined.texts.join(crowded, "id").select("id", "text"), width, percent, "long", common)
        joined.pass_over(stage(longer.join(crowded, "id"), "long-prefixes"), None)
    grouped = joined.grouped(copies.withColumnRenamed("first", "id")).withColumnRenamed("id", "first")
    lowest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = stage(grouped.join(lowest, "group").select(*same, "component_id"), "components")
    found = every.join(named, same, "left")
    found = found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    found = stage(found, "linked-documents")
    # The sets take about as much room as the texts; the result doesn't need them.
    remove_own(spark, own)
    return found
