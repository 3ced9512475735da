"""Near-duplicate documents by MinHash with tensored banding.

Every text gets two small collections of hashes. A table key combines one hash of
the first collection with one of the second, so 8 + 8 hashes give 64 tables where
plain banding computes 64 hashes. Texts that share a key are candidates; a link is
accepted only after the full shingle sets are compared.

Most members of a large group are joined by comparisons with a few leaders. What then still
shares a key without being joined is searched exactly: sets that are enough alike have one
of their rarest shingles in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.hashing import (
    WHITESPACE_WORDS,
    mix,
    shared,
    shingle_sets,
    text_slices,
)
from shoplens.llm.storage import Workspace

HASHES_PER_COLLECTION = 8
MINIMA_PER_HASH = 2
#: Shingles are ranked by how often their slot of this many hash bits occurs. Texts that
#: share a slot cost comparisons, never links.
RARITY_BITS = 20

_SIGNATURE = ("doc_id long, text_hash long, n_shingles long, set_a long, set_b long, "
              "first array<long>, second array<long>")


def _sign(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 2 * HASHES_PER_COLLECTION * MINIMA_PER_HASH
        factors = np.random.Generator(np.random.PCG64(3)).integers(
            0, 1 << 64, size=(2, count), dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part.column("text").to_pylist(), shingle_words, WHITESPACE_WORDS)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                sums = np.zeros((2, len(sets)), dtype=np.uint64)
                hashes = np.zeros((len(sets), 2 * HASHES_PER_COLLECTION), dtype=np.uint64)
                if len(full):
                    values = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    sums[0, full] = np.add.reduceat(values, starts)
                    sums[1, full] = np.add.reduceat(mix(values), starts)
                    for k in range(count):
                        lowest = np.minimum.reduceat((values ^ factors[0, k]) * factors[1, k], starts)
                        hashes[full, k // MINIMA_PER_HASH] += mix(lowest) * factors[0, k]
                signed = hashes.view(np.int64)
                offsets = np.arange(0, HASHES_PER_COLLECTION * (len(sets) + 1),
                                    HASHES_PER_COLLECTION, dtype=np.int32)
                halves = [
                    pa.ListArray.from_arrays(offsets, pa.array(half.reshape(-1)))
                    for half in (signed[:, :HASHES_PER_COLLECTION], signed[:, HASHES_PER_COLLECTION:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("text_hash"), pa.array(sizes.astype(np.int64)),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), *halves],
                    ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "first", "second"])

    return run


def _confirm(shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=2 << 20):
                # A text often meets many others in a row; its set is built once for all of them.
                numbers = pa.chunked_array([part.column("text"), part.column("other")]).dictionary_encode()
                numbers = numbers.combine_chunks()
                sets = shingle_sets(numbers.dictionary.to_pylist(), shingle_words, WHITESPACE_WORDS)
                left, right = numbers.indices.to_numpy().reshape(2, -1)
                linked = []
                for a, b in zip(left, right):
                    both = shared(sets[a], sets[b])
                    linked.append(100 * both >= percent * (len(sets[a]) + len(sets[b]) - both))
                yield part.select(["a", "b"]).append_column("linked", pa.array(linked, type=pa.bool_()))

    return run


def _count_slots(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                for values in shingle_sets(part.column("text").to_pylist(), shingle_words, WHITESPACE_WORDS):
                    np.add.at(counts, values >> np.uint64(64 - RARITY_BITS), 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    return run


def _rarest(shingle_words: int, percent: int, counts: np.ndarray):
    """The rarest shingles of each text, as many as a similar text can lack and one more.

    ``rest`` is the number of shingles from this one on. ``leads`` marks those that suffice
    for the smaller text of a pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part.column("text").to_pylist(), shingle_words, WHITESPACE_WORDS)
                rows, shingles, rests, leads = [], [], [], []
                for values in sets:
                    n = len(values)
                    order = np.argsort(counts[values >> np.uint64(64 - RARITY_BITS)], kind="stable")
                    long = n + 1 - -(-percent * n // 100)
                    short = n + 1 - -(-2 * percent * n // (100 + percent))
                    places = np.arange(min(long, n))
                    rows.append(len(places))
                    shingles.append(values[order[: len(places)]])
                    rests.append(n - places)
                    leads.append(places < short)
                owner = pa.array(np.repeat(np.arange(len(sets)), rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(owner), part.column("component").take(owner),
                     pa.array(np.repeat([len(x) for x in sets], rows).astype(np.int64)),
                     pa.array(np.concatenate(shingles).view(np.int64)),
                     pa.array(np.concatenate(rests).astype(np.int64)), pa.array(np.concatenate(leads))],
                    ["id", "component", "size", "shingle", "rest", "leads"])

    return run


def _similar_pairs(texts: DataFrame, shingle_words: int, percent: int, workspace: Workspace) -> DataFrame:
    """All pairs (a, b) of different components that can be linked; ``texts`` has id, component, text.

    With the shingles of all texts in one order, rarest first, let a pair's first common one
    have ``rest`` shingles from it on in each text: the pair has no more than the smaller
    ``rest`` in common. So each linked pair meets at a shingle where both rests are large enough.
    """
    counts = np.zeros(1 << RARITY_BITS, dtype=np.float32)
    slots = texts.select("text").mapInArrow(_count_slots(shingle_words), "slot long, n long").groupBy(
        "slot").agg(F.sum("n").cast("float").alias("n")).toArrow()
    counts[slots.column("slot").to_numpy()] = slots.column("n").to_numpy()
    rare = workspace.save(
        texts.mapInArrow(
            _rarest(shingle_words, percent, counts),
            "id long, component long, size long, shingle long, rest long, leads boolean"), "rarest")
    split = rare.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rare = rare.join(split.select("shingle"), "shingle", "left_semi")
    small, large = rare.where("leads").alias("s"), rare.alias("l")
    enough = (100 + percent) * F.least("s.rest", "l.rest") >= percent * (F.col("s.size") + F.col("l.size"))
    return (
        small.join(large, (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.size") <= F.col("l.size"))
                   & (F.col("s.component") != F.col("l.component")) & enough)
        .select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Each document with the smallest ``doc_id`` it reaches over near-duplicate links.

    Reads ``doc_id`` and ``text`` only; other columns do not matter. Two documents
    are linked when their sets of ``shingle_words``-word runs (A-Z lower-cased, split
    at white space; a shorter text is one run) share at least ``percent`` percent of
    their union. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` and ``kept`` (the row that stands for its component).

    A null or wordless text has an empty set and no links. Repeated rows give
    repeated result rows. A row without ``doc_id`` never names a component: it
    takes that of equal texts, or null. Different texts that share a ``doc_id`` are
    grouped each by itself. An empty table gives an empty result.

    Texts with equal sets count as one from the start. Each text is first compared with the
    leader of its fullest table key, which joins most of a large group at one comparison a
    text, then with the leaders of all its keys that still hold several components. The
    members of keys that hold several even then are compared with each other wherever their
    rarest shingles allow a link, so no link between two texts of one key is missed. No two
    texts are compared twice.
    """
    return _grouped(docs, shingle_words, percent).select("doc_id", "n_shingles", "component_id", "kept")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``near_duplicates`` with ``text_hash``, ``set_a`` and ``set_b``, which tell rows of one id apart."""
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = workspace.save(docs.mapInArrow(_sign(shingle_words), _SIGNATURE), "signatures")
    classes = workspace.save(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min_by("text_hash", "doc_id").alias("text_hash"), F.min("doc_id").alias("doc_id"),
             F.first("first").alias("first"), F.first("second").alias("second"))
        .withColumn("id", F.xxhash64("set_a", "set_b")), "classes")

    keys = classes.select("id", F.explode("first").alias("x"), "second").select(
        "id", "x", F.explode("second").alias("y")).select("id", F.xxhash64("x", "y").alias("key"))
    full = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = workspace.save(keys.join(full, "key"), "members")
    ranks = workspace.save(
        members.groupBy("id").agg(
            F.sum("size").alias("weight"), F.max(F.struct("size", "key")).alias("fullest")), "ranks")
    texts = workspace.save(
        docs.join(classes.join(ranks, "id", "left_semi").select("id", "doc_id", "text_hash"), ["doc_id", "text_hash"])
        .select("id", "text").dropDuplicates(["id"]), "texts")

    def compare(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.select(F.col("id").alias("a"), "text"), "a").join(
            texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
        return workspace.save(
            both.select("a", "b", "text", "other")
            .mapInArrow(_confirm(shingle_words, percent), "a long, b long, linked boolean"), "compared")

    def with_component(labels: DataFrame) -> DataFrame:
        return members.select("key", "id").join(labels, "id", "left").withColumn(
            "component", F.coalesce("component", "id"))

    def leader_pairs(rows: DataFrame) -> DataFrame:
        """Pairs (a, b) of members and the leader of their key, where their components differ."""
        leaders = rows.groupBy("key").agg(
            F.max_by("id", "weight").alias("b"), F.max_by("component", "weight").alias("leads"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        return rows.join(leaders, "key").where("component <> leads").select(F.col("id").alias("a"), "b")

    def in_order(pairs: DataFrame) -> DataFrame:
        return pairs.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})

    # The leader of a text's fullest key has no fuller key itself, so it names the component.
    stars = compare(leader_pairs(ranks.select("fullest.key", "id", "weight", F.col("id").alias("component"))))
    labels = stars.where("linked").select(F.col("a").alias("id"), F.col("b").alias("component"))
    compared = in_order(stars)
    led = in_order(leader_pairs(with_component(labels).join(ranks.select("id", "weight"), "id"))).distinct()
    compared = compared.union(compare(led.join(compared, ["a", "b"], "left_anti")))
    labels = connected_components(compared.where("linked"), workspace).withColumnRenamed("node", "id")

    current = with_component(labels)
    split = current.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = workspace.save(
        current.join(split, "key", "left_semi").select("id", "component").distinct(), "apart")
    pairs = _similar_pairs(apart.join(texts, "id"), shingle_words, percent, workspace)
    compared = compared.union(compare(pairs.join(compared, ["a", "b"], "left_anti")))
    labels = connected_components(compared.where("linked"), workspace).withColumnRenamed("node", "id")

    own = F.struct("doc_id", "id")
    named = classes.select("set_a", "set_b", "id", "doc_id")
    first = labels.join(named, "id").groupBy("component").agg(F.min(own).alias("first"))
    named = named.join(labels.join(first, "component").select("id", "first"), "id", "left").select(
        "set_a", "set_b", "id", F.coalesce("first", own).alias("first"))
    component = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    stands = F.coalesce(F.col("first.id") == F.col("id"), F.lit(True))
    return (
        signed.select("doc_id", "text_hash", "n_shingles", "set_a", "set_b")
        .join(named, ["set_a", "set_b"], "left")
        .withColumn("component_id", component)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) & stands)
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stand for their component, with all their columns.

    Cases are as in ``near_duplicates``; of rows that repeat a ``doc_id`` and its text, one
    stays. Rows without ``doc_id`` are told apart by their texts.
    """
    kept = _grouped(docs, shingle_words, percent).where("kept").select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "set_a", "set_b").distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    return (
        rows.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
        .dropDuplicates(["id", "set_a", "set_b"]).select("row.*")
    )
