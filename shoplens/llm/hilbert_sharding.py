"""Cut a corpus into shards along a Hilbert curve through its metadata.

Documents that are near each other in several columns at once get near places on the
curve, so every shard covers a small range of each column and a reader that filters on
any of them can skip most files.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 4
#: Parts that the rows of one place on the curve are split into for sorting.
PARTS = 256


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place of a grid point on the Hilbert curve; neighbours on it are neighbours in the grid."""
    axes = list(point)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i, value in enumerate(axes):
            if value & bit:
                axes[0] ^= below
            else:
                swap = (axes[0] ^ axes[i]) & below
                axes[0] ^= swap
                axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = reduce(lambda t, level: t ^ ((1 << level) - 1) if axes[-1] >> level & 1 else t,
                  range(bits - 1, 0, -1), 0)
    index = 0
    for level in range(bits - 1, -1, -1):
        for value in axes:
            index = index << 1 | ((value ^ turn) >> level & 1)
    return index


def _ordinals(docs: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as numbers in the order of its values; null comes first."""
    texts = [c for c in columns if isinstance(docs.schema[c].dataType, T.StringType)]
    ends = docs.agg(*(f(F.col(c)) for c in texts for f in (F.min, F.max))).first() if texts else ()
    skipped = {
        c: len(commonprefix([(x or "").encode() for x in ends[2 * i : 2 * i + 2]]))
        for i, c in enumerate(texts)}
    found = []
    for c in columns:
        value = F.col(c).cast("double")
        if c in skipped:
            start = F.substring(F.encode(F.col(c), "UTF-8"), skipped[c] + 1, 6)
            value = F.conv(F.rpad(F.hex(start), 12, "0"), 16, 10).cast("double")
        found.append(F.coalesce(F.nanvl(value, F.lit(-1.0)), F.lit(-1.0)))
    return found


def curve_place(docs: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """The place of a row on the curve through ``columns``, each cut at its quantiles."""
    ordinals = _ordinals(docs, columns)
    shares = [i / 2**bits for i in range(1, 2**bits)]
    cuts = docs.agg(*(F.percentile_approx(o, shares, 2_000) for o in ordinals)).first()
    steps = [
        reduce(add, ((o > cut).cast("int") for cut in sorted(set(found or []))), F.lit(0))
        for o, found in zip(ordinals, cuts)]
    cell = reduce(lambda place, step: place * 2**bits + step, steps)
    curve = ",".join(str(hilbert_index(p, bits)) for p in product(range(2**bits), repeat=len(columns)))
    return F.element_at(F.split(F.lit(curve), ",").cast("array<int>"), cell + 1)


def hilbert_shards(
    docs: DataFrame, columns: list[str], shards: int, bits: int = BITS
) -> DataFrame:
    """``docs`` with ``curve``, ``shard`` (from 0) and ``slot``, the place within the shard.

    The rows are ordered by the curve and cut into ``shards`` runs whose row counts differ
    by at most one; slots have no gaps. Two or three ``columns`` of numbers, dates as
    numbers, or texts are usual: the curve has ``2 ** (bits * len(columns))`` places. Null
    counts as the smallest value. Rows of one place are ordered by a hash of ``doc_id``, so
    a place that holds much of the corpus is sorted in many parts. Repeated rows take slots
    of their own; an empty table stays empty. Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("curve", "shard", "slot")
    placed = docs.select(
        "doc_id", F.struct("*").alias("row"), curve_place(docs, columns, bits).alias("curve"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("_part"))
    parts = placed.groupBy("curve", "_part").agg(F.count("*").alias("n"))
    # One row per place of the curve: a bounded table, whatever the size of the corpus.
    places = parts.groupBy("curve").agg(F.sum("n").alias("n"))
    along = Window.orderBy("curve")
    places = places.select(
        "curve", (F.sum("n").over(along) - F.col("n")).alias("start"),
        F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("rows"))
    within = Window.partitionBy("curve").orderBy("_part")
    parts = parts.withColumn("before", F.sum("n").over(within) - F.col("n")).join(places, "curve").select(
        "curve", "_part", (F.col("start") + F.col("before")).alias("_first"), F.col("rows").alias("_rows"))
    numbered = placed.withColumn(
        "_number", F.row_number().over(Window.partitionBy("curve", "_part").orderBy("doc_id")))
    rank = F.col("_first") + F.col("_number") - 1
    return (
        numbered.join(parts, ["curve", "_part"])
        .withColumn("_rank", rank)
        .withColumn("shard", F.expr(f"cast(_rank * {shards} div _rows as int)"))
        .withColumn("slot", F.expr(f"_rank - (shard * _rows + {shards - 1}) div {shards}"))
        .select("row.*", "curve", "shard", "slot")
    )
