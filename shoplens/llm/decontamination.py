"""Find test items inside documents by MinHash containment search.

A test item is much shorter than the documents it may hide in, so the two sets have
a tiny Jaccard similarity and ordinary MinHash tables miss them. Instead each item is
represented by its smallest shingle hashes, and a document is a candidate when it holds
one of them: each is in the document with a chance equal to the share of the item that
the document contains. Items are partitioned by size, and a partition is searched only
for documents that are large enough to contain its items. Candidates are confirmed on
the complete shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.hashing import PLAIN_WORDS, shared, shingle_hashes, text_slices, word_hashes

#: An item's sketch. One of 0.8 containment is overlooked with a chance of 0.2 ** 16.
MINIMA_PER_ITEM = 16
#: Items are searched in blocks of about this many rows and bytes, each sent to every task.
BLOCK_ROWS = 20_000
BLOCK_BYTES = 16 << 20

_FOUND = "doc_id long, item_id long, n_shared long, containment double"


class ItemIndex:
    """The test items of one block, partitioned by the size of their shingle sets."""

    def __init__(self, items: list[tuple[int, str | None]], shingle_words: int, containment: float):
        self.shingle_words, self.containment = shingle_words, containment
        hashed = word_hashes([text for _, text in items], PLAIN_WORDS)
        self.ids, self.sets, self.short = [], [], []
        for (item, _), words in zip(items, hashed):
            if len(words):
                self.ids.append(item)
                self.sets.append(np.unique(shingle_hashes(words, shingle_words)))
        sizes = np.array([len(s) for s in self.sets], dtype=np.int64)
        self.partitions = []
        classes = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        for size_class in np.unique(classes):
            members = np.flatnonzero(classes == size_class)
            sketch = np.concatenate([self.sets[i][:MINIMA_PER_ITEM] for i in members])
            owner = np.repeat(members, np.minimum(sizes[members], MINIMA_PER_ITEM))
            order = np.argsort(sketch, kind="stable")
            mask = np.zeros(1 << 18, dtype=bool)
            mask[sketch & np.uint64((1 << 18) - 1)] = True
            least = int(np.ceil(containment * sizes[members].min()))
            self.partitions.append((least, sketch[order], owner[order], mask))

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, float]]:
        """(text number, item, shared shingles, containment) of every confirmed find."""
        for number, words in enumerate(word_hashes(texts, PLAIN_WORDS)):
            shingles = shingle_hashes(words, self.shingle_words)
            candidates: set[int] = set()
            for least, sketch, owner, mask in self.partitions:
                if len(shingles) < least:
                    continue
                hits = np.unique(shingles[mask[shingles & np.uint64((1 << 18) - 1)]])
                low, high = np.searchsorted(sketch, hits, "left"), np.searchsorted(sketch, hits, "right")
                for start, end in zip(low[high > low], high[high > low]):
                    candidates.update(owner[start:end].tolist())
            if not candidates:
                continue
            whole = np.unique(shingles)
            for item in sorted(candidates):
                both = shared(self.sets[item], whole)
                if both >= self.containment * len(self.sets[item]) - 1e-9:
                    yield number, self.ids[item], both, both / len(self.sets[item])


def item_blocks(items: DataFrame, shingle_words: int, containment: float) -> Iterator[ItemIndex]:
    """The items in blocks of bounded size; every item is in one block."""
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    rows, size = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = max(1, -(-rows // BLOCK_ROWS), -(-(size or 0) // BLOCK_BYTES))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield ItemIndex([tuple(r) for r in part.collect()], shingle_words, containment)


def find_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8
) -> DataFrame:
    """Every pair of a document and a test item that it contains.

    An item is contained when at least ``containment`` of its distinct runs of
    ``shingle_words`` words occur in the document. Words are runs of letters and digits
    with A-Z lower-cased; an item with fewer words is a single run and is found only as a
    whole text of its own. Null and wordless texts contain nothing and are found nowhere.
    Rows without an id are not searched for; a document without one gives a null
    ``doc_id``. Repeated rows give repeated pairs.
    """

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    ids = part.column("doc_id").to_pylist()
                    found = [(ids[n], *rest) for n, *rest in index.search(part.column("text").to_pylist())]
                    columns = list(zip(*found)) or [[]] * 4
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=k) for c, k in zip(columns, kinds)],
                        ["doc_id", "item_id", "n_shared", "containment"])

        return run

    result = None
    for index in item_blocks(items, shingle_words, containment):
        found = docs.select("doc_id", "text").mapInArrow(search(index), _FOUND)
        result = found if result is None else result.union(found)
    return result


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8
) -> DataFrame:
    """The rows of ``docs`` that contain no test item, unchanged; cases as above."""

    def clean(index: ItemIndex):
        @F.arrow_udf("boolean")
        def free_of_items(texts: pa.Array) -> pa.Array:
            keep = np.ones(len(texts), dtype=bool)
            for start in range(0, len(texts), 256):
                for number, *_ in index.search(texts[start : start + 256].to_pylist()):
                    keep[start + number] = False
            return pa.array(keep)

        return free_of_items

    for index in item_blocks(items, shingle_words, containment):
        docs = docs.where(clean(index)(docs["text"]))
    return docs
