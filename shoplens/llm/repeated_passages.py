"""Remove passages that repeat across documents by winnowing the hashes of their lines.

A text is cut into lines: at line ends and after sentences, so a passage is also found in
the middle of a paragraph. From every line on, the fewest lines that have enough words make
a window. The smallest line hash of each window is a fingerprint of the document, so a passage
that two places share always gives both a fingerprint in common. Only windows around such
fingerprints are looked at further.

There, matches grow both ways: windows from every line on and up to every line are matched as a
whole, and those that occur earlier join to runs. They cover all of a repeated passage, so a
line is cut exactly when it belongs to one. No two documents are compared, whichever of them
holds how much of a passage. Spark expressions do all of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import Workspace

#: Lines with more words count as this many.
_MOST_WORDS = 4095


def lines_of(text: Column) -> Column:
    """The text as an array of lines that join to exactly the same text; empty ones stay with the line before."""
    return _cut(text, lambda piece: piece)


def _cut(text: Column, clean: Callable[[Column], Column]) -> Column:
    """The lines of a text after ``clean``, which may change line ends and tabs but not \x01."""
    text, mark = F.coalesce(text, F.lit("")), "\x01"
    marked = text
    for end in ("\n", ". ", "! ", "? "):
        marked = F.replace(marked, F.lit(end), F.lit(end + mark))
    marked = F.replace(marked, F.lit(mark + "\n"), F.lit("\n"))
    # The same cuts by a slower pattern, for texts that hold the mark themselves.
    return F.when(text.contains(mark), F.transform(F.split(text, r"(?<=[.!?] |\n)(?!\n)"), clean)).otherwise(
        F.split(clean(marked), mark))


def _codes(text: Column) -> Column:
    """For every line, a hash with the number of words in the lower 12 bits; case and extra space do not matter."""
    space = F.lit(" ")
    # Line ends only stand at the end of a line, so as spaces they are trimmed.
    lines = _cut(F.lower(text), lambda piece: F.replace(F.replace(piece, F.lit("\t"), space), F.lit("\n"), space))
    lines = F.transform(lines, lambda line: F.when(
        line.contains("\r"), F.trim(line, F.lit(" \r"))).otherwise(F.trim(line)))
    lines = F.transform(lines, lambda line: F.when(
        line.contains("  "), F.regexp_replace(line, " {2,}", " ")).otherwise(line))
    # One space stands between two words: counting bytes without them is faster than cutting words out.
    return F.transform(lines, lambda line: F.xxhash64(line).bitwiseAND(~_MOST_WORDS) + F.when(line == "", 0).otherwise(
        F.least(F.octet_length(line) - F.octet_length(F.replace(line, space, F.lit(""))) + 1, F.lit(_MOST_WORDS))))


def _words_of(code: Column) -> Column:
    return code.bitwiseAND(_MOST_WORDS)


def _ahead(codes: Column, min_words: int) -> Column:
    """For every line, the fewest lines from it on that have ``min_words`` words; null if all have fewer.

    Blocks of 1, 2, 4, ... lines are summed up once. From a line on, the largest blocks that leave
    too few words are passed over; the line after them completes the words.
    """
    one_word = 1 << 32
    enough = min_words * one_word
    # Words and lines are counted in one number each, words in its upper half.
    single = F.transform(codes, lambda code: _words_of(code) * one_word + 1)

    def lines_in(total: Column) -> Column:
        return total.bitwiseAND(one_word - 1).cast("int")

    def widen(blocks: list[Column]) -> Column:
        half, last = 1 << (len(blocks) - 1), blocks[-1]
        if 2 * half > min_words:
            return F.transform(F.array(F.array(*reversed(blocks))), lambda levels: F.transform(
                blocks[0], lambda _, i: needed(levels, blocks[0], i, 2 * half - 1)))[0]
        wider = F.transform(last, lambda block, i: block + F.get(last, i + half))
        return F.transform(F.array(wider), lambda block: widen([*blocks, block]))[0]

    def needed(levels: Column, lines: Column, i: Column, reach: int) -> Column:
        def passed(total: Column, level: Column) -> Column:
            more = total + F.get(level, i + lines_in(total))
            return F.when(more < enough, more).otherwise(total)

        # Only where lines without words follow each other do the blocks not reach far enough.
        one_by_one = F.aggregate(
            F.slice(lines, i + 1, F.lit(1 << 30)), F.lit(0).cast("long"),
            lambda total, line: F.when(total < enough, total + line).otherwise(total),
            lambda total: F.when(total >= enough, lines_in(total)))
        return F.aggregate(levels, F.lit(0).cast("long"), passed, lambda total: F.when(
            lines_in(total) == reach, one_by_one).when(i + lines_in(total) < F.size(lines), lines_in(total) + 1))

    return F.transform(F.array(single), lambda lines: widen([lines]))[0]


def _windows() -> Column:
    """(code, start, end) of all windows that begin in ``starts``, each once.

    A window ends on the line that completes its words, or on any later one up to which the
    next start has too few: so there is a shortest window up to every line as well.
    """

    def from_start(start: Column) -> Column:
        first = start + F.get("ahead", start)
        last = F.greatest(first, F.coalesce(start + F.get("ahead", start + 1), F.size("codes")))
        return F.transform(F.sequence(first, last), lambda end: F.struct(
            F.xxhash64(F.slice("codes", start + 1, end - start)).alias("code"), start.alias("start"), end.alias("end")))

    return F.flatten(F.transform("starts", from_start))


def _with_shared_lines(coded: DataFrame) -> DataFrame:
    """The documents with ``starts``: the lines where a repeated window may begin.

    The fingerprint there is also one of another document, or a line that the document repeats.
    """
    prints = coded.select("doc_id", F.explode_outer(F.array_distinct("prints")).alias("print")).where("print is not null")
    several = prints.groupBy("print").agg(F.count("*").alias("n")).where("n > 1")
    shared = prints.join(several, "print", "left_semi").groupBy("doc_id").agg(F.collect_set("print").alias("others"))
    in_order = F.array(F.array_sort("codes"))  # sorted once, though looked at for every line
    twice = F.transform(in_order, lambda lines: F.filter(lines, lambda code, i: code == F.get(lines, i - 1)))
    repeated = F.when(F.size(F.array_distinct("codes")) < F.size("codes"), F.array_distinct(twice[0]))
    none = F.array().cast("array<long>")
    known = F.array(F.concat(F.coalesce("others", none), F.coalesce(repeated, none)))  # made once as well
    starts = F.transform(known, lambda codes: F.array_compact(F.transform(
        "prints", lambda code, i: F.when(F.array_contains(codes, code), i))))
    return coded.join(shared, "doc_id", "left").withColumn("starts", starts[0])


def _runs(docs: DataFrame, min_words: int) -> tuple[DataFrame, DataFrame]:
    """The runs (doc_id, first_doc, start, end), and the hashed lines of every document."""
    workspace = Workspace(docs.sparkSession, "repeated-passages")
    coded = docs.where("doc_id is not null and text <> ''").select("doc_id", _codes(F.col("text")).alias("codes"))
    coded = coded.withColumn("ahead", _ahead(F.col("codes"), min_words))
    smallest = F.transform("ahead", lambda n, i: F.when(n.isNotNull(), F.array_min(F.slice("codes", i + 1, n))))
    coded = workspace.save(coded.withColumn("prints", smallest), "codes")
    # Without "outer" Spark would make the windows twice, first to leave out documents that have none.
    windows = workspace.save(_with_shared_lines(coded).select(
        "doc_id", F.inline_outer(_windows())).where("code is not null"), "windows")
    first = workspace.save(
        windows.groupBy("code").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "first")
    # Within one document the first place stays: sorted by code, it has no equal one before it.
    later = F.filter("places", lambda x, i: (x["first_doc"] < F.col("doc_id")) | F.coalesce(
        F.get("places", i - 1)["code"] == x["code"], F.lit(False)))
    found = (
        windows.join(first, "code").groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("code", "start", "end", "first_doc"))).alias("places"))
        .select("doc_id", F.array_sort(F.transform(
            later, lambda x: F.struct(x["first_doc"], x["start"], x["end"]))).alias("places"))
    )

    def edges(step: int, name: str) -> Column:
        """Starts or ends of windows that do not touch the one before or after them."""

        def edge(x: Column, i: Column) -> Column:
            near = F.get("places", i + step)
            touches = (near["start"] <= x["end"]) & (x["start"] <= near["end"])
            return F.when(~F.coalesce((near["first_doc"] == x["first_doc"]) & touches, F.lit(False)),
                          F.struct(x["first_doc"].alias("first_doc"), x[name].alias(name)))

        return F.array_compact(F.transform("places", edge))

    runs = F.zip_with(edges(-1, "start"), edges(1, "end"), lambda x, y: F.struct(
        x["first_doc"].alias("first_doc"), x["start"].alias("start"), y["end"].alias("end")))
    return found.select("doc_id", F.inline_outer(runs)).where("start is not null"), coded


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, first_doc, start, end, words): runs of lines that an earlier place already has.

    Earlier means a smaller ``doc_id`` or the same document further up. ``start`` and ``end``
    are line numbers from 0, ``end`` exclusive. Lines are equal when they agree but for case
    and surrounding space. Every line of a run of whole lines with at least ``min_words``
    words that any earlier place has is in a run here; runs overlap when their parts first
    occur in different documents. Null and empty texts and rows without ``doc_id`` have no
    runs; rows that repeat an id count once.
    """
    runs, coded = _runs(docs, min_words)
    lines = F.slice("codes", F.col("start") + 1, F.col("end") - F.col("start"))
    words = F.aggregate(lines, F.lit(0).cast("long"), lambda total, code: total + _words_of(code))
    return runs.join(coded.dropDuplicates(["doc_id"]), "doc_id").select(
        "doc_id", "first_doc", "start", "end", words.alias("words"))


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of passages cut from ``text``; ``removed`` lists the runs.

    The first occurrence stays, and so does every row: a full copy keeps an empty text.
    ``removed`` is an array of start, end and first_doc, empty where nothing was cut. A
    column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("removed")
    runs = _runs(docs, min_words)[0].groupBy(F.col("doc_id").alias("id")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "first_doc"))).alias("runs"))
    kept = F.filter(lines_of(F.col("row.text")), lambda line, i: ~F.exists(
        "runs", lambda run: (run["start"] <= i) & (i < run["end"])))
    none = F.array().cast("array<struct<start:int,end:int,first_doc:bigint>>")
    columns = {c: F.col("row")[c] for c in docs.columns} | {
        "text": F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "")),
        "removed": F.coalesce("runs", none)}
    return docs.select("doc_id", F.struct("*").alias("row")).join(
        runs, F.col("doc_id") == F.col("id"), "left").select(*[c.alias(name) for name, c in columns.items()])
