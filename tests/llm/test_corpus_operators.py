"""Corpus operators against brute force, exact round trips and held-out accuracy on small rows.

All texts, addresses, numbers and chat turns here are invented for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import (
    chat_format,
    decontamination,
    hilbert_sharding,
    language_profiles,
    mixing,
    near_duplicates,
    personal_data,
    quality_ranking,
    repeated_passages,
    term_fingerprints,
)

DOCS = "doc_id long, text string, lang string"
WORDS = [a + b + c for a, b, c in itertools.product("bdfglmnprst", "aeiou", ["n", "r", "st", "l"])]


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if draw.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies, near copies, null, empty, tiny and very long texts, and a repeated row."""
    rows = [(i, prose(i), "aa") for i in range(20)]
    words = rows[3][1].split()
    for i in range(20, 26):
        changed = list(words)
        changed[5 * (i - 19)] = f"new{i}"
        rows.append((i, " ".join(changed), "aa"))
    rows += [(30, rows[5][1].upper(), None), (31, None, "aa"), (32, "", "aa"), (33, "one", "aa"),
             (34, "One", "aa"), (35, prose(99, 60_000), "aa"), (36, "  \n ", None), (33, "one", "aa")]
    return spark.createDataFrame(rows, DOCS)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.collect()
    sets = {r.doc_id: shingles(r.text, 2) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs, 2).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_among_pages_of_one_template(spark):
    """Pages share 79 percent with every other page and 89 percent with their own copy."""
    template = [f"shared{k}" for k in range(88)]
    rows = []
    for page in range(600):
        own = [f"pair{page // 2}x{k}" for k in range(6)] + [f"page{page}x{k}" for k in range(6)]
        rows.append((page, " ".join(template + own), "aa"))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), 1).collect()
    assert {r.doc_id: r.component_id for r in found} == {page: page // 2 * 2 for page in range(600)}


def test_different_texts_survive_missing_and_repeated_ids(spark):
    rows = [(None, prose(1), "aa"), (None, prose(2), "aa"), (None, prose(2), "aa"), (3, prose(3), "aa"),
            (5, prose(3) + " end", "aa"), (5, prose(4), "aa"), (5, prose(4), "aa"), (5, prose(6), "aa"), (7, None, "aa")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(0, prose(1)), (0, prose(2)), (3, prose(3)), (5, prose(4)), (5, prose(6)), (7, "")])


def test_contained_items_are_found(spark, docs):
    inside = " ".join(prose(7).split()[20:50])
    items = spark.createDataFrame(
        [(1, inside), (2, prose(500, 30)), (3, None), (4, inside.upper() + "!"), (None, inside)],
        "item_id long, text string")
    found = decontamination.find_contamination(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(7, 1), (7, 4)}
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_quality_ranks_unseen_documents(spark):
    rows = [(i, prose(i) if i % 4 else re.sub(" ", "### ", prose(i)), "aa") for i in range(80)]
    rows += [(100, None, "aa"), (101, "", "aa")]
    table = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(50)] + [(None, 1), (60, None)],
                                   "doc_id long, quality int")
    ranker = quality_ranking.fit_quality_ranker(table, labels)
    scores = {r.doc_id: r.score for r in table.select(
        "doc_id", quality_ranking.quality_score(table.text, ranker).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 > 0) for i in range(50, 80))
    assert all(0 <= s <= 1 for s in scores.values())
    nothing = quality_ranking.fit_quality_ranker(table, labels.limit(0))
    assert quality_ranking.keep_good_documents(table, nothing).count() == len(rows)


def test_quality_learns_from_every_pair(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(90, quality_ranking.FEATURES))
    good = x[:, 0] + draw.normal(size=90) > 0.5
    rows = spark.createDataFrame(list(zip(x.tolist(), good.tolist())), "features array<double>, good boolean")
    ranker = quality_ranking.learn_from_pairs(rows)
    weights = ranker.weights * x.std(axis=0)
    pairs = ((x[good][:, None] - x[~good][None]) / x.std(axis=0)).reshape(-1, x.shape[1])
    slope = (pairs / (1 + np.exp(pairs @ weights))[:, None]).mean(axis=0) - 1e-3 * weights
    assert np.abs(slope).max() < 1e-3  # no better weights for all pairs
    assert (x @ ranker.weights < ranker.cut).sum() == (~good).sum()


def test_mixing_meets_its_targets(spark):
    rows = [(i, ("red green blue " if i % 4 else "uno dos tres ") * 10, "b" if i % 4 else "a") for i in range(80)]
    table = spark.createDataFrame(rows + [(99, None, None)], "doc_id long, text string, domain string")
    rates = mixing.document_rates(table, table, {"a": 0.5, "b": 0.5}).collect()
    tokens = [sum(r.tokens * r.rate * r.membership[d] for r in rates) for d in (0, 1)]
    assert tokens[0] == pytest.approx(tokens[1], rel=0.02)
    assert mixing.mix_documents(table, table).dropDuplicates().count() == 81
    assert mixing.mix_documents(table, table.limit(0)).count() == 81
    assert mixing.mix_documents(table.limit(0), table).count() == 0


def test_hilbert_neighbours_differ_in_one_step():
    places = {hilbert_sharding.hilbert_index(p, 3): p for p in itertools.product(range(8), repeat=3)}
    assert sorted(places) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(places[i], places[i + 1])) == 1 for i in range(511))


def test_shards_are_even_and_gapless(docs):
    rows = hilbert_sharding.hilbert_shards(docs, ["lang", "doc_id"], 5).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
    assert len(rows) == docs.count() and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(s == list(range(len(s))) for s in slots)
    assert hilbert_sharding.hilbert_shards(docs.limit(0), ["lang", "doc_id"], 5).count() == 0


def test_later_passages_are_cut(spark):
    passage = ". ".join(prose(i, 15).replace(".", "") for i in range(5)) + ". "
    rows = [(1, "Start here. " + passage + "End.", "x"), (2, "Other words. " + passage + "Last one.", "x"),
            (3, prose(77), "x"), (4, None, "x"), (5, "", "x"), (None, passage, "x"),
            (6, passage + "Between. " + passage, "x")]
    found = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(
        spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: t for i, t, _ in rows} | {2: "Other words. Last one.", 6: "Between. "}


def test_passages_of_short_and_blank_lines_are_cut(spark):
    # Made-up lists of one word a line; every other line holds only a space, so 50 words take 99 lines.
    shared = "".join(f"word{i}\n \n" for i in range(50))
    rows = [(1, "First.\n" + shared, "x"), (2, shared + "Last.", "x"), (3, shared.replace("word25\n", "other\n"), "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(table).collect()}
    assert found == {1: rows[0][1], 2: "Last.", 3: rows[2][1]}


def test_passages_are_cut_whoever_quotes_them(spark):
    """Against brute force: an earlier document may hold only a part of what two later ones share."""
    draw = random.Random(8)
    lines = [prose(1000 + i, draw.choice([3, 12, 20])).replace(".", "") + "\n" for i in range(12)]
    rows = []
    for i in range(60):
        start = draw.randrange(10)
        text = f"Start {i}\n" + "".join(lines[start:start + draw.randrange(2, 9)]) + f"End {i}\n"
        rows.append((i, text + (text if i % 20 == 0 else ""), "x"))
    split = {i: text.splitlines(keepends=True) for i, text, _ in rows}
    wanted, seen = {}, set()
    for i, own in split.items():
        cut = set()
        for start, end in sorted(itertools.combinations(range(len(own) + 1), 2)):
            run = tuple(own[start:end])
            if sum(len(line.split()) for line in run) >= 50:
                if run in seen:
                    cut.update(range(start, end))
                seen.add(run)
        wanted[i] = "".join(line for k, line in enumerate(own) if k not in cut)
    table = spark.createDataFrame(rows, DOCS)
    assert {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(table).collect()} == wanted
    assert all(r.words >= 50 for r in repeated_passages.repeated_runs(table).collect())


@pytest.mark.parametrize("text, kind, span", [
    ("write to ann [at] mail [dot] example now", "email", "ann [at] mail [dot] example"),
    ("write to ann at mail.example.org now", "email", "ann at mail.example.org"),
    ("mail аnn@example.org", "email", "аnn@example.org"),
    ("card four one one one 1111 1111 1111 ok", "card", "four one one one 1111 1111 1111"),
    ("ann[at]mail[.]example[.]com", "email", "ann[at]mail[.]example[.]com"),
    ("ann (@) example.com", "email", "ann (@) example.com"),
    ("ask ann.lee at example.com", "email", "ann.lee at example.com"),
    ("ann at example dot com", "email", "ann at example dot com"),
    ("host 10[.]0[.]0[.]1 is up", "ip", "10[.]0[.]0[.]1"),
    ("host 10 dot 0 dot 0 dot 1.", "ip", "10 dot 0 dot 0 dot 1"),
    ("call plus four four two zero seven nine four six zero nine now", "phone",
     "plus four four two zero seven nine four six zero nine"),
])
def test_disguised_data_maps_back_to_the_source(text, kind, span):
    found = [s for s in personal_data.all_spans(text) if s["disguised"] and s["kind"] == kind]
    assert [text[s["start"]:s["end"]] for s in found] == [span]


@pytest.mark.parametrize("text", [
    "sold at 9.99 each, open at 3.30pm [at] the gate", "looked at U.S", "arrived at home.Then",
    "write to us at example.com", "look at the dot com years", "hosted at example.com", "talk to Lee at home.Then",
    "10 dot 0 dot 0 dot 999", None, ""])
def test_prose_holds_no_addresses(text):
    assert personal_data.all_spans(text) == []


def test_plain_finds_equal_the_patterns():
    def luhn(digits):
        places = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(p - 9 if p > 9 else p for p in places) % 10 == 0

    patterns = {
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    draw = random.Random(8)
    seen = set()
    for _ in range(6000):
        text = "".join(draw.choices("0123456789. -+(x", [4] * 10 + [9, 3, 2, 2, 1, 1], k=40))
        wanted = {(k, m.start(), m.end()) for k, (pattern, sound) in patterns.items()
                  for m in re.finditer(pattern, text) if sound(m[0])}
        assert {(k, s, e) for s, k, e in personal_data.plain_spans(text)} == wanted
        seen |= {k for k, _, _ in wanted}
    assert seen == set(patterns)


def test_plain_emails_equal_the_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choice("ab@@.. _-é") for _ in range(25))
        assert list(personal_data._emails(text)) == [m.span() for m in pattern.finditer(text)]


def test_fingerprints_tell_edits_from_other_texts(spark, docs):
    lexicon = term_fingerprints.fit_lexicon(docs, band=(0.0, 1.0))
    prints = {r.doc_id: r.p for r in docs.select(
        "doc_id", term_fingerprints.fingerprint(docs.text, lexicon).alias("p")).collect()}
    pairs = spark.createDataFrame(
        [(prints[a], prints[b]) for a, b in [(5, 30), (3, 20), (3, 4), (31, 32), (31, 3)]], "a string, b string")
    same, edited, other, empty, missing = (r[0] for r in pairs.select(
        term_fingerprints.likeness(pairs.a, pairs.b)).collect())
    assert same == empty == 1 and missing == 0 and edited > other


def test_words_of_one_text_do_not_change_its_fingerprint(spark):
    shared = [(i, prose(i % 20, 50)) for i in range(100)]
    rows = [(i, text + "".join(f" only{i}x{k}" for k in range(2000))) for i, text in shared]
    lexicon = term_fingerprints.fit_lexicon(spark.createDataFrame(rows, "doc_id long, text string"), (0.015, 1.0))
    assert len(lexicon) == len({word.strip(".") for _, text in shared for word in text.split()})
    found = [spark.createDataFrame(x, "doc_id long, text string").select(
        "doc_id", term_fingerprints.fingerprint(F.col("text"), lexicon)).collect() for x in (shared, rows)]
    assert sorted(found[0]) == sorted(found[1])


def test_languages_of_unseen_texts(spark):
    alphabets = {"xx": "abcde", "yy": "defgh"}
    rows = []
    for i in range(60):
        lang, draw = ("xx", "yy")[i % 2], random.Random(i)
        rows.append((i, " ".join("".join(draw.choices(alphabets[lang], k=5)) for _ in range(30)), lang))
    table = spark.createDataFrame(rows + [(90, None, "xx"), (91, "12 !", None)], DOCS)
    profiles = language_profiles.fit_language_profiles(table.where("doc_id < 40"))
    found = {r.doc_id: r.found for r in table.select(
        "doc_id", language_profiles.language_of(table.text, profiles).alias("found")).collect()}
    assert all(found[i].lang == ("xx", "yy")[i % 2] for i in range(40, 60))
    assert found[90].lang == found[91].lang == "und"


def test_conversations_read_back_exactly(spark):
    turns = [(1, 0, "user", "a <|end|> & &lt; [INST]"), (1, 1, "user", None), (1, 2, "assistant", "</s>"),
             (1, 3, "assistant", "é\n"), (2, 0, None, ""), (2, 0, None, "")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_conversations(table)
    found = {r.conv_id: r for r in formatted.select(
        "conv_id", chat_format.read_turns(formatted.formatted).alias("turns"),
        chat_format.learned_text(formatted.segments).alias("learned")).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert found[1].learned == "</s>é\n" and len(found[2].turns) == 2
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_extra_columns_of_any_name_stay(spark):
    names = ["_id", "_text", "_kept", "_part", "_copies", "_rank", "row", "id", "runs"]
    rows = [(i, prose(i, 30), "aa", *[f"{name}{i}" for name in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, DOCS + "".join(f", {name} string" for name in names))
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    for kept in (
        near_duplicates.drop_near_duplicates(docs), mixing.mix_documents(docs, labelled),
        repeated_passages.drop_repeated_passages(docs), hilbert_sharding.hilbert_shards(docs, ["doc_id", "lang"], 2),
    ):
        assert sorted(kept.select(*docs.columns).distinct().collect()) == rows


def test_blank_lines_and_extra_spaces_are_no_words(spark):
    short = "one short line\n" + "\n" * 55
    spaced = "a" + " " * 60 + "b\n"
    passage = "".join(prose(i, 13).replace(".", "") + "\n\n" for i in range(4))
    rows = [(1, short + spaced + passage, "x"), (2, short + "Other.\n" + spaced, "x"),
            (3, "New.\n" + passage.replace(" ", "  ").replace("\n\n", "\n") + "End.", "x"), (4, "\x01" + passage, "x")]
    found = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(
        spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1] == rows[0][1] and found[2] == rows[1][1]
    assert found[3] == "New.\nEnd."
