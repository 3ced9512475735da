"""Secret scan, vector clusters and conversation repair against plain Python on small rows.

All secrets, texts and chat turns here are invented for the tests.
"""

import hashlib
import heapq
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.llm import centroid_clusters, conversation_repair, secret_scan

PATTERNS = {
    "assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}
PARTS = ["token", "Secret", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12", "abcdef0123", "ß", "𝔸", "é", "\n", "x",
         "api_key", "passwd", "0", "QRST", "zz."]


def plain_secrets(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or "", re.I | re.A if kind == "assign" else 0):
            long = {"assign": lambda: len(match[2]) >= 6, "access": lambda: len(match[0]) >= 20,
                    "hex": lambda: len(match[0]) >= 24}[kind]()
            if long:
                found.append((match.start(), rank, kind, match.end()))
    return sorted(found)


def test_plain_secrets_equal_python_patterns(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(60))) for _ in range(3000)]
    texts += [None, "", "a" * 300_000, "word " * 50_000 + "token: abcdef1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.find_secrets(rows).collect():
        plain = [tuple(span) for span in row.secrets if span.kind != secret_scan.RANDOM]
        assert plain == plain_secrets(row.text)


KEY, HEX_KEY = "k9Xw2LmQ8vRt4Zp7Yb1N", "9233A8ECF7C5B09FE594"


def test_random_strings_are_found_and_ordinary_ones_left_alone(spark):
    ordinary = ["getElementByIdAndClassName2", "550e8400-e29b-41d4-a716-446655440000", "g1" * 20,
                "docs/2024/release-notes/version-12", "abcdefghijklmnopqrstuvwxyz0123456789", "NIGHTLY_BUILD_2024-01-02"]
    texts = [f"see {KEY}.", HEX_KEY, f"token = {KEY}", *ordinary]
    docs = spark.createDataFrame(list(enumerate(texts)), "secrets int, text string")
    found = {row.text: [(s.kind, s.start, s.end) for s in row.secrets] for row in
             secret_scan.find_secrets(docs).collect()}
    assert found.pop(texts[0]) == [("random", 4, 24)]
    assert found.pop(texts[1]) == [("random", 0, 20)]
    assert found.pop(texts[2]) == [("assign", 0, 28)]
    assert set(map(tuple, found.values())) == {()}
    allowed = secret_scan.find_secrets(docs.limit(1), allowed=["^k9X"]).first()
    assert allowed.secrets == []


def test_window_entropy_equals_a_count_of_every_window(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choices(secret_scan.KEY_CHARACTERS[:draw.randrange(2, 67)], k=draw.randrange(1, 60)))
             for _ in range(200)]
    size = secret_scan.WINDOW

    def entropy(window):
        return -sum(n / size * math.log2(n / size) for n in Counter(window).values())

    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", secret_scan.window_entropy(F.col("text")).alias("found")).collect()
    for text, found in rows:
        windows = [text[i:i + size] for i in range(len(text) - size + 1)]
        assert found == pytest.approx(max(map(entropy, windows), default=0), abs=1e-9)


def brute_clusters(rows, clusters, rounds):
    rows = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in rows:
            groups[near(v)[1]].append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if groups[k] else c
                     for k, c in enumerate(centroids)]
    found = [(i, *near(v)) for i, v in rows]
    within = Counter()
    for _, distance, k in found:
        within[k] += distance
    return Counter((i, k, d, within[k], sum(within.values()), hashlib.sha256(
        ",".join(map(str, centroids[k])).encode()).hexdigest()) for i, d, k in found)


def test_clusters_equal_exact_arithmetic(spark):
    draw = random.Random(7)
    rows = [(i, [draw.choice([-1.5, -0.26, 0.0, 0.3, 0.99]) for _ in range(4)]) for i in range(200)]
    odd = [(3, rows[3][1]), (None, [0.5] * 4), (901, None), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]),
           (904, [float("nan")] * 4), (905, [float("inf")] * 4), (906, []), (907, [5000.0] * 4)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("norm", F.lit("x"))
    found = centroid_clusters.cluster_vectors(vectors, clusters=5, components=4)
    assert Counter(map(tuple, found.collect())) == brute_clusters(rows + odd, 5, 3)
    few = centroid_clusters.cluster_vectors(vectors.where("vec_id < 3"), clusters=5, components=4)
    assert Counter(map(tuple, few.collect())) == brute_clusters(rows[:3], 5, 3)
    assert centroid_clusters.cluster_vectors(vectors.where("false"), components=4).collect() == []
    huge = spark.createDataFrame([(1, [1e30] * 4), (2, [-1e30] * 4)], vectors.drop("norm").schema)
    assert {r.distance for r in centroid_clusters.cluster_vectors(huge, components=4).collect()} == {0}


def cheapest(turns):
    """Search by rising cost, then audit: the first way to the end is the least cheapest one."""
    faults, seen = [], set()
    for role, text in turns:
        core = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not core else "duplicate" if (role, text) in seen
                      else "truncated" if core[-1] not in ".!?" else "")
        seen.add((role, text))

    def reached(initial, state):
        return state in {"s": [""], "u": ["", "s", "a"], "a": ["u"]}.get(initial, [])

    names = {"u": "user", "a": "assistant"}
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, state, out = heapq.heappop(queue)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return Counter(faults), cost, audit, list(out)
        steps = [(2, "I", at, x, (names[x], "")) for x in names]
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, state, out))
            if faults[at] in ("", "truncated"):
                extra = faults[at] == "truncated"
                steps += [(extra, "K", at + 1, role[:1], (role, text))]
                steps += [(2 + extra, "R", at + 1, x, (names[x], text)) for x in names]
        for more, letter, place, initial, turn in steps:
            if reached(initial, state):
                heapq.heappush(queue, (cost + more, audit + letter, place, initial, (*out, turn)))


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(8)
    texts = ["Fine.", "Fine. \n", "cut off", " \t", "", "Why?", None, "héé"]
    rows = [(conv, draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "system", "tool", "", None]),
             draw.choice(texts)) for conv in range(400) for _ in range(draw.randrange(1, 9))]
    rows += [(1000, i, "user" if i % 3 else "assistant", f"{i}." if i % 7 else "cut") for i in range(3000)]
    rows += [(None, 0, "user", "Nobody's.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn(
        "plan", F.lit(1))
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    found = conversation_repair.repair_conversations(turns).collect()
    assert {row.conv_id for row in found} == set(said) - {None}
    for row in found:
        ordered = sorted(said[row.conv_id])
        numbers = {turn for known, turn, _, _ in ordered if known}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] for _, _, role, _ in ordered]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        faults, cost, audit, mended = cheapest([x[2:] for x in ordered])
        assert (row.blank, row.duplicate, row.truncated) == tuple(
            faults[x] for x in ("blank", "duplicate", "truncated"))
        assert (row.cost, row.audit, [tuple(x) for x in row.repaired]) == (cost, audit, mended)
    assert conversation_repair.repair_conversations(turns.where("false")).collect() == []
