"""Duplicate search against brute force on small made-up texts."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from oddsbook.llm import jaccard_join, line_dedup


def variants(seed, groups, copies, words, edits):
    """Groups of texts that are edited copies of one another."""
    rng = random.Random(seed)
    out = []
    for _ in range(groups):
        first = [str(rng.randrange(10 ** 6)) for _ in range(rng.randint(1, words))]
        for _ in range(copies):
            own = list(first)
            for _ in range(rng.randint(0, edits)):
                own[rng.randrange(len(own))] = str(rng.randrange(10 ** 6))
            out.append(rng.choice([" ", "\t", "  "]).join(own))
    return out


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def test_near_duplicates_equal_brute_force(spark):
    texts = variants(1, 25, 12, 120, 8) + variants(2, 60, 2, 12, 1) + ["", None, " \n", "one", "ONE", "a b c"]
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and 100 * len(a & b) >= 75 * len(a | b)]
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id bigint, node string, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    expected = components(len(texts), links)
    assert got == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert jaccard_join.near_duplicates(docs.filter("false")).count() == 0


def test_short_texts_link_with_their_extensions(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "a b c d e f g h"), (3, "z a b c d e f g")],
                                 "doc_id bigint, text string")
    assert {r.component_id for r in jaccard_join.near_duplicates(docs).collect()} == {1}


def test_a_repeated_row_stays_once(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "other")],
                                 "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]


def edits(a, b):
    """Edit distance, cell by cell."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, symbols, count, new):
    """A copy with up to ``count`` symbols inserted, deleted or replaced."""
    out = list(symbols)
    for _ in range(count):
        place = rng.randrange(len(out))
        out[place:place + rng.randint(0, 1)] = rng.choice([[], [new()]])
    return out


def similar(a, b):
    """The definition of similar lines, spelled out."""
    if max(len(a.split()), len(b.split())) >= 10:
        a, b = a.split(), b.split()
    return edits(a, b) <= min(3, max(len(a), len(b)) // 10)


def made_up_lines(seed, groups, copies):
    rng = random.Random(seed)
    lines = []
    for _ in range(groups):
        words = ["".join(rng.choice("abcdefgh") for _ in range(9)) for _ in range(rng.choice([5, 8, 9, 10, 11, 20, 35, 130]))]
        for _ in range(copies):
            own = edited(rng, words, rng.randint(0, 4), lambda: rng.choice(words + ["new"]))
            text = " ".join(own)
            lines.append("".join(edited(rng, text, rng.randint(0, 3), lambda: rng.choice("ab "))))
    return [line for line in lines if len(line) >= 40]


def test_similar_lines_share_a_key(spark):
    lines = made_up_lines(5, 200, 6)
    table = spark.createDataFrame(list(enumerate(lines)), "node bigint, line string")
    keys = [set() for _ in lines]
    for row in line_dedup.line_keys(table).collect():
        keys[row.node].add(row.key)
    one, two = (table.select(F.col("node").alias(at), line_dedup.spelled(F.col("line")).alias(name))
                for at, name in (("at", "a"), ("other", "b")))
    pairs = one.join(two, F.col("other").between(F.col("at") + 1, F.col("at") + 5))
    same = {(r["at"], r.other): r.same for r in pairs.select(
        "at", "other", line_dedup.alike(F.col("a"), F.col("b")).alias("same")).collect()}
    found = 0
    for at in range(0, len(lines) - 6):
        for other in range(at + 1, at + 6):
            assert same[at, other] == similar(lines[at], lines[other])
            if similar(lines[at], lines[other]):
                found += 1
                assert keys[at] & keys[other]
    assert found > 200


def test_lines_are_compared_by_spark_itself(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id bigint, text string")
    lines = line_dedup.line_keys(docs.toDF("node", "line"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan


def test_keys_are_made_in_generated_code(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "node bigint, line string")
    plan = line_dedup.line_keys(docs)._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "Generate explode" in line]
    assert steps and all("*(" in line.split("Generate")[0] for line in steps)


def test_line_removal_equals_brute_force(spark):
    lines = made_up_lines(6, 25, 8)
    links = [(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines[:i]) if similar(a, b)]
    first = components(len(lines), links)
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id bigint, text string")
    got = {r.doc_id: r.n_removed for r in line_dedup.deduplicate_lines(docs).collect()}
    assert got == {i: int(first[i] != i) for i in range(len(lines))} and 20 < sum(got.values())


def test_later_copies_of_lines_go(spark):
    long = "this line is long enough to count as a passage of text"
    docs = spark.createDataFrame([
        (2, f"short\n\n{long}\n\nshort", 5), (1, f"{long}!\nown words that no other document has at all, really", 6),
        (3, f"{long[:-1]}\n{long}\nshort\nlast", 7), (4, None, None), (5, "", 0)], "doc_id bigint, text string, name bigint")
    got = {r.doc_id: (r.text, r.name, r.n_removed) for r in line_dedup.deduplicate_lines(docs).collect()}
    assert got == {1: (docs.filter("doc_id = 1").first().text, 6, 0), 2: ("short\n\n", 5, 2), 3: ("last", 7, 3),
                   4: (None, None, 0), 5: ("", 0, 0)}
    assert line_dedup.deduplicate_lines(docs.filter("false")).count() == 0


def test_longer_lines_may_differ_more(spark):
    rng = random.Random(8)
    words = [str(rng.randrange(10 ** 6)) for _ in range(40)]
    changed = [*words[:20], "another", *words[21:]]
    scattered = [w if i % 15 else "other" for i, w in enumerate(words)]
    other = words[:20] + [str(rng.randrange(10 ** 6)) for _ in range(20)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([words, changed, scattered, other])],
                                 "doc_id bigint, text string")
    got = {r.doc_id: r.n_removed for r in line_dedup.deduplicate_lines(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 0}


def test_large_groups_of_near_copies_stay_whole(spark):
    rng = random.Random(9)
    base = [f"word{i}" for i in range(30)]
    lines = []
    for at in range(300):
        own = list(base)
        for place in rng.sample(range(30), 2):
            own[place] = f"own{at}x{place}"
        lines.append(own)
    links = [(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines[:i]) if sum(x != y for x, y in zip(a, b)) <= 3]
    first = components(len(lines), links)
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id bigint, text string")
    got = {r.doc_id: r.n_removed for r in line_dedup.deduplicate_lines(docs).collect()}
    assert got == {i: int(first[i] != i) for i in range(len(lines))}
