"""Detectors on made-up texts: credentials, personal data, toxicity, leaks."""

import random
import re
import time

import pytest

from oddsbook.llm import credentials, decontaminate, pii, spans, toxicity
from oddsbook.llm.decontaminate import ItemSearch, Pattern


def noise(alphabet, n=3000):
    rng = random.Random(1)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 80))) for _ in range(n)]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


@pytest.mark.parametrize("text", ["4111 1111 1111 1111 x@y.co.uk a@b@c.d +1 (017) 555-7713", *noise("aF9@.+- (0123456789)")[:800]])
def test_personal_data_patterns(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 14, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    assert pii.pattern_spans(text) == sorted(found)


def test_a_shortened_number_keeps_its_label(spark):
    # Invented phone numbers and addresses.
    rows = [(i, f"call +1 (0{i % 90 + 10}) 555-{7000 + i} or write to u{i}@mail.example.com in 2020, page {i}") for i in range(60)]
    rows += [(100, "ring +1 (017) 555-7713 now, later 555-7713 again"), (101, None), (102, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in pii.find_pii(docs).collect()}
    assert got[100].n_phone == 1 and got[100].spans == "phone:5:22,phone:34:42"
    assert got[101].spans == got[102].spans == ""
    assert pii.find_pii(docs.filter("false")).count() == 0


def test_credential_formats_are_learned(spark):
    rng = random.Random(2)

    def key(n):
        return "".join(rng.choice("0123456789abcdef") for _ in range(n))

    rows = [(i, f"plain words here token = '{key(32)}' and AKIA{key(16).upper()} then more-ordinary-words") for i in range(60)]
    rows += [(100, f"AKIA{'A1' * 8}"), (101, "see 3f9a1c07e5b2dA84c6e1f0a97b5 now"), (102, None), (103, "Token: short")]
    got = {r.doc_id: r for r in credentials.find_credentials(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (got[0].n_assign, got[0].n_access, got[0].n_hex) == (1, 1, 1)
    assert got[100].spans == "access:0:20" and got[101].spans == "hex:4:31" and not got[101].n_hex
    assert got[102].spans == got[103].spans == ""


def test_long_tokens_are_scored_to_their_end():
    # Invented hexadecimal keys.
    rng = random.Random(5)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(32)) for _ in range(60)]
    find = credentials.make_finder(credentials.fit([f"plain words and {k} then more-ordinary-words" for k in keys]))
    start = "3f9a1c07e5b2dA84" * 7
    assert [len(added) for _, added in find([start, start + "/more-ordinary-words" * 40])] == [1, 0]


def test_examples_come_from_many_texts(monkeypatch):
    # Invented words and keys; the texts are in alphabetical order.
    rng = random.Random(6)
    texts = sorted(f"{a}{b}word-{i:04d}x " * 3 + "".join(rng.choice("0123456789abcdef") for _ in range(32))
                   for i, (a, b) in enumerate((a, b) for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"))
    learned = []
    monkeypatch.setattr(credentials, "EXAMPLES", 100)
    monkeypatch.setattr(credentials, "infer", lambda words: learned.append(len(list(words))) or [])
    monkeypatch.setattr(credentials, "by_hash", lambda values: learned.append(spans.by_hash(values)) or learned[-1])
    credentials.fit(texts)
    keys, keys_used, words, words_used = learned
    assert keys_used == words_used == 100 and len(keys) == len(words) == 26 * 26
    assert len({w[0] for w in words[:100]}) > 20 and len({k[0] for k in keys[:100]}) > 12


def test_overlaps_equal_a_plain_comparison():
    rng = random.Random(7)
    for _ in range(300):
        taken = [(s, 0, s + rng.randint(1, 9)) for s in rng.choices(range(60), k=rng.randint(0, 8))]
        covered = spans.Covered(taken)
        for start in range(0, 60, 3):
            end = start + rng.randint(1, 6)
            assert covered.free(start, end) == all(end <= s or e <= start for s, _, e in taken)


def test_very_long_texts_take_seconds():
    # Invented phone numbers, addresses and keys.
    rng = random.Random(8)
    lines = [f"call +1 (0{i % 90 + 10}) 555-{i:05d} or u{i}@mail.example.com, later 555-{i:05d}; token={rng.getrandbits(128):032x}"
             for i in range(7000)]
    short, text = ["\n".join(lines[i:i + 5]) for i in range(0, 300, 5)], "\n".join(lines)
    assert len(text) > 600_000
    for module in (pii, credentials):
        find = module.make_finder(module.fit(short))
        start = time.process_time()
        (base, _), = find([text])
        assert len(base) >= 2 * len(lines) and time.process_time() - start < 30


def test_rare_kinds_are_learned_from_all_documents(spark):
    # Invented credentials and phone numbers, too rare for a sample of 20 documents.
    rng = random.Random(3)
    rows = [(i, f"plain words on page {i} and more-ordinary-words") for i in range(3000)]
    for i in range(0, 3000, 100):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(32))
        rows[i] = (i, f"{'plain words ' * 2000}{key} or call +1 (0{i // 100 + 10}) 555-{7000 + i}")
    rows += [(5000, "see 3f9a1c07e5b2dA84c6e1f0a97b5 now"), (5001, "ring +1 (017) 555-7713 now, later 555-7713 again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert credentials.find_credentials(docs, sample_rows=20).filter("doc_id = 5000").first().spans == "hex:4:31"
    texts = spans.labelled_texts(docs, "doc_id", "text", 20, pii.pattern_spans, pii.KINDS)
    assert sum("555-" in t for t in texts) == 31 and max(map(len, texts)) <= spans.EXCERPT


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    words = ["bala", "temo", "rika", "sodu", "penu", "vami"]
    rows = []
    for i in range(1500):
        own = [rng.choice(words) for _ in range(30)]
        if toxic := i % 5 == 0:
            own[rng.randrange(30)] = "zorg" + rng.choice(words)  # an invented insult with many endings
        rows.append((i, " ".join(own), int(toxic)))
    docs = spark.createDataFrame(rows + [(5000, None, None), (5001, "", None)], "doc_id bigint, text string, toxic int")
    got = toxicity.score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).join(docs, "doc_id").collect()
    held = [r for r in got if r.held_out and r.toxic is not None]
    assert len(held) > 200 and sum(r.predicted == r.toxic for r in held) >= 0.99 * len(held)
    assert all(0 <= r.score < 0.5 for r in got if r.doc_id >= 5000)


def edits_within(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, d in enumerate(item):
            new.append(min(row[i] + (d != c), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_bit_parallel_distance():
    rng = random.Random(6)
    for _ in range(2000):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        text, budget = "".join(rng.choice("abc") for _ in range(rng.randint(0, 20))), rng.randint(0, 6)
        best = edits_within(item, text)
        assert Pattern(item).distance(text, budget) == (best if best <= budget else None)


def test_items_are_found_with_edits(spark):
    items = [(i, " ".join(noise("abcdefgh", 400)[i * 9:i * 9 + 5])) for i in range(20)] + [(98, None), (99, " ")]
    rng = random.Random(7)
    docs = []
    for i, text in items[:20]:
        own = list(text)
        for _ in range(int(len(" ".join(text.split())) * decontaminate.BUDGET)):
            own[rng.randrange(len(own))] = "x"
        docs.append((i, f"before {''.join(own)} after"))
    docs = spark.createDataFrame(docs + [(50, None), (51, ""), (52, "clean text")], "doc_id bigint, text string")
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    assert ItemSearch([]).find("anything") == []
