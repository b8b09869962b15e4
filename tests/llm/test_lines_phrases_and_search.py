"""Repeated lines, collocations and ranked search against plain versions of them.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ringfence.llm.bit_filters import SeenFilters, filter_size
from ringfence.llm.collocations import mine_collocations
from ringfence.llm.ranked_search import rank_documents
from ringfence.llm.repeated_lines import drop_repeated_lines

LONG = "this line of forty characters or more stands in many documents"
SPACE = " \t\n\x0b\x0c\r"
WORDS = "the river runs past old stone houses and warm light falls on them é 日本 Zoë x1".split()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Documents with shared lines and phrases, odd texts, null ids and languages, repeated rows and a clashing column."""
    choose = random.Random(7)
    lines = [" ".join(choose.choices(WORDS, k=12)) for _ in range(12)] + [LONG, f"  {LONG.upper()}\t", "short"]
    out = []
    for i in range(300):
        text = choose.choice(["\n", ". \n", ", "]).join(choose.choices(lines, weights=range(15, 0, -1), k=choose.randint(1, 6)))
        out.append((i, text, choose.choice(["en", "fr", None]), "x"))
    odd = [None, "", "\n\n", "   ", "É" * 39, "É" * 40, "É" * 40, "word " * 30_000, f"{LONG}\r\n{LONG}\x0b\n{LONG}", "\x00A \x1c b,c;d"]
    out += [(1000 + i, text, "en", "x") for i, text in enumerate(odd)]
    return out + out[:5] + [(None, f"{LONG}\nno id", "en", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string").repartition(5)


def test_filters_find_all_that_was_seen_twice():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    seen = SeenFilters(filter_size(20_000))
    seen.see(hashes[:12_000])
    seen.see(hashes[8_000:])
    assert seen.once.holds(hashes).all() and seen.twice.holds(hashes[8_000:12_000]).all()
    assert seen.twice.holds(hashes[:8_000]).mean() < 0.05


@pytest.mark.parametrize("bits", [None, 1 << 19])
def test_repeated_lines_stay_in_one_document(docs, rows, bits):
    def key(line):
        return lower(line.strip(SPACE))

    holders = defaultdict(list)
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            for own in {key(line) for line in (text or "").split("\n")}:
                holders[own].append(doc_id)

    def cleaned(doc_id, text):
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc_id is None or len(key(line)) < 40 or len(holders[key(line)]) < 5
                or max(holders[key(line)]) == doc_id]
        return doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)

    found = Counter(map(tuple, drop_repeated_lines(docs, filter_bits=bits).collect()))
    assert found == Counter(cleaned(*row[:2]) for row in rows)
    assert sum(row[3] for row in found) > 100


@pytest.mark.parametrize("shards, max_words", [(1, 3), (2, 3), (3, 4)])
def test_collocations_equal_plain_counts(docs, rows, shards, max_words):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    expected = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= 10}
        inner = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                 if 100 * a >= 50 * seen[p[i:i + size]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), seen[p[:cut]], seen[p[cut:]]))
        expected += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                     for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:40])]
    found = mine_collocations(docs, max_words=max_words, top=40, shards=shards).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 50


@pytest.mark.parametrize("owners, items_at_once, block_scores", [(1, 100, 10**6), (3, 100, 400), (4, 3, 100)])
def test_ranks_equal_plain_scores(spark, docs, rows, owners, items_at_once, block_scores):
    items = [(1, "The river, the RIVER é"), (2, "unknown terms only"), (3, None), (4, "stone 日本 houses-x1 warm"), (5, "word"),
             (6, "old light falls on them"), (7, LONG)]

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))

    texts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in rows if doc_id is not None]
    n = sum(bool(own) for _, own in texts)
    length = sum(own.total() for _, own in texts)
    holders = Counter(term for _, own in texts for term in own)
    expected = []
    for item, text in items:
        scores = []
        for doc_id, own in texts:
            m = 75 + 25 * own.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                        for t in terms(text) if own[t])
            if score:
                scores.append((-score, doc_id))
        expected += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:5])]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = rank_documents(docs, table, 5, owners, items_at_once, block_scores).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "the river")], "item_id long, text string")
    assert drop_repeated_lines(none).count() == 0
    assert mine_collocations(none).count() == 0
    assert rank_documents(none, items).count() == 0 and rank_documents(docs, items.limit(0)).count() == 0
