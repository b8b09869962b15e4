"""Each corpus operator against a plain version of it, a round trip or held-out accuracy.

All texts, pages, vectors and personal data here are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ringfence.llm import near_vectors as vector_search, quality_model
from ringfence.llm.byte_pairs import BytePairEncoder, read_ranks
from ringfence.llm.language_id import identify_languages, learn_languages
from ringfence.llm.language_model import backoff_scores
from ringfence.llm.main_text import extract_main_text, main_text, unimportant_branches
from ringfence.llm.near_texts import choose_bands, near_texts
from ringfence.llm.near_vectors import _packed, choose_tables, cosine_links, near_vectors, probe_recall, turned_copies
from ringfence.llm.packing import best_fit_decreasing, pack_documents
from ringfence.llm.personal_data import KINDS, SpanTrees, find_spans, learn_spans, redact
from ringfence.llm.quality_rules import apply_quality_rules, bucket_weights
from ringfence.llm.token_codec import PATTERN, decode_documents, encode_documents

WORDS = "the river runs past old stone houses where children play in warm light and sing about boats".split()
ODD = [None, "", "  \n\t ", "a", "don't I'll 12a3 <|endoftext|>", "É é 日本 語。 👍🏽 ok\r\n\r\n  x",
       "word " * 3000, "x" * 5000, "same line\nsame line\n\nsame line", "\x1c\x85 odd space"]


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(4)
    plain = [" ".join(choose.choice(WORDS) for _ in range(choose.randint(5, 400))) for _ in range(40)]
    return ODD + plain + plain[:3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts with a further column that clashes with names used inside the operators."""
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, item int").repartition(3)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_keeps_every_token_once(docs, texts):
    path = _file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = pack_documents(docs, path, window=256).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.frombuffer(b"".join(own.token_ids), dtype="<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
    assert pieces.doc_id.nunique() == len(texts)
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 256


def test_best_fit_takes_the_tightest_sequence():
    choose = random.Random(1)
    lengths = sorted((choose.randint(1, 64) for _ in range(500)), reverse=True)
    rooms: list[int] = []
    for length in lengths:
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 64) - length)
    packed = best_fit_decreasing(lengths, 64)
    assert sorted(64 - sum(lengths[i] for i in members) for members in packed) == sorted(rooms)


def test_byte_pairs_equal_the_reference_encoder():
    path, choose = _file("byte_bpe_multi_50k.tiktoken"), random.Random(2)
    whole = tiktoken.Encoding("own", pat_str=r"[\s\S]+", mergeable_ranks=read_ranks(path), special_tokens={})
    pieces = ["".join(choose.choice("aetionshr ") for _ in range(choose.randint(1, 60))) for _ in range(500)]
    pieces += ["ab" * 900, " " * 700, "lorem" * 100 + "é" * 90]
    for piece, ids in zip(pieces, BytePairEncoder.from_rank_file(path).encode([p.encode() for p in pieces])):
        assert np.frombuffer(ids, dtype="<u4").tolist() == whole.encode_ordinary(piece)


def test_token_codec_round_trip(docs, texts):
    path = _file("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    for row in decode_documents(encode_documents(docs, path), path).collect():
        assert row.token_ids == known.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_languages_of_held_out_texts(spark):
    choose = random.Random(3)
    words = {"aa": ["kala", "maja", "sula", "raba"], "bb": ["strom", "krest", "blint", "dorf"]}
    rows = [(i, " ".join(choose.choice(words[lang]) + choose.choice("aeiou") for _ in range(40)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    labelled = spark.createDataFrame(rows[:80] + [(900, None, "aa"), (901, "kala", None)], "doc_id long, text string, lang string")
    unseen = spark.createDataFrame(rows[80:] + [(902, None, None), (903, "12 !!", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(unseen, learn_languages(labelled)).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in rows[80:])
    assert found[902].lang_pred == found[903].lang_pred == "und" and found[902].rejected
    nothing = identify_languages(unseen, learn_languages(labelled.where("lang is null")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_all_texts_of_a_language_decide_what_is_typical(spark):
    """Five made-up texts with 8,000 copies each."""
    texts = ["kala maja sula", "majasu kolula", "lara sumu kola", "kola kola raba su", "kolu"]
    distinct = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("aa"))
    models = learn_languages(distinct.crossJoin(spark.range(8000)).drop("id"))
    entropy = sorted(row.cross_entropy for row in identify_languages(distinct, models).collect())
    assert len(set(entropy)) == 5 and math.isclose(models.limits[0], 2 * entropy[4] - entropy[2])


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav>"
            "<div class='promo'>Buy</div><article><h1>A &amp;  b</h1><p><b>One <i>two</i><br><p>Three&nbsp;%d</article>"
            "<div>Always the same words</div><footer>f</footer>")
    rows = [(i, "http://a.example/x", page % i) for i in range(30)] + [(98, None, None), (99, "b", "plain < text")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # The unnamed block repeats on every page of the host, so the site's tree removes it.
    assert found[7] == "A & b\nOne two\nThree 7" and found[98] == "" and found[99] == "plain < text"
    assert main_text(page % 7).endswith("Always the same words")


def test_main_text_keeps_lines_and_parts_of_articles():
    page = ("<body><article><p>Let <math><mi>x</mi></math> be <button><div>Go</div></button>one<svg><text>q</text></svg>."
            "</p><figure><figcaption>Caption</figcaption></figure><p class='market-share'>Shares</p>"
            "<div class='related-work'>Work</div><div class='ad'>Buy</div>"
            "<section class='user-comments'><p>First!</section><p>End</article><footer>f</footer>")
    assert main_text(page) == "Let x be one.\nCaption\nShares\nWork\nEnd"


def test_site_tree_judges_menus_and_articles_but_not_copies(spark):
    plain = "<body><div>Home</div><ul class='x'><li>News<li>Sport</ul><article><h1>Same title</h1><p>Text {0}<div>Share this</div></article>"
    rows = [("a", plain.format(f"{i} of its own")) for i in range(20)]
    # All pages of this host are copies of one page, and too few differ from it to judge its parts.
    rows += [("b", plain.format("that is copied"))] * 50 + [("b", plain.format(i)) for i in range(5)]
    pages = spark.createDataFrame(rows, "host string, html string")
    found = {tuple(row) for row in unimportant_branches(pages, 8, 0.45, 0.05).collect()}
    assert found == {("a", "/body/div"), ("a", "/body/ul.x/li"), ("a", "/body/article/div")}


def test_quality_gradients_and_learning(spark):
    random_ = np.random.default_rng(0)
    bags = [random_.normal(size=(n, quality_model.FEATURES)).astype(np.float32) for n in (1, 3, 2)]
    model, labels = quality_model._fit([], np.zeros(0), 1, 1), np.array([1.0, 0.0, 1.0])
    model.classify[:] = random_.normal(size=32)
    passages, starts = np.concatenate(bags).astype(np.float64), np.array([0, 1, 4])

    def loss():
        score, _ = model.forward(passages, starts)
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    gradient = model.gradients(passages, starts, labels)[4]
    model.attend = model.attend.astype(np.float64)
    before = loss()
    model.attend[2] += 1e-4
    assert math.isclose((loss() - before) / 1e-4, gradient[2], rel_tol=0.02, abs_tol=1e-5)
    choose = random.Random(5)
    rows = [(i, " ".join(choose.choice(WORDS) + ("###" if i % 2 else "") for _ in range(60)), 1 - i % 2) for i in range(160)]
    docs = spark.createDataFrame(rows + [(500, None, None)], "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in quality_model.score_quality(
        docs, quality_model.learn_quality(docs, docs.where("doc_id < 120"))).collect()}
    assert all((scores[i] > 0.5) == (label == 1) for i, _, label in rows[120:]) and 0 <= scores[500] <= 1


def test_quality_rules_measure_texts(docs, texts):
    weights = bucket_weights(docs, F.lit(True))
    assert max(map(abs, weights)) < 0.1
    for row in apply_quality_rules(docs, weights, -1.0, ["doc_id"]).collect():
        text = texts[row.kept_columns.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(triples)
        repeated = {i + k for i, triple in enumerate(triples) if often[triple] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.kept == (len(words) >= 50 and 100 * len(repeated) <= 50 * len(words))


def test_near_texts_equal_all_pairs(spark):
    choose = random.Random(6)
    base = [[choose.choice("abcdefghij") + str(choose.randint(0, 99)) for _ in range(80)] for _ in range(12)]
    rows = [" ".join(base[i % 12][:j] + ["new"] + base[i % 12][j:]) for i in range(60) for j in [choose.randint(0, 80)]]
    rows += [rows[0], rows[0], "two words", "two words", "", None]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in [(r or "").split() for r in rows]]
    found = {r.doc_id: r for r in near_texts(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), recall=0.9999).collect()}
    for i, own in enumerate(sets):
        linked = [j for j, other in enumerate(sets) if i != j and own and len(own & other) >= 0.8 * len(own | other)]
        assert found[i].n_links == len(linked)
        assert all(found[j].class_id == found[i].class_id for j in linked)
    bands, size = choose_bands(0.8, 0.99)
    assert 1 - (1 - 0.8**size)**bands >= 0.99


def test_near_duplicates_keep_one_row_of_each_group(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(None, one), (None, one), (7, two), (7, two), (5, two + " more"), (9, three), (9, "another text"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter(
        [(None, one), (5, two + " more"), (9, three), (9, "another text"), (None, None)])


def test_near_vectors_equal_all_pairs(spark):
    random_ = np.random.default_rng(8)
    middle = random_.normal(size=(30, 16))
    vectors = [(middle[i % 30] + 0.1 * random_.normal(size=16)).tolist() for i in range(200)]
    vectors += [vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None]]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors[:201])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [found[i].n_links for i in range(201)] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(201, len(vectors)))


def test_near_vectors_link_clusters_that_fill_their_lists(spark):
    random_ = np.random.default_rng(3)
    middle = np.zeros((2, 32))
    middle[:, 0], middle[0, 1], middle[1, 1] = 1, 0.13, -0.13
    vectors = np.concatenate([m + 0.01 * random_.normal(size=(20, 32)) for m in middle])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T
    assert near[:20, :20].min() > 0.98 > near[:20, 20:].max() and near.min() > 0.95
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    assert {(r.n_links, r.component_id) for r in near_vectors(rows).collect()} == {(39, 0)}


def test_vector_audit_sees_lost_pairs_beside_a_large_group(spark):
    random_ = np.random.default_rng(5)
    middle = random_.normal(size=(11, 64))
    vectors = [middle[0] + 0.01 * random_.normal(size=64) for _ in range(100)]
    vectors += [m + 0.01 * random_.normal(size=64) for m in middle[1:] for _ in range(2)]
    items = spark.createDataFrame([(i, 64, bytearray(v.tobytes())) for i, v in enumerate(vectors)], "item long, size int, payload binary")
    large = spark.createDataFrame([(i, 0) for i in range(100)], "item long, group long")
    pairs = spark.createDataFrame([(i, i - i % 2) for i in range(100, 120)], "item long, group long")
    assert vector_search._recall(items, large, 0.95, 512, 8) == 0
    assert vector_search._recall(items, large.union(pairs), 0.95, 512, 8) == 1
    for planes in (8, 16, 19):
        same = (1 - math.acos(0.95) / math.pi)**planes
        assert 1 - (1 - same)**choose_tables(0.95, planes, 0.98) >= 0.98


def test_rare_pairs_of_vectors_are_found_or_their_loss_is_noticed(spark):
    random_ = np.random.default_rng(6)
    vectors = random_.normal(size=(4000, 32))
    for i in range(3):
        vectors[i + 10] = vectors[i] + 0.3 * random_.normal(size=32) * np.linalg.norm(vectors[i]) / 32**0.5
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist()
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    linked = near_vectors(rows).where("not kept").select("component_id", "vec_id").orderBy("component_id").collect()
    assert [list(row) for row in linked] == near and near
    # Without any search, no copy is in its vector's group, however few real links there are.
    items = rows.select(F.col("vec_id").alias("item"), F.size("embedding").alias("size"), _packed("embedding").alias("payload"))
    probes = turned_copies(items, 0.95, 50).cache()
    alone = items.select("item").union(probes.select("probe")).select("item", F.col("item").alias("group"))
    assert probes.count() == 50 and probe_recall(probes, alone) == 0
    own = {r.item: r.payload for r in items.collect()}
    assert all(cosine_links([own[r.item]], [r.payload], 0.95)[0, 0] and not cosine_links([own[r.item]], [r.payload], 0.951)[0, 0]
               for r in probes.collect())


def test_personal_data_equals_plain_search(spark):
    texts = ["a@b.c@d.e x..y@z..w a@b.c_x@d.e", "1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.255 😀 a@b.co", None, "",
             "4111 1111 1111 1111 or 4111-1111--1111-1111 +1 (301) 555-0346. ++49 30 1234567, +1", "1 2 3 4 5 6 7 8 9 0 " * 2000]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        doubled = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_spans(docs, SpanTrees(None, 1.0), ["doc_id", "text"])
    for row in found.withColumn("clean", redact(F.col("text"), F.col("strict"))).collect():
        spans = sorted((m.start(), KINDS.index(k), m.end()) for k, p in patterns.items()
                       for m in re.finditer(p, row.text or "") if passes(k, m[0]))
        assert [tuple(s) for s in row.strict] == spans and not row.added
        assert row.clean == row.text if not spans else "<" in row.clean


def test_personal_data_in_common_loose_forms_is_added(spark):
    choose = random.Random(2)
    digits = lambda n: "".join(choose.choice("0123456789") for _ in range(n))
    strict = [lambda: f"+1 ({digits(3)}) 555-{digits(4)}", lambda: f"ann.{digits(2)}@mail{digits(1)}.example.com",
              lambda: "4111111111111111", lambda: f"1{digits(1)}.2{digits(1)}.13{digits(1)}.{choose.randint(1, 255)}"]
    loose = [lambda: f"({digits(3)}) 555-{digits(4)}", lambda: f"0{digits(2)} 555 {digits(4)}",
             lambda: f"ann{digits(1)} (at) example (dot) com", lambda: "4111.1111.1111.1111"]
    others = [lambda: "4111111111111112", lambda: f"2026-01-1{digits(1)}", lambda: f"version 10.2{digits(1)}.3000",
              lambda: f"12 {digits(3)} {digits(3)}", lambda: f"98{digits(7)}"]
    made = [(kind, make()) for kind, makes in (("strict", strict), ("loose", loose), ("other", others)) for make in makes for _ in range(40)]
    rows = [(i, kind, f"river {value} and stone") for i, (kind, value) in enumerate(made)]
    docs = spark.createDataFrame(rows, "doc_id long, sort string, text string")
    found = find_spans(docs, learn_spans(docs), ["doc_id", "sort", "text"]).collect()
    wrong = [(r.text, r.added) for r in found if [(s.start, s.end) for s in r.added] != (
        [(6, len(r.text) - 10)] if r.sort == "loose" else [])]
    assert not wrong


def test_rare_personal_data_teaches_among_many_other_numbers(spark):
    """Made-up numbers: a few phone numbers and addresses among many card numbers with a wrong check digit."""
    few = [f"river +1 (212) 555-01{i} and stone" for i in range(10, 50)]
    many = spark.range(30_000).select(F.lit("no 41111111111112").alias("text"))
    trees = learn_spans(spark.createDataFrame([(text,) for text in few], "text string").union(many))
    asked = spark.createDataFrame([(1, "river (212) 555-0177 and stone"), (2, "no 41111111111112")], "doc_id long, text string")
    assert {row.doc_id: len(row.added) for row in find_spans(asked, trees).collect()} == {1: 1, 2: 0}


def test_backoff_scores_equal_plain_counts(docs, texts):
    split = [re.findall(r"[^\x00-\x20]+", (text or "").lower()) for text in texts]
    single, pairs, triples = collections.Counter(w for words in split for w in words), collections.Counter(), collections.Counter()
    own_pairs = [collections.Counter(zip([""] + words, words)) for words in split]
    own_triples = [collections.Counter(zip([""] + words, words, words[1:])) for words in split]
    for two, three in zip(own_pairs, own_triples):
        pairs.update(two)
        triples.update(three)
    total, single[""] = sum(single.values()), sum(map(bool, split))

    def pair_score(p, own):
        return math.log((pairs[p] - own[p]) / single[p[0]]) if pairs[p] > own[p] else math.log(0.4 * single[p[1]] / total)

    for row in backoff_scores(docs).collect():
        two, three, words = own_pairs[row.doc_id], own_triples[row.doc_id], split[row.doc_id]
        expected = pair_score(("", words[0]), two) if words else 0
        expected += sum(n * (math.log((triples[t] - n) / pairs[t[:2]]) if triples[t] > n else math.log(0.4) + pair_score(t[1:], two))
                        for t, n in three.items())
        assert row.n_words == len(words) and math.isclose(row.log_score, expected, abs_tol=1e-6)


def test_backoff_takes_rows_of_one_id_as_one_document(spark):
    docs = spark.createDataFrame([(1, "b c"), (1, "a b c"), (2, "a"), (None, "b c")], "doc_id long, text string")
    found = {row.doc_id: row for row in backoff_scores(docs).collect()}
    # Only "a" at the beginning is known from another document; each word is a third of all.
    expected = math.log(1 / 3) + math.log(0.4 / 3) + 3 * math.log(0.4 * 0.4 / 3)
    assert found[1].n_words == 5 and math.isclose(found[1].log_score, expected) and set(found) == {1, 2}


def test_backoff_scores_move_few_bytes_for_each_word(spark):
    """Word triples as rows take several times the room of the texts, so they have to travel packed."""
    choose = random.Random(9)
    known = [f"{choose.choice(WORDS)}{i}" for i in range(3000)]
    docs = spark.createDataFrame([(i, " ".join(choose.choices(known, k=300))) for i in range(1000)], "doc_id long, text string")

    def written() -> int:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()))

    before = written()
    scores = backoff_scores(docs)
    assert scores.agg(F.sum("n_words")).first()[0] > 0
    assert written() - before < 4 * docs.agg(F.sum(F.octet_length("text"))).first()[0]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert pack_documents(none, _file("word_bpe_49k.json")).count() == 0
    assert backoff_scores(none).count() == near_texts(none).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert len(bucket_weights(none, F.lit(True))) > 0
