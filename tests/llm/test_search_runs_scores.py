"""Ranked search, periodic runs and language scores against direct computations, over small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cardlake.llm import ranked_search, suffix_tree
from cardlake.llm.periodic_runs import collapse_runs, find_runs
from cardlake.llm.queries import periodic_documents
from cardlake.llm.ranked_search import search_documents
from cardlake.llm.suffix_tree import BITS, END, Symbols, grow_tree, score_texts, with_ends
from tests.helpers import as_bag

LOWER = {c: c + 32 for c in range(65, 91)}


def ranked_directly(docs, items, top):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [(i, Counter(term.findall((t or "").translate(LOWER)))) for i, t in docs]
    docs = [(i, c) for i, c in docs if c]
    total, held = sum(c.total() for _, c in docs), Counter(w for _, c in docs for w in c)
    rows = []
    for item_id, text in items:
        wanted, scored = Counter(term.findall((text or "").translate(LOWER))), []
        for doc_id, counts in docs:
            m = 25 + 75 * counts.total() * len(docs) // total
            score = sum(
                n * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
                for w, n in wanted.items() if w in counts
            )
            if score:
                scored.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, r, None if no_id else i, -s) for r, (s, no_id, i) in enumerate(sorted(scored)[:top], 1)]
    return rows


def made_up_texts(count, seed=3, names="abcdefghijklmnopqrstuvwxyz"):
    draw = random.Random(seed)
    return [" ".join(draw.choice(names) * draw.choice([1, 1, 2]) for _ in range(draw.randrange(60))) for _ in range(count)]


@pytest.mark.parametrize("cells", [ranked_search.MATRIX_CELLS, 500])
def test_search_equals_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "MATRIX_CELLS", cells)
    docs = list(enumerate(made_up_texts(400)))
    docs += [(1000, None), (1001, ""), (1002, "A.b-C É é"), (7, docs[7][1]), (None, docs[7][1]), (1003, "zz " * 5000)]
    docs += [(i, "same words here") for i in range(2000, 2040)]
    items = [(1, "a bb É é c"), (2, None), (3, "unknown"), (1, "same, SAME words"), (None, "zz zz x"), *enumerate(made_up_texts(20, 4), 10)]
    rows = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    found = search_documents(rows, spark.createDataFrame(items, "item_id long, text string"), top=7)
    assert as_bag(found.collect()) == as_bag(ranked_directly(docs, items, 7))


def test_search_with_whole_numbers_where_doubles_round(spark):
    docs = [(i, t) for i, t in enumerate(made_up_texts(50))]
    items = [(1, "a " * 5_000_000 + "b")]
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert as_bag(found.collect()) == as_bag(ranked_directly(docs, items, 10))


def test_search_passes_over_documents_out_of_reach():
    items = np.eye(40)
    best = ranked_search.BestDocuments(items, 1)
    best.add(np.arange(40), np.eye(40) * 9)
    assert len(best.reachable(np.full(40, 8.0))) == 0
    assert len(best.reachable(np.full(40, 9.0))) == 40


def test_search_of_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(1, "a b")], docs)
    assert search_documents(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items)).collect() == []
    assert search_documents(some, spark.createDataFrame([], items)).collect() == []
    assert search_documents(some, spark.createDataFrame([(1, "...")], items)).columns == ["item_id", "rank", "doc_id", "score"]


def runs_directly(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for at, same in enumerate(equal):
            if not same:
                if at - start + period >= max(least, 2 * period) and at > start:
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_comparing_all_periods():
    draw = random.Random(5)
    for _ in range(150):
        texts = []
        for _ in range(draw.randrange(1, 5)):
            words = [draw.randrange(draw.choice([1, 2, 4, 60])) for _ in range(draw.choice([0, 1, 12, 40, 150]))]
            for _ in range(draw.randrange(3)):
                start, period = draw.randrange(len(words) + 1), draw.randrange(1, 30)
                for i in range(start + period, min(len(words), start + 4 * period)):
                    words[i] = words[i - period]
            texts.append(words)
        least = draw.choice([2, 12])
        found = find_runs(np.array([w for t in texts for w in t], np.int64), np.array([len(t) for t in texts]), least)
        begin, want = 0, []
        for words in texts:
            want += [(begin + s, begin + e, p) for s, e, p in runs_directly(words, least)]
            begin += len(words)
        assert [tuple(r) for r in found.tolist()] == want


def test_collapsed_text_keeps_the_first_period(spark):
    rows = [
        (1, "start " + "x y z " * 5 + "x end", 1), (2, None, 1), (3, "", 1), (4, "a b", 1), (5, "\n é" * 40, 1),
        (1, "no repeats at all", 1), (None, "q " * 100_000, 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r.doc_id, r.collapsed): [tuple(s) for s in r.runs] for r in collapse_runs(docs).collect()}
    assert found == {
        (1, "start x y z end"): [(1, 16, 3)], (2, ""): [], (3, ""): [], (4, "a b"): [], (5, "é"): [(0, 40, 1)],
        (1, "no repeats at all"): [], (None, "q"): [(0, 100_000, 1)],
    }
    assert collapse_runs(docs.limit(0)).collect() == []
    first = periodic_documents(docs).where("n_runs > 0 AND doc_id = 1").first()
    assert (first.start, first.length, first.period, first.exponent_milli) == (1, 16, 3, 5333)


def test_probabilities_after_each_context_add_up_to_one():
    draw = random.Random(9)
    texts = [[(i * i + j) % 5 + 1 if draw.random() < 0.8 else 6 for j in range(draw.randrange(40))] for i in range(300)]
    symbols = np.array([s for t in texts for s in t], np.int64)
    sequence, before = with_ends(symbols, np.repeat(np.arange(300), [len(t) for t in texts]), 300)
    counted = []
    for depth in (1, 2, 3):
        places, key = suffix_tree.contexts(sequence, before, depth)
        entries, counts = np.unique(key << BITS | sequence[places + 1], return_counts=True)
        keys, of = np.unique(entries >> BITS, return_inverse=True)
        counted.append((keys, np.bincount(of, counts).astype(np.int64), entries[::2], counts[::2]))
    tree = grow_tree(np.full(7, 1 / 7), counted)
    assert all(len(keys) for keys, *_ in tree.levels[:2])
    for context in ([END], [END, 3], [1, 2, 3], [2, 3, 4, 5], [6, 6, 6]):
        chances = []
        for symbol in range(7):
            whole = np.array([*context, symbol])
            chances.append(tree.probabilities(whole, np.arange(1, len(whole)))[-1])
        assert sum(chances) == pytest.approx(1)


def test_scores_count_words_and_learn_from_context(spark):
    draw = random.Random(2)
    texts = [" ".join(("Red", "green", "blue")[(i + j) % 3] for j in range(draw.randrange(5, 40))) for i in range(400)]
    rows = [(i, t, i % 5 != 1, "own") for i, t in enumerate(texts)]
    rows += [(500, None, True, ""), (501, "", False, ""), (502, "Unseen wörd red", False, ""), (502, "Unseen wörd red", False, ""), (None, "red " * 9000, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, word string").repartition(3)
    tokens = [(i, bool(learn), [w.lower() for w in (t or "").split()] + [None]) for i, t, learn, _ in rows]
    counts = Counter(w for _, learn, ws in tokens if learn for w in ws)
    every = counts.total() + 0.5 * (len(counts) + 1)
    want = [
        (i, learn, len(ws), sum(w in counts for w in ws), counts.total(), round(sum(math.log10((counts[w] + 0.5) / every) for w in ws), 6))
        for i, learn, ws in tokens
    ]
    found = score_texts(docs).collect()
    assert as_bag([(*r[:5], round(r.base_score, 6)) for r in found]) == as_bag(want)
    held_out = [r for r in found if r.doc_id and r.doc_id < 400 and not r.learn]
    assert sum(r.score for r in held_out) > 0.3 * sum(r.base_score for r in held_out)
    assert all(r.score <= 0 for r in found)


def test_scores_learn_from_contexts_that_occur_twice(spark, monkeypatch):
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(2000)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    rows = [(i, " ".join(draw.choices(vocabulary, k=1000)), True) for i in range(300)]
    rows += [(300, passage, True), (301, passage, True), (302, passage, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    assert found[302].score > 0.2 * found[302].base_score
    # The scores don't depend on how the contexts are dealt to tasks.
    monkeypatch.setattr(suffix_tree, "LEAST_TOKENS", 30_000)
    assert {r.doc_id: r.score for r in score_texts(docs).collect()} == pytest.approx({i: r.score for i, r in found.items()})


def test_scores_without_anything_to_learn_from(spark):
    schema = "doc_id long, text string, learn boolean"
    assert score_texts(spark.createDataFrame([], schema)).collect() == []
    row = score_texts(spark.createDataFrame([(1, "a b", False)], schema)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)


def test_rare_words_are_told_apart_by_their_last_byte():
    import pyarrow as pa

    symbols = Symbols(["the", "of"])
    found = symbols.of(pa.array(["x", "of", "the", "best", "west"]).slice(1))
    assert found.tolist() == [2, 1, 3 + ord("t"), 3 + ord("t")]
