"""Fraud rings and similar merchant names against direct computations."""

import random
from collections import Counter, defaultdict

import pytest

from cardlake.plans import queries
from cardlake.plans.misspellings import similar_names
from cardlake.plans.rings import card_merchant_rings, ring_of_cards
from tests.helpers import as_bag


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def compared(names):
    pairs = []
    for a, n in names.items():
        for b, m in names.items():
            if (n, [-ord(c) for c in a] + [1]) < (m, [-ord(c) for c in b] + [1]) and abs(len(a) - len(b)) < 3:
                edits = distance(a, b)
                if edits <= min(2, max(len(a), len(b)) // 5):
                    pairs.append((a, b, edits, n, m))
    return pairs


def test_similar_names_equal_comparing_all(spark):
    draw = random.Random(4)
    names = {}
    for _ in range(60):
        name = "".join(draw.choice("abcdé 😀") for _ in range(draw.choice([2, 4, 5, 8, 9, 10, 12, 30])))
        for _ in range(4):
            names[name] = draw.randrange(1, 4)
            at = draw.randrange(len(name) + 1)
            name = name[:at] + draw.choice(["", "x", "é"]) + name[at + draw.randrange(2) :]
    long = "very long name " * 30
    names |= {long: 5, long[:200] + long[201:]: 5, long[1:] + "s": 4, "": 1}
    rows = spark.createDataFrame([*names.items(), (None, 3)], "merchant_name string, transactions long").repartition(3)
    want = compared(names)
    assert as_bag(similar_names(rows).collect()) == as_bag(want) and len(want) > 50
    assert similar_names(rows.limit(0)).collect() == []


def test_similar_merchants_of_the_exports(spark, small_tables):
    names = {r.merchant_name: r.transactions for r in queries.merchant_master(spark, small_tables).collect()}
    assert as_bag(queries.merchant_misspellings(spark, small_tables).collect()) == as_bag(compared(names))


def connected(rows):
    """Rings of (card, merchant, fraud) rows by joining sets."""
    seen, hit = defaultdict(set), defaultdict(Counter)
    for card, merchant, fraud in rows:
        if card and merchant and merchant.split():
            name = " ".join(merchant.lower().split())
            seen[name].add(card)
            hit[name].update([card] * (fraud == 1))
    hit = {m: +cards for m, cards in hit.items()}
    hit = {m: cards for m, cards in hit.items() if len(cards) >= 2 and 5 * len(cards) >= len(seen[m])}
    groups = []
    for cards in hit.values():
        apart = [g for g in groups if not g & set(cards)]
        groups = [*apart, set(cards).union(*[g for g in groups if g & set(cards)])]
    ring = {card: min(g) for g in groups for card in g}
    of_card = defaultdict(list)
    for cards in hit.values():
        for card, n in cards.items():
            of_card[card].append(n)
    return [(ring[c], "card", c, len(n), sum(n)) for c, n in of_card.items()] + [
        (ring[min(cards)], "merchant", m, len(cards), cards.total()) for m, cards in hit.items()
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_equal_joining_sets(spark, seed):
    draw = random.Random(seed)
    # Cards and merchants are made up for the test.
    rows = [(f"c{draw.randrange(80):02}", f"Shop  {draw.randrange(50)}", int(draw.random() < 0.3)) for _ in range(260)]
    rows += [(f"c{i:02}", "busy", 0) for i in range(60)] + [("c01", "Busy ", 1), ("c02", "busy", 1), (None, "shop 1", 1), ("c03", None, 1), ("c04", "  ", 1)]
    table = spark.createDataFrame(rows, "cc_num string, merchant string, is_fraud int")
    want = connected(rows)
    assert as_bag(card_merchant_rings(table).collect()) == as_bag(want) and len({r[0] for r in want}) > 1
    assert card_merchant_rings(table.limit(0)).collect() == []


def test_long_chains_are_one_ring(spark):
    cards = list(range(100, 160))
    random.Random(3).shuffle(cards)
    links = [(f"m{i}", str(card)) for i, pair in enumerate(zip(cards, cards[1:], strict=False)) for card in pair]
    found = ring_of_cards(spark.createDataFrame(links, "merchant string, card string")).collect()
    assert {r.ring for r in found} == {"100"} and len(found) == 60
