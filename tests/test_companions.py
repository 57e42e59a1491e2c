"""Companion products against plain counting."""

import random
from collections import Counter
from itertools import combinations

from chainlens.operators import companions as c


def test_groups_equal_plain_counting_also_with_a_product_in_a_third_of_all_orders(spark):
    rng = random.Random(5)
    orders = {f"o{k}": set(rng.choices([f"p{n:02d}" for n in range(60)], k=rng.randint(1, 4))) for k in range(600)}
    for k in range(0, 600, 3):
        orders[f"o{k}"].add("everywhere")
    for k in range(40):
        orders[f"o{k}"] |= {"left", "right"}
    rows = [(o, p) for o, held in orders.items() for p in held] * 2 + [("o1", None), ("o2", None)]
    pairs = c.product_pairs(spark.createDataFrame(rows, "order_id string, product_id string").repartition(5))

    count = Counter(p for held in orders.values() for p in held)
    rank = {p: k for k, p in enumerate(sorted(count, key=lambda p: (-count[p], p)), 1)}
    shared = Counter(tuple(sorted(pair, key=rank.get)) for held in orders.values() for pair in combinations(held, 2))
    shared = {pair: n for pair, n in shared.items() if n >= c.MIN_ORDERS}
    assert {(r.companion_id, r.product_id): r.orders_together for r in pairs.collect()} == shared

    companion = {}
    for (high, low), n in sorted(shared.items(), key=lambda x: (-x[1], rank[x[0][0]])):
        companion.setdefault(low, (high, n))
    want = {}
    for product, (other, n) in companion.items():
        anchor = other
        while anchor in companion:
            anchor = companion[anchor][0]
        want[product] = (other, n, anchor)
    assert {r.product_id: (r.companion_id, r.orders_together, r.anchor_id) for r in c.companion_groups(pairs).collect()} == want


def test_a_long_chain_leads_to_its_first_product(spark):
    links = [(f"p{k:03d}", f"p{k + 1:03d}", 3, k + 1) for k in range(100)]
    groups = c.companion_groups(spark.createDataFrame(links, "companion_id string, product_id string, orders_together long, companion_rank long"))
    assert {r.anchor_id for r in groups.collect()} == {"p000"}


def test_target_is_where_the_anchor_has_most_stock(spark):
    groups = spark.createDataFrame([("a", "x", 3, "x"), ("b", "a", 4, "x"), ("c", "y", 3, "y")], "product_id string, companion_id string, orders_together long, anchor_id string")
    stock = spark.createDataFrame(
        [(1, "x", "L1", "Z1", None), (2, "x", "L2", "Z2", 5), (3, "x", "L3", "Z3", 5), (4, "a", "L1", "Z1", 99)],
        "inventory_id long, product_id string, location_id string, zone string, qty_on_hand long",
    )
    bins = spark.createDataFrame([(f"L{k}", f"A{k}") for k in (1, 2, 3)], "location_id string, aisle string")
    got = {r.product_id: (r.target_zone, r.target_aisle) for r in c.companion_slots(groups, stock, bins).collect()}
    assert got == {"a": ("Z2", "A2"), "b": ("Z2", "A2"), "c": (None, None)}
