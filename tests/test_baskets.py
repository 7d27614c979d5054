"""Products bought together, against counting all sets of small invoices."""

from __future__ import annotations

import random
from itertools import combinations

from tidewater.operators import baskets

LINES = "invoice_no string, stock_code string, quantity string"


def _counted(lines, support):
    invoices = {}
    for invoice, product, quantity in lines:
        if invoice is not None and quantity is not None and quantity.isdigit() and int(quantity) > 0:
            invoices.setdefault(invoice, set()).add(product)
    products = sorted({p for bought in invoices.values() for p in bought})
    found = {}
    for size in range(2, len(products) + 1):
        for chosen in combinations(products, size):
            n = sum(bought.issuperset(chosen) for bought in invoices.values())
            if n and n >= support * len(invoices):
                found[",".join(chosen)] = (size, n, n / len(invoices))
    return found


def test_sets_equal_brute_force(spark):
    rng = random.Random(3)
    lines = [(f"i{rng.randrange(50)}", f"p{int(9 * rng.random() ** 2)}", rng.choice(["1", "12", "1", "0", "-1", "x", None])) for _ in range(400)]
    lines += [(None, "p1", "1"), ("i1", "p1", "1\n"), ("long", "p0", "1")] + [("long", f"rare{i}", "1") for i in range(500)]
    rows = baskets.frequent_sets(baskets.invoice_products(spark.createDataFrame(lines, LINES)), "0.1").collect()
    frequent = [line for line in lines if not line[1].startswith("rare") and line[2] != "1\n"]
    assert {r["products"]: (r["size"], r["invoices"], r["support"]) for r in rows} == _counted(frequent, 0.1)
    assert len({r["size"] for r in rows}) > 1


def test_no_counting_line_gives_no_set(spark):
    assert baskets.frequent_sets(spark.createDataFrame([], LINES).select("invoice_no", "stock_code")).collect() == []
