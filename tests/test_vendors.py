"""Check vendor clusters, PO networks and similarity against all-pairs comparison of synthetic names."""

import random
from collections import Counter
from itertools import combinations

import pytest

from billsift.operators import similarity
from billsift.plans import vendors
from tests.support import assert_same_rows, connected_components, invoice, table

EDGE_CASE_NAMES = [
    "",
    " ",
    "--",
    "A",
    "a.",
    "ab",
    "Café Nord Bistro",
    "Cafe\u0301 Nord Bistro",
]
LENGTH_BOUNDARY_NAMES = [
    "abcdefghi",
    "abcdefghij",
    "abcdefghik",
    "bacdefghij",
    "\U00020000bcdefghij",
]


def folded(name):
    return "".join(c for c in name.lower() if c.isalpha() or c.isdecimal())


def generate_misspelled_names(vendor_count, seed):
    rng, names = random.Random(seed), []
    for _ in range(vendor_count):
        name = (
            "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(5, 22)))
            + " Supplies Ltd"
        )
        for _ in range(rng.randrange(1, 6)):
            names += [name, rng.choice([name, name.upper(), name + "."])]
            pos = rng.randrange(len(name))
            name = (
                name[:pos]
                + rng.choice(["", "x", "xy"])
                + name[pos + rng.randrange(2) :]
            )
    return names


def is_one_edit_apart(first, second):
    def drop_char(text, pos):
        return text[:pos] + text[pos + 1 :]

    shorter, longer = sorted((first, second), key=len)
    return any(
        drop_char(longer, i)
        == (shorter if len(shorter) < len(longer) else drop_char(shorter, i))
        for i in range(len(longer))
    )


@pytest.mark.usefixtures("at_any_size")
def test_name_clusters_match_reference(spark):
    chain = ["q" * n + "z" * (30 - n) for n in range(31)]
    counts = Counter(
        generate_misspelled_names(40, 1)
        + chain
        + EDGE_CASE_NAMES
        + LENGTH_BOUNDARY_NAMES
    )

    def is_match(a, b):
        return a == b != "" or (min(len(a), len(b)) >= 10 and is_one_edit_apart(a, b))

    edges = [pair for pair in combinations(counts, 2) if is_match(*map(folded, pair))]
    expected = [
        (
            name,
            min(members, key=lambda n: (-counts[n], n)),
            len(members),
            sum(counts[n] for n in members) / 4,
        )
        for name, members in connected_components(counts, edges).items()
    ]
    invoices = [
        invoice("I", name, "0.25", "Paid-in-Full")
        for name in [*counts.elements(), None]
    ]
    assert_same_rows(vendors.cluster_vendor_names(table(spark, invoices)), expected)


@pytest.mark.usefixtures("at_any_size")
def test_po_networks_match_reference(spark):
    rng = random.Random(4)
    vendor_orders = [
        (f"V{rng.randrange(150)}", f"PO{rng.randrange(200)}") for _ in range(200)
    ]
    vendor_orders += [(f"B{n}", "BLANKET") for n in range(100)] * 2
    vendor_orders += [(f"C{n}", f"L{n + step}") for n in range(60) for step in (0, 1)]
    vendor_orders += [("Alone", None), ("Apart", None), ("", ""), (" ", "")]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(vendor_orders, 2)
        if x == y and x is not None
    ]
    expected = [
        (
            name,
            min(members),
            len(members),
            len({o for v, o in vendor_orders if v in members and o is not None}),
        )
        for name, members in connected_components(
            {vendor for vendor, _ in vendor_orders}, edges
        ).items()
    ]
    null_vendor_orders = [(None, "BLANKET"), (None, "L1"), (None, "ORPHAN")]
    invoices = [
        invoice(vendor=vendor, pono=order)
        for vendor, order in vendor_orders + null_vendor_orders
    ]
    assert_same_rows(vendors.find_po_networks(table(spark, invoices)), expected)


@pytest.mark.usefixtures("at_any_size")
def test_similar_names_have_high_recall_and_no_false_positives(spark, monkeypatch):
    numbered = [f"One-time vendor of sundry goods {n:03d}" for n in range(0, 400, 4)]
    names = sorted(
        {
            *generate_misspelled_names(60, 2),
            *numbered,
            *EDGE_CASE_NAMES,
            "aaaa",
            "aaaaa",
        }
    )
    trigrams = {
        n: {folded(n)[i : i + 3] for i in range(len(folded(n)) - 2)} for n in names
    }
    jaccard_scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations([name for name in names if trigrams[name]], 2)
    }
    expected = {
        (*pair, score) for pair, score in jaccard_scores.items() if score >= 0.8
    }
    invoices = table(spark, [invoice(vendor=name) for name in [*names, *names, None]])

    actual = [tuple(row) for row in vendors.find_similar_names(invoices).collect()]
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected

    monkeypatch.setattr(similarity, "CROWDED_BUCKET", 1)
    assert_same_rows(vendors.find_similar_names(invoices), actual)
