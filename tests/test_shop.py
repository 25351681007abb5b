"""Shop queries against the same results computed in Python from the whole tables."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pytest

from tessera.plans.shop import buyers_of_site, document_append, sales_by_state
from tessera.sources.documents import parse_documents
from tessera.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shop_queries(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    orders = read_table(spark, root, "shop_orders").collect()
    customers = {c.customer_id: c for c in read_table(spark, root, "shop_customers").collect()}
    want = {o.customer_id for o in orders if 1005 in (o.site_ids or [])} & set(customers)
    buyers = buyers_of_site(spark, root).collect()
    assert sorted(r.customer_id for r in buyers) == sorted(want) and want
    assert all((r.name, r.email) == (customers[r.customer_id].name, customers[r.customer_id].email) for r in buyers)
    amounts = defaultdict(list)
    for o in orders:
        address = customers[o.customer_id].address if o.customer_id in customers else None
        amounts[address and address.state].append(o.amount)
    got = {r.state: r for r in sales_by_state(spark, root).collect()}
    assert set(got) == set(amounts)
    for state, values in amounts.items():
        row, known = got[state], [v for v in values if v is not None and not math.isnan(v)]
        assert row.sales == len(values)
        if known:
            assert (row.total_value, row.mean_value) == pytest.approx((sum(known), sum(known) / len(known)))
            assert (row.max_value, row.min_value) == (max(known), min(known))
        else:
            assert row.total_value is row.mean_value is row.max_value is row.min_value is None


def _paths(document: dict, path: str = ""):
    kinds = {dict: "object", list: "list", str: "text", bool: "boolean"}
    for name, value in document.items():
        if value is not None:
            yield path + name, kinds.get(type(value), "number")
            if isinstance(value, dict):
                yield from _paths(value, f"{path}{name}.")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_append(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    stored = [r.asDict(recursive=True) for r in read_table(spark, root, "shop_customers").collect()]
    delivered = []
    for row in read_table(spark, root, "shop_customer_docs").collect():
        try:
            delivered.append(json.loads(row.document))
        except (TypeError, ValueError):
            continue
    want = defaultdict(lambda: [0, 0])
    for side, documents in enumerate((stored, delivered)):
        for document in documents:
            for place in [("$", "object"), *_paths(document)]:
                want[place][side] += 1
    got = {(r.path, r.kind): [r.stored_documents, r.appended_documents] for r in document_append(spark, root).collect()}
    assert got == want
    merged = {r.customer_id: r.asDict(recursive=True) for r in spark.table("shop.customer_documents").collect()}
    for document in stored[:20]:
        own = merged[document["customer_id"]]
        assert own["name"] == document["name"] and own["phones"] == document["phones"]


def test_texts_that_are_no_document(spark):
    # made-up texts: only the first and the last are one JSON object
    texts = ['{"a": 1,\n "b": {"c d": "x"}}', "[1]", "3", '{"a": 2} {}', '{"a": 3}, {}', '{"a"', "", None, '{"b": null}']
    rows = parse_documents(spark.createDataFrame([(t,) for t in texts], "t string"), "t").collect()
    assert sorted((r.a, r.b and r.b["c d"]) for r in rows if r.a) == [(1, "x")] and len(rows) == 2
