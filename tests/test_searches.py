"""The stored search index and the jobs that use it, against full scans."""

import re

import pytest
from pyspark.sql import functions as F

from tests.shop_rows import products
from vitrina.operators import search
from vitrina.plans import searches
from vitrina.sources.tables import Shop


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _listed(index):
    return {(r.block, r.gram, i) for r in index.collect() for i in r.ids}


def test_index_lists_every_short_run(spark):
    # Made-up products; the second description holds a character outside the basic plane.
    rows = [(5, "Ab", "c", "d", None), (1500, "x", "y", "z", "q📱r")]
    listed = _listed(search.search_index(spark.createDataFrame(rows, "id long, brand string, model string, category string, description string")))
    assert {(0, "", 5), (0, "ab ", 5), (0, "b c", 5), (1, "q📱r", 1500), (1, "📱", 1500), (1, "", 1500)} <= listed
    assert {b for b, _, i in listed if i == 5} == {0}


def test_updated_index_equals_a_new_one(spark):
    first = spark.range(0, 20_000, 700).select("id", *[F.lit(v).alias(c) for c, v in (("brand", "Acme"), ("model", "Pad"), ("category", "Tablets"), ("description", None))])
    changed = spark.createDataFrame([(700,), (7000,), (50_000,)], "id long")
    new = changed.filter("id <> 7000").select("id", F.lit("Зенит").alias("brand"), *[F.lit("new").alias(c) for c in ("model", "category", "description")])
    after = first.join(changed, "id", "left_anti").unionByName(new)
    assert _listed(search.updated_index(search.search_index(first), after, changed)) == _listed(search.search_index(after))


def test_a_saved_index_gives_the_answers_of_a_new_one(spark, base, tmp_path):
    search.search_index(Shop(spark, base).products).write.parquet(f"{tmp_path}/saved")
    fresh, updated = (searches.refresh_search_answers(spark, base, f"{tmp_path}/{n}", saved) for n, saved in (("a", None), ("b", f"{tmp_path}/saved")))
    # New ids are given in the order of the feed, so they agree between runs.
    assert fresh.count() == updated.count() > 0
    assert fresh.exceptAll(updated).count() == 0
    a, b = (_listed(spark.read.parquet(f"{tmp_path}/{n}/search_index")) for n in "ab")
    assert a == b


def _like(pattern):
    parts = re.findall(r"\\.|.", pattern, re.S)
    return re.compile("".join({"%": ".*", "_": "."}.get(p, re.escape(p[-1])) for p in parts), re.S)


def test_alerts_equal_a_scan_of_all_searches(spark, base, tmp_path):
    got = {(r.user_id, r["rank"], r.feed_seq, r.brand, r.model) for r in searches.search_alerts(spark, base, f"{tmp_path}/run").collect()}
    s = Shop(spark, base)
    before = {r.id for r in s.products.collect() if r.stock_quantity > 0}
    brought = {}
    for r in spark.read.parquet(f"{tmp_path}/run/feed/outcomes").filter("outcome <> 'rejected'").collect():
        brought[r.product_id] = max(r.seq, brought.get(r.product_id, 0))
    after = spark.read.parquet(f"{tmp_path}/run/feed/products").collect()
    arrived = [r for r in after if r.stock_quantity > 0 and r.id not in before]
    texts = {r.id: [t.lower() for t in (r.model, r.brand, f"{r.brand} {r.model}", r.category, r.description) if t is not None] for r in arrived}
    users = {r.id for r in s.users.collect()}
    asked = {}
    for r in s.api_requests.filter(F.col("route") == searches.SEARCH_ROUTE).select("user_id", F.lower(search.like_pattern(F.col("q"))).alias("p")).collect():
        if r.user_id in users and r.p not in (None, "%%"):
            asked.setdefault(r.user_id, set()).add(r.p)
    found = {p: {r.id for r in arrived if any(_like(p).fullmatch(t) for t in texts[r.id])} for p in set().union(*asked.values())}
    want = set()
    for user, patterns in asked.items():
        mine = [r for r in arrived if any(r.id in found[p] for p in patterns)]
        for rank, r in enumerate(sorted(mine, key=lambda r: -brought[r.id])[:50], 1):
            want.add((user, rank, brought[r.id], r.brand, r.model))
    assert got == want and got


def test_a_common_search_keeps_the_latest(spark):
    arrived = products(spark).withColumn("feed_seq", F.col("id") * 10)
    asked = spark.createDataFrame([(1, "%"), (1, "NOVA"), (2, " "), (2, None), (3, "nova"), (3, "nova")], "user_id long, q string")
    rows = sorted((r.user_id, r["rank"], r.product_id) for r in search.search_alerts(asked, arrived, k=2).collect())
    assert rows == [(1, 1, 5), (1, 2, 3), (3, 1, 3), (3, 2, 2)]
