"""Top-k search, URL rules and connected components against brute force."""

from __future__ import annotations

import random

from heatwave.llm import components, topk, urlrules


def brute_top_k(rows, k):
    vectors = {i: [int(1024 * x // 1) for x in v] for i, v in rows
               if v is not None and all(x is not None and abs(x) < float("inf") for x in v)}
    out = set()
    for q, a in vectors.items():
        if q % 3 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q and len(a) == len(b))
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return out


def test_top_k_with_ties_and_unusable_vectors(spark):
    random.seed(3)
    rows = [(i, [random.choice([-0.5, 0.0, 0.25, 0.7, 3.3]) for _ in range(3)]) for i in range(80)]
    rows += [(80, None), (81, [1.0, None, 0.0]), (82, [float("nan"), 0.0, 0.0]), (83, [float("inf"), 0.0, 0.0]),
             (84, [1.0, 2.0]), (87, [2.0, 2.0]), (90, [0.1, 0.1, 0.1, 0.1])]
    vectors = topk.quantized(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id", "embedding", 1024)
    found = topk.top_k(vectors, vectors.where("id % 3 = 0"), k=5, block=20, query_block=10)
    assert {tuple(r) for r in found.collect()} == brute_top_k(rows, 5)


def test_top_k_of_nothing(spark):
    vectors = topk.quantized(spark.createDataFrame([], "vec_id bigint, embedding array<double>"), "vec_id", "embedding", 1024)
    assert topk.top_k(vectors, vectors, k=5).count() == 0


def test_scores_beyond_exact_doubles(spark):
    rows = [(0, [1e12, 1.0]), (1, [1e3, 1.0]), (2, [1e30, 0.0])]
    vectors = topk.quantized(spark.createDataFrame(rows, "i bigint, v array<double>"), "i", "v", 1)
    found = {(r.query_id, r.id): r.score for r in topk.top_k(vectors, vectors, k=2).collect()}
    assert found[0, 1] == 10 ** 15 + 1 and found[1, 2] == 2 ** 63 - 1


def test_url_rules_longest_wins(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/ads/", "block"),
             ("a.example.net", "", "allow"), ("org", "/fr/", "allow")]
    hosts = ["net", "example.net", "a.example.net", "b.a.example.net", "xexample.net", "example.org", "org", "", "net."]
    paths = ["", "/", "/en/", "/en/ads/1", "/fr/x", "/en"]
    urls = [(i, h, p) for i, (h, p) in enumerate((h, p) for h in hosts for p in paths)] * 3 + [(999, None, None)]
    found = urlrules.judged_urls(
        spark.createDataFrame(urls, "id int, host string, path string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"), default="keep", ranges=5)

    def expected(host, path):
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[1:] if fits else (None, "keep")

    want = sorted((i, h or "", p or "", *map(str, expected(h or "", p or ""))) for i, h, p in urls)
    assert sorted((*r[:3], *map(str, r[3:])) for r in found.collect()) == want


def test_url_parts(spark):
    urls = ["HTTP://A.Example.com/De/x?q=/y#z", "no scheme/x", None, "https://h?x", "x://h#/p", "a://b://c/d", "://É.net/"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(
        urlrules.url_host("url"), urlrules.url_path("url")).collect()
    assert [tuple(r) for r in rows] == [("a.example.com", "/De/x"), ("", ""), ("", ""), ("h", ""), ("h", ""),
                                        ("b:", "//c/d"), ("É.net", "/")]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(5, i) for i in range(40, 90)] + [(7, 7), (99, 98), (98, 99)]
    found = {tuple(r) for r in components.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {(i, 10) for i in range(11, 31)} | {(i, 5) for i in range(40, 90)} | {(99, 98)}
