import re

from quarry.llm.url_filter import PAGE_RULES, judge_urls, rule_table

URLS = [
    None, "", "no scheme/fr/", "http://", "http:///x", "http://org", "http://org/", "HTTP://A.Example.ORG/es/1?x=/",
    "http://example.org/en/12", "http://example.org/en/2", "http://notexample.org/es/1", "https://a.b.com/fr/1#y",
    "https://com/de/", "https://com/de", "https://x.com?u=://org/", "ftp://x.net/fr/", "http://a..org/q\nr", "x://y://org/",
    "http://example.org/es/1", "http://example.org/es/1", "http://ÄB.org/",
]


def expected(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]) if m else ""
    path = m[2] if m else ""
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return (host, path, best and best[0] + best[1], best[2] if best else "allow")


def test_matches_direct_comparison(spark):
    df = spark.createDataFrame([(i, u, "kept", "old", 1) for i, u in enumerate(URLS)], "page_id long, url string, block string, rule string, best int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, rule_table(spark, PAGE_RULES)).collect()}
    assert got == {i: expected(u, PAGE_RULES) for i, u in enumerate(URLS)}


def test_long_list_has_no_false_positives(spark):
    rules = [(f"h{i}.net", f"/p{i % 7}", "block") for i in range(3000)]
    df = spark.createDataFrame([(i, f"http://a.h{i}.net/p{i % 5}x") for i in range(0, 6000, 3)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(df, rule_table(spark, rules)).collect()}
    assert got == {i: "block" if i < 3000 and i % 7 == i % 5 else "allow" for i in got}
    assert judge_urls(df.limit(0), rule_table(spark, rules)).count() == 0
