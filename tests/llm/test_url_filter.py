import re

from changelens.llm import url_filter as uf

URLS = [
    None, "", "no scheme/en/", "http://Example.COM/en/a?q=/x#y", "https://www.example.com/en/", "https://a.www.example.com/en/b",
    "http://example.com", "http://example.com?x", "http://notexample.com/en/", "ftp://x.net/es/1", "ftp://x.net/fr", "http://x.net/fr/?",
    "http://x.org/://b.com/", "://com/", "http://\nodd host.com/p\nq", "http://y.net/de/", "http://x..com/",
]


def plain(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), v, h + p) for v, h, p in uf.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[:0:-1] if fits else (None, None))


def test_rules_equal_plain_matching(spark):
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(URLS)], "page_id long, url string, html string, host string")
    rows = {r.page_id: r for r in uf.judge_pages(pages, uf.rule_table(spark)).collect()}
    assert len(rows) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rows[i].verdict == (verdict or rows[i].verdict)
    assert rows[0].verdict == "allow"


def test_links_carry_trust_and_distrust(spark):
    link = '<p><A class="x" href="{}">x</a>'.format
    pages = spark.createDataFrame(
        [
            (1, "http://good.test/ok/", link("https://friend.test/")),
            (2, "http://bad.test/no/", ""),
            (3, "http://friend.test/", link("/inside")),
            (4, "http://shady.test/", link("//BAD.test:80/x") + link("http://bad.test")),
            (5, "http://alone.test/", None),
            (5, "http://alone.test/", None),
        ],
        "page_id long, url string, html string",
    )
    rules = uf.rule_table(spark, [("allow", "good.test", "/ok/"), ("block", "bad.test", "/no/")])
    got = sorted((r.page_id, r.verdict) for r in uf.judge_pages(pages, rules).collect())
    assert got == [(1, "allow"), (2, "block"), (3, "allow"), (4, "block"), (5, "allow"), (5, "allow")]
    assert uf.judge_pages(pages.limit(0), rules).count() == 0


def test_distrust_follows_long_chains(spark):
    """Forty made-up hosts, each linking to the next; the last is blocked."""
    rows = [(k, f"http://h{k}.test/", f'<a href="http://h{k + 1}.test/">') for k in range(40)] + [(40, "http://h40.test/no/", ""), (41, "http://free.test/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in uf.judge_pages(pages, uf.rule_table(spark, [("block", "h40.test", "/no/")])).collect()}
    assert got == dict.fromkeys(range(41), "block") | {41: "allow"}
