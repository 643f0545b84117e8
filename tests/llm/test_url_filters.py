"""Address rules against plain Python, and blocks passed on over made-up alias links."""

from ledgerline.llm.url_filters import judge_urls, parse_rules

RULES = ["allow com/", "block example.com/en/", "allow www.example.com/en/", "block net/es/", "block net/fr/"]
SCHEMA = "page_id long, url string, html string, host string"


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    best = None
    for line in RULES:
        verdict, name = line.split()
        at = name.index("/")
        if (host == name[:at] or host.endswith("." + name[:at])) and path.startswith(name[at:]):
            if best is None or len(name) > len(best[0]):
                best = name, verdict
    return host, path, *(best or (None, "allow"))


def test_rules_match_plain_python(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1", "http://www.example.com/en",
            "https://m.example.com/en/4?x=http://a.net/es/", "http://badexample.com/en/1",
            "http://a.net/es/#top", "http://net/fr/", "http://a.net?/es/", "http://a.NET/ES/",
            "x://a.b.www.example.com/en/", "http://é.example.com/en/\nz", "http://É.net/es/", "://com/",
            "http://a.net/es/://b.com/", "http://a.net/es/"]
    frame = spark.createDataFrame([(i, u, None, "clash") for i, u in enumerate(urls)], SCHEMA)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(frame, parse_rules(RULES)).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}


def test_blocks_reach_aliases_unless_allowed(spark):
    """Made-up pages that name their canonical or refreshed address."""
    link = '<head><link href="{}" rel="canonical"></head>'
    rows = [(1, "http://a.org/1", link.format("http://b.net/es/1")),
            (2, "http://c.org/2", "<META http-equiv='refresh' content='0; url=http://a.org/1'>"),
            (3, "http://d.org/3", link.format("http://b.net/es/3")),
            (4, "http://e.com/3", link.format("http://d.org/3")),
            (5, "http://f.org/5", "<p>no link</p>"), (1, "http://a.org/1", link.format("http://a.org/1"))]
    frame = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    got = sorted((r.page_id, r.verdict) for r in judge_urls(frame, parse_rules(RULES)).collect())
    assert got == [(1, "block"), (1, "block"), (2, "block"), (3, "allow"), (4, "allow"), (5, "allow")]
    more = spark.createDataFrame([("http://f.org/5", "http://a.org/1")], "url string, target string")
    assert {r.verdict for r in judge_urls(frame, parse_rules(RULES), more).where("page_id = 5").collect()} == {"block"}


def test_blocks_reach_aliases_named_by_relative_links(spark):
    """Made-up pages whose links leave out the scheme, the host or the folder."""
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://c.org/1", link.format("//b.net/es/1")), (2, "http://b.net/go/2", link.format("/es/2")),
            (3, "http://b.net/go/3", '<meta http-equiv="refresh" content="0; url=../fr/3">'),
            (4, "http://c.org/4", '<base href="http://b.net/es/">' + link.format("4")),
            (5, "http://b.net/go/5", link.format("mailto:x")), (6, "http://b.net/go/6", link.format("//[b/es/")),
            (7, "http://b.net/go/7", link.format("/next?to=http://b.net/es/2"))]
    frame = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    got = {r.page_id: r.verdict for r in judge_urls(frame, parse_rules(RULES)).collect()}
    assert got == {i: "block" if i < 5 else "allow" for i in range(1, 8)}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), parse_rules(RULES)).collect() == []
