"""Hosts, paths, rules and learned templates."""

from pyspark.sql import functions as F

from vitrine.llm import url_filter


def test_rules_and_odd_urls(spark):
    cases = {
        "https://A.Example.org/en/1?x": ("a.example.org", "/en/1", "example.org/en/1", "block"), "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "x://badorg/": ("badorg", "/", None, "allow"), "http://org": ("org", "", None, "allow"), "http://s.com/de/1#a/b": ("s.com", "/de/1", "com/de/", "block"),
        "no host": ("", "", None, "allow"), None: ("", "", None, "allow"), "a://b?c://d/e": ("b", "", None, "allow"), "": ("", "", None, "allow"), "://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages).collect()}
    assert found == dict(enumerate(cases.values()))
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_templates_learn_from_labelled_pages(spark):
    rows = [("h", f"/spam/{i}", 1 if i < 30 else None) for i in range(60)] + [("h", f"/news/{i}", 0 if i < 30 else None) for i in range(60)] + [("h", f"/blog/{i}", 0) for i in range(40)]
    found = {r.path: r for r in url_filter.path_templates(spark.createDataFrame(rows, "host string, path string, blocked int")).collect()}
    assert found["/spam/59"].template == "/spam/*" and found["/spam/59"].share > 0.8
    assert found["/news/59"].template == "/blog|news/*" and found["/news/59"].share < 0.1


def test_templates_without_labelled_pages_take_those_of_other_hosts(spark):
    urls = [f"http://{h}.example.{d}/{s}/{i}" for h, d in (("a", "com"), ("b", "org"), ("c", "net")) for s in ("de", "es", "fr") for i in range(20)]
    urls += [f"http://c.example.net/new/{i}" for i in range(20)]
    rules = {"com/de/": "block", "com/fr/": "allow", "example.org/es/": "block", "org/fr/": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {(r.host, r.path.split("/")[1]): (r.verdict, r.share is None) for r in url_filter.judge(pages, rules).filter("rule is null").collect()}
    assert found == {
        ("a.example.com", "es"): ("block", False), ("b.example.org", "de"): ("block", False), ("c.example.net", "de"): ("block", False),
        ("c.example.net", "es"): ("block", False), ("c.example.net", "fr"): ("allow", False), ("c.example.net", "new"): ("allow", True)}


def test_own_domain_before_all_hosts(spark):
    rows = [("a.x.com", f"/p/x{i}", 1) for i in range(10)] + [("a.y.com", f"/p/y{i}", 0) for i in range(50)] + [(h, f"/p/{h}{i}", None) for h in ("b.x.com", "b.y.com", "z") for i in range(10)]
    found = {r.host: r.share for r in url_filter.path_templates(spark.createDataFrame(rows, "host string, path string, blocked int")).collect()}
    assert found["b.x.com"] > 0.7 and found["b.y.com"] < 0.1 and 0.1 < found["z"] < 0.3


def test_sections_keep_their_branches_however_many_there_are(spark):
    def shares(others):
        rows = [("h", f"/de/{i}", 1) for i in range(15)] + [("h", f"/fr/{i}", 0) for i in range(7)] + [("h", f"/en/{i}", None) for i in range(9)]
        rows += [("h", f"/s{n}/{i}", None) for n in range(others) for i in range(6)] + [("h", f"/rare{n}/1", None) for n in range(others)]
        found = url_filter.path_templates(spark.createDataFrame(rows, "host string, path string, blocked int")).collect()
        return {r.path: (r.template, r.share) for r in found if r.path in ("/de/1", "/fr/1", "/en/1", "/s0/1", "/rare0/1")}

    few, many = shares(1), shares(40)
    assert few == many
    assert many["/de/1"][1] > 0.8 and many["/fr/1"][1] < 0.3 and many["/en/1"] == ("/en/*", None) and many["/rare0/1"] == ("/*/*", None)


def test_sections_nine_levels_down_are_told_apart(spark):
    start = "https://{}/a/b/c/d/e/f/g/h/{}/page{}"
    # Blocked and allowed hosts made up for the test; the judged host has no rule of its own.
    rows = [(start.format(host, section, i),) for i in range(12) for host, section in (("blocked.example", "bad"), ("fine.example", "good"), ("other.example", "bad"), ("other.example", "good"))]
    rows += [("https://other.example/" + "x/" * 300 + "end",)]
    pages = spark.createDataFrame(rows, "url string").withColumn("page_id", F.monotonically_increasing_id())
    found = url_filter.judge(pages, {"blocked.example/": "block", "fine.example/": "allow"}).filter("host = 'other.example'").collect()
    verdicts = {(r.path.split("/")[9], r.verdict) for r in found}
    assert verdicts == {("bad", "block"), ("good", "allow"), ("x", "allow")}
