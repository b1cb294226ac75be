import pytest
from pyspark.sql import functions as F

from clickframe.llm import host_reputation, jobs

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_host_and_path_of_odd_urls(spark):
    # Urls made up for the test.
    urls = {"http://A.Example.com/X/y?q=/z#f": ("a.example.com", "/X/y"), "https://b.org": ("b.org", ""),
            "//c.org/x": ("", ""), None: ("", ""), "": ("", ""), "http://d.org?x=http://e.org/p": ("d.org", ""),
            "x://É.net:80/a b\nc": ("É.net:80", "/a b\nc"), "http:///p": ("", "/p"), "a\nb://h/p": ("h", "/p")}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(
        "url", *[c.alias(n) for c, n in zip(host_reputation.host_and_path(F.col("url")), ("host", "path"))]).collect()
    assert {r.url: (r.host, r.path) for r in rows} == urls


def test_longest_fitting_rule_decides(spark):
    expected = {"http://x.net/": "net/", "http://example.net/en/a": "example.net/en/", "http://w.example.net/en/": "example.net/en/",
                "http://example.net/en": "net/", "http://notexample.net/en/": "net/", "http://example.com/de/": "example.com/de/",
                "http://example.com/fr/": None, "http://a.org/fr/": "org/fr/", "http://a.org/FR/": None, "http://net/": "net/",
                "http://x.net": None, "http://aorg/fr/": None, None: None}
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    outcomes = spark.createDataFrame([], "host string, bad boolean")
    rows = host_reputation.judge(pages, outcomes, RULES).collect()
    urls = list(expected)
    assert {urls[r.page_id]: r.rule for r in rows} == expected
    assert all(r.verdict == RULES.get(r.rule, "allow") for r in rows)


@pytest.fixture(scope="module")
def outcomes(spark):
    """Pages made up for the test: a domain of bad hosts, good domains, and hosts with one page."""
    rows = [(f"h{h}.bad.example", i % 10 < 8) for h in range(20) for i in range(50)]
    rows += [(f"h{h}.good{h % 9}.example", i % 50 == 0) for h in range(80) for i in range(50)]
    rows += [("one.good1.example", True), ("one.bad.example", False), (None, True), ("h1.good1.example", None)]
    return spark.createDataFrame(rows, "host string, bad boolean")


def test_hosts_with_few_pages_follow_their_domain(spark, outcomes):
    hosts = ["h1.bad.example", "h1.good1.example", "one.good1.example", "new.bad.example", "new.example", "new.other"]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    verdicts = {hosts[r.page_id]: r.verdict for r in host_reputation.judge(pages, outcomes, {}).collect()}
    assert verdicts == {"h1.bad.example": "block", "h1.good1.example": "allow", "one.good1.example": "allow",
                        "new.bad.example": "block", "new.example": "allow", "new.other": "allow"}


def test_shares_shrink_towards_the_domain(outcomes):
    tables, overall = host_reputation.reputation(outcomes)
    domain = {r.domain: r.bad_share for r in tables["domain"].collect()}
    host = {r.host: r for r in tables["host"].collect()}
    assert 0 < overall < domain["bad.example"] < 0.81
    assert domain["good1.example"] < host["one.good1.example"].bad_share < 0.5
    assert all(r.least_bad < r.bad_share for r in host.values())


def test_hosts_that_stand_out_among_few_bad_pages_are_blocked(spark):
    # Pages made up for the test: 15% of one host's are bad, 1% of all others.
    rows = [("junk.example", i % 20 < 3) for i in range(400)]
    rows += [(f"h{h}.example", i % 100 == 0) for h in range(40) for i in range(400)]
    pages = spark.createDataFrame([(0, "http://junk.example/"), (1, "http://h1.example/")], "page_id long, url string")
    found = host_reputation.judge(pages, spark.createDataFrame(rows, "host string, bad boolean"), {}).collect()
    assert {r.page_id: r.verdict for r in found} == {0: "block", 1: "allow"}


def test_a_page_is_judged_by_its_whole_text(spark):
    # Pages made up for the test.
    junk = "win*** now&amp;&amp;&amp; big$$$ cash "
    pages = {f"<title>A quiet day</title><article><p>{junk * 20}</p></article>": True,
             f"<title>{junk}</title><p>{'The shop was open. ' * 50}</p>": False,
             f"<title>Code</title><script>{'a && b; ' * 50}</script><!-- {'## ' * 50} --><p class='$$'>Some words</p>": False,
             f"<p>Some words</p><script>{'a && b; ' * 50}": False, "": False, None: None}
    rows = spark.createDataFrame([(p,) for p in pages], "html string").select("html", jobs.junk_page(F.col("html")).alias("bad"))
    assert {r.html: r.bad for r in rows.collect()} == pages


def test_words_of_urls(spark):
    # Urls made up for the test.
    urls = {"http://www.best-casino.example/": True, "http://a.example/Poker/1": True, "http://a.example/?q=casino": False,
            "http://alphabet.example/sussex": False, "casino": False, None: False}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", jobs.bad_url(F.col("url")).alias("bad"))
    assert {r.url: r.bad for r in rows.collect()} == urls


def test_posteriors_match_a_plain_calculation(spark, outcomes):
    """One level below the other, with the strengths that the fit chose."""
    tables, overall = host_reputation.reputation(outcomes)
    counts = {}
    for r in outcomes.where("host IS NOT NULL AND bad IS NOT NULL").collect():
        for key in ("example", ".".join(r.host.split(".")[-2:]), r.host):
            n, bad = counts.get(key, (0, 0))
            counts[key] = n + 1, bad + r.bad
    above = {"example": overall}
    for level, parent in (("suffix", None), ("domain", lambda k: "example"), ("host", lambda k: k.split(".", 1)[1])):
        keys = {k: c for k, c in counts.items() if k.count(".") == ("suffix", "domain", "host").index(level)}
        strength = method_of_moments(list(keys.values()))
        found = {r[level]: r for r in tables[level].collect()}
        assert set(found) == set(keys)
        for key, (n, bad) in keys.items():
            a, b = strength * above[parent(key) if parent else key] + bad, strength * (1 - above[parent(key) if parent else key]) + n - bad
            share, deviation = a / (a + b), (a * b / ((a + b) ** 2 * (a + b + 1))) ** 0.5
            assert found[key].bad_share == pytest.approx(share)
            assert found[key].least_bad == pytest.approx(share - 1.645 * deviation)
        above = {k: r.bad_share for k, r in found.items()}


def method_of_moments(groups):
    """Size of the beta prior whose spread explains how much the shares of ``(n, bad)`` differ beyond chance."""
    if len(groups) < 2:
        return 2.0
    total = sum(n for n, _ in groups)
    mean = sum(bad for _, bad in groups) / total
    spread = sum(n * (bad / n - mean) ** 2 for n, bad in groups) - (len(groups) - 1) * mean * (1 - mean)
    between = spread / (total - sum(n * n for n, _ in groups) / total)
    return min(1000.0, max(2.0, mean * (1 - mean) / between - 1)) if between > 0 else 1000.0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "page_id long, url string")
    assert host_reputation.judge(empty, spark.createDataFrame([], "host string, bad boolean"), RULES).count() == 0
