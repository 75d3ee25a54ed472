"""Address rules against a plain version, and the spelling model on names it has not seen. All addresses are invented."""

import random
import re

import pytest

from sluice.llm.url_filter import fit_url_model, judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block", "a.example.org": "allow"}
BAD = "casino poker betting slots jackpot".split()
GOOD = "garden library museum weather kitchen".split()


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"http://{pre}{word}{post}.com/en/{k}", word in BAD) for word in BAD + GOOD for k, (pre, post) in enumerate([("", ""), ("www.", "-x"), ("my", "4")])]
    return fit_url_model(spark.createDataFrame([*rows, ("http://x.com", None)], "url string, blocked boolean"))


def plain(url):
    """Host, path and the longest rule, by regular expressions and a loop."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in RULES:
        name, _, rest = rule.partition("/")
        prefix = rule[len(name) :]
        if (host == name or host.endswith("." + name)) and path.startswith(prefix):
            fits.append((len(rule), len(name), rule))
    return host, path, max(fits)[2] if fits else None


def test_rules_equal_a_plain_version(spark, model):
    random.seed(5)
    hosts = ["org", "Example.ORG", "a.example.org", "b.a.example.org", "notexample.org", "x.com", "com", "", "É.org", "example.org.", "u:p@x.com:80"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?q=/es/", "/fr/x", "/de/#/fr/", "?a", "#://b.org/", "/fr/\n/ü"]
    urls = [None, "", "no scheme", "://", "http://", "://org/"] + [f"http://{h}{p}" for h in hosts for p in paths]
    df = spark.createDataFrame([(k % 90, u, 1) for k, u in enumerate(urls)], "page_id int, url string, score int")
    got = sorted(((r.page_id, r.host, r.path, r.rule or "") for r in judge_urls(df, model, RULES).collect()))
    assert got == sorted((k % 90, *plain(u)[:2], plain(u)[2] or "") for k, u in enumerate(urls))
    verdicts = {r.rule: r.verdict for r in judge_urls(df, model, RULES).where("rule is not null").collect()}
    assert verdicts == RULES
    assert judge_urls(df.limit(0), model, {}).count() == 0


def test_model_judges_new_names(spark, model):
    new = [("http://free-casino9.net/a", "block"), ("https://pokerslots.org", "block"), ("http://the-garden.org/x", "allow"), ("http://museumweather.net", "allow")]
    df = spark.createDataFrame(new, "url string, page_id string")
    assert {r.page_id for r in judge_urls(df, model, {}).where("verdict != page_id").collect()} == set()


def test_unusable_rules_and_labels_are_refused(spark):
    df = spark.createDataFrame([("http://a.b", True)], "url string, blocked boolean")
    with pytest.raises(ValueError, match="to allow"):
        fit_url_model(df)
    with pytest.raises(ValueError, match="unknown verdicts"):
        judge_urls(df, None, {"a.b": "maybe"})
