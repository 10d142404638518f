"""URL rules and credentials against direct implementations."""

from __future__ import annotations

import random
import re

from cohortspark.llm.secret_scan import find_secrets, redacted
from cohortspark.llm.url_filter import judged_urls

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def judge(url: str | None) -> tuple[str, str, str | None, str]:
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0])
        path = re.split("[?#]", rest[len(host):])[0]
    fitting = [(len(rule), rule, verdict) for verdict, rule in RULES
               if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    return host, path, *(max(fitting)[1:] if fitting else (None, "allow"))


def test_urls_are_judged_by_the_longest_rule(spark):
    dice = random.Random(1)
    hosts = ["example.net", "net", "m.Example.NET", "examplenet", "example.com", "x.example.com", "notexample.com", "a.org", "org", "u@example.com", "net:80", ""]
    paths = ["", "/", "/en/", "/en", "/de/1", "/fr/x?y", "?/fr/", "#/en/", "/a\nb/", "//net/"]
    urls = [dice.choice(["http://", "https://", "", "x://y://"]) + host + path for host in hosts for path in paths] + [None, "", "://", "a://é.net/é"]
    found = judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in found] == [judge(url) for url in urls]


def test_many_rules_with_wildcards(spark):
    rules = [("block", f"site{i}.com/*/x{i}**y") for i in range(40)] + [("block", "**.bad/")]
    urls = ["http://a.site7.com/q/x7/deep/y", "http://site7.com/q/r/x7y", "http://site39.com//x39y", "http://a.b.bad/", "http://bad/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judged_urls(pages, rules).orderBy("page_id").collect()
    assert [row["rule"] for row in found] == ["site7.com/*/x7**y", None, "site39.com/*/x39**y", "**.bad/", None]
    assert {row["verdict"] for row in judged_urls(pages, []).collect()} == {"allow"}
    assert judged_urls(pages.limit(0), rules).collect() == []


def base_spans(text: str | None) -> list[tuple[int, int, str]]:
    text = text or ""
    name = "|".join("".join(f"[{c}{c.upper()}]" for c in word) for word in ("password", "passwd", "secret", "token"))
    key = "[aA][pP][iI]_?[kK][eE][yY]"
    assign = re.compile(rf"""({name}|{key})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_strong_credentials_are_all_found(spark):
    # Credentials made up for the test.
    parts = ["password", "TOKEN", "api_key", "apikey", '"', "'", " ", ":", "=", "abc", "hunter22", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
             "é", "\n", "ſecret", "K", "İ", "passwd"]
    dice = random.Random(2)
    texts = ["".join(dice.choices(parts, k=dice.randint(0, 40))) for _ in range(1500)] + [None, ""]
    frame = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, spans int")
    found = find_secrets(frame).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for row, text in zip(found, texts):
        assert [tuple(span) for span in row["spans"] if span["kind"] in ("assign", "access", "hex")] == base_spans(text), text


def test_weak_secrets_count_only_with_their_counterparts(spark):
    # Credentials made up for the test.
    weak = "q7Rk2LmZx9Tb4Vw8Yc1N"
    texts = [f"see {weak} there", f"login: jane https://db.example.org {weak}", f"login: jane {'x ' * 300}{weak}", f"login: jane {weak}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: [span["kind"] for span in row["spans"]] for row in find_secrets(frame).collect()}
    assert found == {0: [], 1: ["account", "endpoint", "secret"], 2: [], 3: ["account", "secret"]}
    clean = dict(redacted(frame).collect())
    assert clean == {0: texts[0], 1: "[account] [endpoint] [secret]", 2: texts[2], 3: "[account] [secret]"}


def test_overlapping_credentials_and_repeated_rows_are_redacted(spark):
    text = "é token=0123456789abcdef0123456789abcdef! end"
    frame = spark.createDataFrame([(1, text, "k"), (1, text, "k"), (None, text, "k"), (2, None, "k")], "doc_id long, text string, text_key string")
    found = redacted(frame).collect()
    assert sorted((tuple(row) for row in found), key=str) == [(1, "é [assign]! end", "k"), (1, "é [assign]! end", "k"), (2, None, "k"), (None, "é [assign]! end", "k")]
    assert redacted(frame.limit(0)).collect() == [] and find_secrets(frame.limit(0)).collect() == []
