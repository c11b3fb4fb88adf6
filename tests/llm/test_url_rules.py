"""URL rules against a plain comparison of every page with every rule."""

import random
import re

from shoplake.llm import url_rules


def expected(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), default=(None, None, "allow"))
    return host, path, None if best[0] is None else best[0] + best[1], best[2]


def test_rules_fit_as_in_a_plain_comparison(spark):
    rng = random.Random(4)
    label = lambda: rng.choice(["a", "b", "ab", "org", "com", "x-y"])
    name = lambda n: ".".join(label() for _ in range(rng.randint(1, n)))
    path = lambda: "/" + "/".join(rng.choices(["a", "b", "aa", ""], k=rng.randint(0, 3)))
    rules = [(name(3), path(), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = [f"http{rng.choice(['', 's'])}://{name(4).upper()}{path()}{rng.choice(['', '?q=/a', '#a'])}" for _ in range(1500)]
    urls += [None, "", "no url", "://", "ftp://org", "http://?a", "http://a.org:80/a", "x://y://org/a"] + ["http://a.org/a"] * 400
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", url_rules.F.lit(1))
    table = spark.createDataFrame([*rules, (None, "/", "block"), ("org", None, None)], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, table).collect()}
    assert got == {i: expected(u, rules) for i, u in enumerate(urls)}
    assert url_rules.judge(pages.limit(0), table).count() == 0
    assert {r.verdict for r in url_rules.judge(pages, table.limit(0), otherwise="block").collect()} == {"block"}
