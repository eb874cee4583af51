import math
import random
import re
from collections import Counter, defaultdict

from segmenta.llm import url_filter

RULES = [("com/", "allow"), ("bad.com/x/", "block"), ("good.bad.com/x/", "allow"), ("net/", "block")]


def _split(url):
    found = re.search(r"://", url or "")
    rest = url[found.end():] if found else ""
    host = re.split(r"[/?#]", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split(r"[?#]", rest[len(host):])[0]


def _rule(host, path):
    fit = [(len(r), r, v) for r, v in RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return max(fit)[1:] if fit else (None, None)


def _chance(counts, context, char):
    """Witten-Bell blend of all shorter contexts, written as its recursion."""
    after = counts[context]
    lower = _chance(counts, context[1:], char) if context else 1 / url_filter.ALPHABET
    n, kinds = sum(after.values()), len(after)
    return (after[char] + kinds * lower) / (n + kinds) if n else lower


def test_equals_plain_python(spark):
    rng = random.Random(6)
    words = ["news", "pills", "casino", "blog", "shop", "été"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'good.bad.', 'BAD.'])}{rng.choice(words)}.{rng.choice(['com', 'net', 'org', 'bad.com'])}{rng.choice(['', '/', '/x/', '/x/y?z=1', '#t'])}" for _ in range(300)]
    urls += [None, "", "no scheme", "://", "a://b://c/d", "http://u:1@H.com:80/p;q\nr", "http://x.com?u=http://y.net/", "http://" + "a" * 5000 + ".org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").selectExpr("*", "1 as host", "2 as gram")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    counts = {"allow": defaultdict(Counter), "block": defaultdict(Counter)}
    for url in urls:
        host, path = _split(url)
        verdict = _rule(host, path)[1]
        padded = "\n" * 4 + host + path
        for i in range(4, len(padded)) if verdict else ():
            for order in range(5):
                counts[verdict][padded[i - order:i]][padded[i]] += 1
    allowed, blocked = [], []
    for i, url in enumerate(urls):
        host, path = _split(url)
        rule, verdict = _rule(host, path)
        padded = "\n" * 4 + host + path
        ratios = [math.log(_chance(counts["allow"], padded[j - 4:j], padded[j]) / _chance(counts["block"], padded[j - 4:j], padded[j])) for j in range(4, len(padded))]
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert abs(got[i].score - (sum(ratios) / len(ratios) if ratios else 0)) < 1e-9
        if rule:
            assert got[i].verdict == verdict
        else:
            (allowed if got[i].verdict == "allow" else blocked).append(got[i].score)
    assert min(allowed) >= max(blocked)


def test_no_examples_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/"), (None, None)], "page_id bigint, url string")
    assert [r.verdict for r in url_filter.judge_urls(pages, []).collect()] == ["allow"] * 3
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
