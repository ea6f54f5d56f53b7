"""URL rules: every rule tried on every URL finds the same as the index."""

import random
import re

from rollbook.llm.url_rules import PAGE_RULES, SPAM_PATTERNS, Rule, judge, rule_index, token_uses

SCHEMA = "page_id bigint, url string"


def verdicts(spark, urls, rules):
    rows = spark.createDataFrame(list(enumerate(urls)), SCHEMA)
    return [tuple(r)[1:] for r in judge(rows, rules).orderBy("page_id").collect()]


def test_longest_host_rule_wins_then_patterns(spark):
    rules = PAGE_RULES + SPAM_PATTERNS
    found = verdicts(spark, [
        "https://m.Example.ORG/en/12?x#y", "http://notexample.org/es/1", "http://com.example.net/fr/", "https://a.com/fr/x://b.org/",
        "https://cheap-pills.example.net/en", "https://cheap-pills.example.org/en", "https://net/pills", "http://example.org", "example.org/es/", None, "", "://",
    ], rules)
    assert found == [
        ("m.example.org", "/en/12", "example.org/en/1", None, "block"),
        ("notexample.org", "/es/1", "org/", None, "allow"),
        ("com.example.net", "/fr/", None, None, "allow"),
        ("a.com", "/fr/x://b.org/", "com/fr/", None, "allow"),
        ("cheap-pills.example.net", "/en", None, "|*^pills^", "block"),
        ("cheap-pills.example.org", "/en", "org/", None, "allow"),
        ("net", "/pills", None, None, "allow"),
        ("example.org", "", None, None, "allow"),  # a rule's path must be there
        *[("", "", None, None, "allow")] * 4,
    ]


def test_index_finds_what_all_rules_find(spark):
    draw = random.Random(3)
    words = ["a", "bb", "ads", "shop", "x1", "ä"]
    glue = [".", "-", "/", "_", ""]
    text = lambda n: "".join(draw.choice(words) + draw.choice(glue) for _ in range(n))
    rules = [Rule(draw.choice(["", "^", "*", "|", "|*^"]) + text(2).replace("-", draw.choice("-*^")), draw.choice(["allow", "block"])) for _ in range(60)]
    urls = [f"http://{text(3)}/{text(3)}" for _ in range(400)] + [None]
    found = verdicts(spark, urls, rules)
    decided = 0
    for host, path, rule, pattern, verdict in found:
        fitting = [r for r in rules if re.search(r.expression, host + path)]
        best = max(fitting, key=lambda r: r.strength, default=None)
        assert (rule or pattern) == (best and best.text)
        assert verdict in {r.action for r in fitting if r.text == best.text} if best else verdict == "allow"
        decided += best is not None
    assert 20 < decided < len(urls)


def test_rules_are_filed_under_their_rarest_token(spark):
    rule = Rule("ads.example.org/banner/1", "block")
    addresses = spark.createDataFrame([("ads.example.org", "/x"), ("example.org", "/banner"), ("ads.org", "/banner")], "host string, path string")
    uses = token_uses(addresses, [rule])
    assert uses == {"ads": 2, "example": 2, "org": 3, "banner": 2}  # the 1 may go on in a URL
    assert rule_index([rule, Rule("*x", "allow")], uses) == {"ads": [rule], "": [Rule("*x", "allow")]}


def test_repeated_rows_empty_tables_and_other_columns(spark):
    rows = spark.createDataFrame([(1, "http://a.org/", 5), (1, "http://a.org/", 6), (None, "http://a.org/", 7)], "page_id int, url string, verdict int")
    assert judge(rows, PAGE_RULES).where("rule = 'org/' and verdict = 'allow'").count() == 3
    assert judge(rows.limit(0), PAGE_RULES).count() == 0
    assert {r["verdict"] for r in judge(rows, []).collect()} == {"allow"}
