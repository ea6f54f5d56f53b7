"""Judge URLs by pattern rules that are indexed by their rarest literal token.

A rule list can hold many thousands of patterns, and most URLs meet none of
them. Each rule is therefore filed under the one literal token of its pattern
that the fewest URLs contain. The tokens of a URL fetch its few candidate
rules, and only their regular expressions run.

How a rule is written:

* `example.org/es/` fits that host and its subdomains where the path starts so;
* `|` stands for the start of the host, `^` for the edge of a token (a run of
  ASCII letters and digits), `*` for any characters but a slash. A rule that
  begins with one of these is a pattern that may fit anywhere in host and path.

Rules of the first kind come before patterns; among equals the longest wins.
A URL that no rule fits is allowed. A URL that is null or has no `://` has an
empty host and path. Repeated rows each get their row.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import lean
from rollbook.llm.text import lower_ascii

TOKEN = "[A-Za-z0-9]+"
_SIGNS = {
    "|": r"\A",
    "^": "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))",
    "*": "[^/]*",
}


@dataclass(frozen=True)
class Rule:
    """One line of a rule list: its text and `allow` or `block`."""

    text: str
    action: str

    def __post_init__(self):
        host, slash, path = self.text.partition("/")
        object.__setattr__(self, "text", host.lower() + slash + path)

    @property
    def names_host(self) -> bool:
        return self.text[:1] not in _SIGNS

    @property
    def strength(self) -> tuple:
        """Greater for the rule that wins."""
        return self.names_host, len(self.text), self.text

    @property
    def expression(self) -> str:
        """The regular expression that finds the rule in a host followed by its path."""
        body = "".join(_SIGNS.get(part, re.escape(part)) for part in re.split(r"([|^*])", self.text))
        return rf"\A(?:[^/]*\.)?{body}" if self.names_host else body

    @property
    def tokens(self) -> set[str]:
        """Tokens that every fitting URL has whole: those with an edge on both sides."""
        return set(re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", self.text))


#: Hosts to keep or to leave out of the page collection.
PAGE_RULES = [
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
]

#: Words in a host name that mark spam, gambling and adult sites.
SPAM_HOST_WORDS = "casino escort gambling pills poker porn spam viagra warez xxx"
SPAM_PATTERNS = [Rule(f"|*^{word}^", "block") for word in SPAM_HOST_WORDS.split()]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """(host, path): what follows the first `://`, A-Z of the host lower-cased."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return lower_ascii(host), path


def token_uses(addresses: DataFrame, rules: Iterable[Rule]) -> dict[str, int]:
    """How many `addresses` (host, path) contain each token of the rules.

    The answer is no larger than the rule list.
    """
    wanted = sorted(set().union(*(rule.tokens for rule in rules)))
    if not wanted:
        return {}
    tokens = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), F.lit(0)))
    listed = addresses.sparkSession.createDataFrame([(t,) for t in wanted], "token string")
    found = addresses.select(F.explode(tokens).alias("token")).join(F.broadcast(listed), "token")
    return {row["token"]: row["count"] for row in found.groupBy("token").count().collect()}


def rule_index(rules: Iterable[Rule], uses: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token; those without any, which every URL must try, under ''."""
    index = defaultdict(list)
    for rule in set(rules):
        index[min(rule.tokens, key=lambda t: (uses.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge(urls: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """(page_id, host, path, rule, pattern, verdict) for each row of `urls` (page_id, url).

    `rule` or `pattern` is the text of the rule that decided, of the kind that
    names a host or of the other kind. Other columns of `urls` are ignored.
    """
    rules = list(rules)
    host, path = host_and_path(urls["url"])
    addresses = urls.select(urls["page_id"].cast("bigint").alias("page_id"), host.alias("host"), path.alias("path"))
    # A rule list, not data: its size doesn't depend on the number of URLs.
    shared = urls.sparkSession.sparkContext.broadcast(rule_index(rules, token_uses(addresses, rules)))

    def run(batches):
        index = {
            token: [(rule, re.compile(rule.expression)) for rule in filed] for token, filed in shared.value.items()
        }
        everywhere, tokens_of = index.get("", []), re.compile(TOKEN).findall

        def decide(address: str) -> Rule | None:
            candidates = everywhere + [c for token in set(tokens_of(address)) for c in index.get(token, ())]
            fitting = [rule for rule, expression in candidates if expression.search(address)]
            return max(fitting, key=lambda rule: rule.strength, default=None)

        for batch in lean(batches):
            found = [decide(h + p) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            added = [
                [r.text if r and r.names_host else None for r in found],
                [r.text if r and not r.names_host else None for r in found],
                [r.action if r else "allow" for r in found],
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(values, pa.string()) for values in added)],
                ["page_id", "host", "path", "rule", "pattern", "verdict"],
            )

    return addresses.mapInArrow(run, "page_id bigint, host string, path string, rule string, pattern string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their address: the page rules first, spam patterns for the rest."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), PAGE_RULES + SPAM_PATTERNS)
