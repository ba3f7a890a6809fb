"""URL filtering with many pattern rules, each indexed by its rarest literal token.

A rule can only fit a URL that holds all of the rule's literal tokens, so it is filed under the one
that the fewest URLs hold.  The tokens of a URL fetch the candidate rules, and only their regular
expressions run.

Pattern syntax: ``||`` starts at a host or one of its subdomains, ``*`` is any text, ``^`` a separator or
the end, a closing ``|`` the end; anything else is literal.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptcast.llm import common

_TOKEN = re.compile("[A-Za-z0-9]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``site`` rules (a host and a path prefix) win over general patterns; of either kind the longest wins."""

    pattern: str
    action: str
    site: str | None = None

    @staticmethod
    def of_site(host: str, path: str, action: str) -> Rule:
        return Rule(f"||{host}{path}", action, host + path)

    def regex(self) -> str:
        body, start = self.pattern, ""
        if body.startswith("||"):
            body, start = body[2:], r"^(?:[^/?#]*\.)?"
        end = "$" if body.endswith("|") else ""
        if self.site is not None:
            return start + re.escape(self.site)
        parts = {"*": ".*", "^": r"(?:[^\w.%-]|$)"}
        return start + "".join(parts.get(c) or re.escape(c) for c in body.removesuffix("|")) + end

    def tokens(self) -> set[str]:
        """Literal tokens that stand whole in every URL the rule fits."""
        body = self.pattern.removeprefix("||")
        anchored = len(body) < len(self.pattern)
        whole = lambda at, edge: edge if not 0 <= at < len(body) else body[at] != "*"
        return {m[0] for m in _TOKEN.finditer(body) if whole(m.start() - 1, anchored) and whole(m.end(), False)}


# Where no site rule fits, pages that hold no text worth keeping are blocked and all others allowed.
GENERAL_RULES = tuple(Rule(p, "block") for p in (
    "/login^", "/signin^", "/signup^", "/cart^", "/checkout^", "/wp-admin^", "/cgi-bin^", "||doubleclick.net^",
    "*.exe|", "*.zip|", "*.jpg|", "*.png|"))

SITE_RULES = (
    Rule.of_site("com", "/", "allow"), Rule.of_site("example.com", "/en/", "block"),
    Rule.of_site("www.example.com", "/en/", "allow"), Rule.of_site("net", "/es/", "block"),
    Rule.of_site("net", "/fr/", "block"))


class RuleIndex:
    """Rules filed under their rarest token, given how many URLs hold each token."""

    def __init__(self, rules: Iterable[Rule], urls_with: dict[str, int]):
        self.by_token: dict[str, list] = {}
        self.always = []
        for rule in rules:
            entry = (re.compile(rule.regex(), re.S), (rule.site is not None, len(rule.site or rule.pattern), rule.pattern), rule)
            tokens = rule.tokens()
            if tokens:
                self.by_token.setdefault(min(tokens, key=lambda t: (urls_with.get(t, 0), t)), []).append(entry)
            else:
                self.always.append(entry)

    def judge(self, url: str) -> Rule | None:
        """The rule that decides about a URL given without scheme, if any fits."""
        best = None
        for entries in (self.always, *(self.by_token.get(t, ()) for t in set(_TOKEN.findall(url)))):
            for regex, rank, rule in entries:
                if (best is None or rank > best[0]) and regex.search(url):
                    best = rank, rule
        return best[1] if best else None


def url_parts(url) -> tuple[F.Column, F.Column, F.Column]:
    """Host (A-Z lower-cased), path and the rest; all empty for null or where ``://`` is missing."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2), part(3)


def filter_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", default: str = "allow",
                result: str = "judged") -> DataFrame:
    """Add a struct ``result`` to every row: ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    ``rule`` names the deciding site rule (null if a general pattern or none decided), ``pattern`` the
    deciding pattern.  Null URLs and URLs without ``://`` have an empty host and path; no site rule fits them.
    """
    rules = tuple(rules)
    host, path, rest = url_parts(F.col(url_col))
    wanted = sorted(set().union(*(r.tokens() for r in rules))) if rules else []
    spark = pages.sparkSession
    counts = {}
    if wanted:
        held = (pages.select(F.explode(F.array_distinct(F.regexp_extract_all(F.concat(host, path, rest),
                                                                             F.lit("([A-Za-z0-9]+)")))).alias("token"))
                .groupBy("token").count()
                .join(spark.createDataFrame([(t,) for t in wanted], "token string"), "token", "left_semi"))
        counts = {r["token"]: r["count"] for r in held.collect()}
    index = spark.sparkContext.broadcast(([(r.pattern, r.action, r.site) for r in rules], counts))
    ready = []  # the index of this process, built on first use

    @F.pandas_udf("rule string, pattern string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        if not ready:
            plain, urls_with = index.value
            ready.append(RuleIndex([Rule(*r) for r in plain], urls_with))
        found = [ready[0].judge(u) for u in urls]
        return pd.DataFrame({"rule": [r and r.site for r in found], "pattern": [r and r.pattern for r in found],
                             "verdict": [r.action if r else default for r in found]}, dtype=object)

    verdict = common.free_name(pages, "verdict_parts")
    return (pages.withColumn(verdict, judge(F.concat(host, path, rest)))
            .withColumn(result, F.struct(host.alias("host"), path.alias("path"), F.col(verdict)["rule"].alias("rule"),
                                         F.col(verdict)["pattern"].alias("pattern"),
                                         F.col(verdict)["verdict"].alias("verdict"))).drop(verdict))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, judged by its address."""
    pages = common.columns(common.table(spark, data_dir, "pages"), page_id="page_id", url="url")
    judged = filter_urls(pages, SITE_RULES + GENERAL_RULES)
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.pattern")
