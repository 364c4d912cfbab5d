"""Allow and block rules for URLs, looked up by their rarest word.

A rule names a host and the start of a path. It holds for the host and all its
subdomains; of several rules that fit, the longest decides. Where none fits,
signs of unwanted sites decide: words in a row in the host or in the path. Each
rule and sign waits under one of its words, the one that the fewest URLs contain.
A URL fetches those under its own words and only they run as patterns, so the cost
of a URL does not depend on the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.tables import read_table

WORD = "[A-Za-z0-9]+"
URL = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")
UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class Rule(NamedTuple):
    verdict: str
    pattern: str  # host and start of the path, like example.org/es/

    def regex(self) -> re.Pattern:
        return re.compile(r"(?s)(?:[^/]*\.)?" + re.escape(self.pattern))

    def words(self) -> list[str]:
        """Words that every fitting URL has whole. A last word without an end mark may go on."""
        return re.findall(WORD + r"(?![A-Za-z0-9]|\Z)", self.pattern)


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


class Sign(NamedTuple):
    """Words in a row that show what a site or page is, in capitals or not."""

    part: str  # host or path
    pattern: str  # like free-bets; the hyphen stands for any one mark

    def regex(self) -> re.Pattern:
        before = "[^/]*" if self.part == "host" else "[^/]*/.*"
        words = "[^A-Za-z0-9/]".join(self.words())
        return re.compile(rf"(?si){before}(?<![A-Za-z0-9]){words}(?![A-Za-z0-9])")

    def words(self) -> list[str]:
        return self.pattern.split("-")


# Words that say enough alone in a host name, and words that do so only together.
# Schools, clinics and news write about drugs, betting and sex in their paths, so
# there only words count that such sites do not use for themselves.
SIGNS = tuple(
    Sign(part, pattern)
    for part, patterns in (
        (
            "host",
            "casino casinos poker jackpot roulette blackjack betting bets sportsbook bookmaker gambling "
            "porn porno xxx nsfw hentai camgirls milf escorts adult-x adult-video adult-videos adult-chat "
            "adult-dating adult-cams sex-chat sex-video sex-videos sex-cams live-sex free-sex "
            "viagra cialis levitra tramadol pills cheap-meds cheap-drugs online-pharmacy "
            "spam-farm spam-links spam-site link-farm warez keygen payday-loan payday-loans "
            "adserver adservice doubleclick ads ad-server ad-track popads",
        ),
        (
            "path",
            "porn porno xxx hentai camgirls online-casino casino-bonus free-bets free-spins buy-viagra buy-cialis "
            "cheap-viagra cheap-cialis cheap-pills keygen warez adserver payday-loan payday-loans",
        ),
    )
    for pattern in patterns.split()
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    found = URL.match(url or "")
    return (found[1].translate(UPPER_TO_LOWER), found[2]) if found else ("", "")


def word_counts(urls: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """In how many rows each of ``words`` occurs. No more rows come back than there are words."""
    found = F.array_distinct(F.regexp_extract_all("url", F.lit(WORD), F.lit(0)))
    wanted = F.array(*[F.lit(w) for w in words])
    counts = urls.select(F.explode(F.array_intersect(found, wanted)).alias("word")).groupBy("word").count()
    return {row["word"]: row["count"] for row in counts.collect()}


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = "allow", signs: Sequence[Sign] = SIGNS
) -> DataFrame:
    """``pages`` with host, path, rule and verdict of its column ``url``.

    ``rule`` is null where none fits; the verdict is then ``block`` if the URL has
    one of ``signs``, and ``default`` if not. A null URL or one without ``://`` has an empty host and path and fits no rule.
    Columns with the names of the results are replaced; repeated rows stay.
    """
    every = [*rules, *signs]
    counts = word_counts(pages, sorted({w for r in every for w in r.words()})) if every else {}
    index = defaultdict(list)
    for rule in every:
        index[min(rule.words(), key=lambda w: (counts.get(w, 0), w), default="")].append((rule, rule.regex()))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for url in urls:
            host, path = split_url(url)
            own = re.findall(WORD, host + path)
            fits = [
                rule
                for word in {"", *own, *map(str.lower, own)}
                for rule, regex in index.get(word, ())
                if regex.match(host + path)
            ]
            best = max((f for f in fits if isinstance(f, Rule)), key=lambda r: len(r.pattern), default=None)
            otherwise = "block" if fits else default
            rows.append((host, path, best and best.pattern, best.verdict if best else otherwise))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return pages.drop("host", "path", "rule", "verdict").withColumn("_url", judged("url")).select("*", "_url.*").drop("_url")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
