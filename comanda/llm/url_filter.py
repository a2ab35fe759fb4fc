"""Pages judged by their address.

Rules for hosts and paths decide first; the longest that fits wins. Other
addresses are read for words of a weighted vocabulary: one strict word, or
several different soft ones, block a page. One Aho-Corasick automaton finds all
words in a single pass; a word counts only between other signs than letters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host, path and verdict; a rule also holds for subdomains and longer paths.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
STRICT_WORDS = ("adult", "casino", "escort", "hentai", "malware", "phishing", "porn", "sex", "spam", "warez", "xxx")
SOFT_WORDS = ("ads", "bet", "bets", "bonus", "cheap", "crack", "discount", "farm", "free", "jackpot", "keygen",
              "loan", "pill", "pills", "poker", "promo", "slots", "torrent", "track", "viagra", "win")
SOFT_LIMIT = 2


def address_automaton(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("soft", soft), ("strict", strict)):
        for word in words:
            automaton.add_word(word.lower(), (word.lower(), kind))
    automaton.make_automaton()
    return automaton


def count_words(automaton: ahocorasick.Automaton, address: str) -> tuple[int, int]:
    """How many different strict and soft words an address holds."""
    address, found = address.lower(), {"strict": set(), "soft": set()}
    for last, (word, kind) in automaton.iter(address):
        first = last - len(word) + 1
        if not (address[first - 1:first].isalpha() or address[last + 1:last + 2].isalpha()):
            found[kind].add(word)
    return len(found["strict"]), len(found["soft"])


def _longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The rule that fits with the most characters, as (rule, verdict)."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def filter_addresses(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, strict: Iterable[str] = STRICT_WORDS,
                     soft: Iterable[str] = SOFT_WORDS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """page_id, host, path, rule, verdict and the word counts of every page.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, in
    lower case; the path from there to ``?``, ``#`` or the end. Both are empty
    for a null address or one without ``://``, which no rule fits. ``rule`` is
    null where the words decided.
    """
    automaton = address_automaton(strict, soft)

    @F.pandas_udf("strict_words int, soft_words int")
    def words(addresses: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_words(automaton, a) for a in addresses], columns=["strict_words", "soft_words"])

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract("rest", r"(?s)^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract("rest", r"(?s)^[^/?#]*([^?#]*)", 1)
    parts = pages.select("page_id", url.alias("url"), rest.alias("rest")).select("page_id", "url", lower.alias("host"), path.alias("path"))
    judged = parts.select("page_id", "host", "path", _longest_rule(F.col("host"), F.col("path"), rules).alias("chosen"), words("url").alias("words"))
    bad = (F.col("words.strict_words") > 0) | (F.col("words.soft_words") >= soft_limit)
    return judged.select("page_id", "host", "path", F.col("chosen.rule").alias("rule"),
                         F.coalesce("chosen.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
                         "words.strict_words", "words.soft_words")


def page_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return filter_addresses(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"))
