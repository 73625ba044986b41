"""Judging page addresses by rules and by a weighted vocabulary.

Rules for hosts and paths come first.  Where none fits, an Aho-Corasick
automaton finds all terms of a vocabulary in the address in one pass.  A term
counts only as a whole word, so that ``essex`` does not match ``sex``.  One
strict term rejects a page; soft terms, harmless on their own, reject it only
if several different ones occur.  Terms are looked for in the decoded address,
as the ``%20`` of an encoded space would otherwise end in a letter or digit.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import table
from tidemark.llm.words import ascii_lower

# Terms of addresses whose pages are unfit for training whatever else they say.
STRICT_TERMS = ("camgirls", "escorts", "hentai", "porn", "porno", "sexcam", "warez", "xxx")
# Terms that only together point to advertising, betting or adult pages.
SOFT_TERMS = ("ads", "adult", "bet", "bonus", "casino", "click", "crack", "dating", "free", "jackpot", "keygen", "nude",
              "pills", "poker", "popup", "promo", "sex", "slots", "torrent", "track", "tracker", "viagra")
# A percent sign encoded once or more, before the digits of another escape: an address within an address.
NESTED = re.compile("%(?:25)+(?=[0-9A-Fa-f]{2})")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the addresses of ``host`` and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty for null or an address without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return ascii_lower(host), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Verdict and text of the longest rule that fits, else null.  Of equally
    long rules the first in order of text wins."""
    found = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                    F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.text).alias("rule")))
             for r in sorted(rules, key=lambda r: (-len(r.text), r.text))]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<verdict:string,rule:string>")


def decoded(url: str) -> str:
    """An address without percent escapes, also those encoded several times."""
    return unquote(NESTED.sub("%", url)) if "%" in url else url


def vocabulary_hits(url: Column, strict: tuple[str, ...], soft: tuple[str, ...]) -> Column:
    """Numbers of different strict and soft terms that occur in an address as
    whole words, once its percent escapes are decoded."""
    terms = [(t.lower(), "strict") for t in strict] + [(t.lower(), "soft") for t in soft]

    @F.pandas_udf("strict int, soft int")
    def count(urls: pd.Series) -> pd.DataFrame:
        automaton = ahocorasick.Automaton()
        for term, kind in terms:
            automaton.add_word(term, (term, kind))
        automaton.make_automaton()

        def of(url: str | None) -> tuple[int, int]:
            text = decoded(url or "").lower()
            hits = {hit for end, hit in automaton.iter(text)
                    if not text[end + 1:end + 2].isalnum() and not text[max(0, end - len(hit[0])):end + 1 - len(hit[0])].isalnum()}
            return sum(k == "strict" for _, k in hits), sum(k == "soft" for _, k in hits)

        return pd.DataFrame([of(u) for u in urls] if terms else [(0, 0)] * len(urls), columns=["strict", "soft"])

    return count(url)


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple[Rule, ...] = DEFAULT_RULES,
               strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
               least_soft: int = 2) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` (allow or block), and the numbers of strict and soft
    terms found.

    A null address fits no rule and has no terms, so it is allowed.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col), host.alias("host"), path.alias("path"),
                        vocabulary_hits(F.col(url_col), strict, soft).alias("hits"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    rejected = (F.col("hits.strict") > 0) | (F.col("hits.soft") >= least_soft)
    return rows.select(id_col, "host", "path", F.col("fit.rule").alias("rule"),
                       F.coalesce("fit.verdict", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
                       F.col("hits.strict").alias("strict_terms"), F.col("hits.soft").alias("soft_terms"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the addresses of all pages of a folder."""
    return judge_urls(table(spark, folder, "pages"))
