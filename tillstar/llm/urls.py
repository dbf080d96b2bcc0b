"""Match URLs against large sets of allow and block rules, using only built-in Spark functions.

A rule can match only URLs that contain all of its literal tokens. An inverted index keys each rule by its least
frequent token in the input pages, so a URL is tested only against the few regular expressions its tokens look up.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    struct,
    translate,
)

from tillstar.llm.groups import GroupStats
from tillstar.llm.steps import PassthroughColumns, materialize_rows
from tillstar.operators.frames import literal_frame
from tillstar.operators.joins import null_safe_join

ALLOW, BLOCK = "allow", "block"

_TOKEN_PATTERN = "[a-z0-9]+"
# Sentinel token added to every URL. Rules without a literal token are indexed under it.
_ANY_URL = ""
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WILDCARDS = {"*": ".*", "^": r"(?:\A|\z|[^a-z0-9])"}


def _escape_regex(literal: str) -> str:
    return re.sub(f"[{re.escape(string.punctuation)}]", r"\\\g<0>", literal)


def _extract_complete_tokens(pattern: str) -> list[str]:
    """Return the literal tokens in ``pattern``, excluding those that an adjacent wildcard could extend."""
    return re.findall(
        rf"(?<![a-z0-9*]){_TOKEN_PATTERN}(?![a-z0-9*])", pattern.translate(_LOWER_CASE)
    ) or [_ANY_URL]


@dataclass(frozen=True)
class UrlRule:
    """A regular expression for a URL's host, path and query, and the tokens that a matching URL must contain.

    Matching rules are ranked by highest ``tier``, then longest name, then block over allow, then name descending.
    """

    name: str
    verdict: str
    regex: str
    tokens: list[str]
    tier: int

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "/") -> UrlRule:
        """Create a rule that matches ``host`` and its subdomains when the URL path starts with ``path``.

        Site rules take precedence over pattern rules.
        """
        name = host.translate(_LOWER_CASE) + path
        regex = rf"\A(?:[^/?]*\.)?{_escape_regex(name)}" + (
            "" if path else r"(?![^/?])"
        )
        return cls(
            name,
            verdict,
            regex,
            _extract_complete_tokens(f"{name}*" if path else name),
            tier=1,
        )

    @classmethod
    def pattern(cls, verdict: str, pattern: str) -> UrlRule:
        """Create an unanchored wildcard rule that ignores ASCII case.

        ``*`` matches any text; ``^`` matches a separator, the start or the end.
        """
        regex = "".join(
            _WILDCARDS.get(character) or _escape_regex(character)
            for character in pattern
        )
        return cls(
            pattern,
            verdict,
            f"(?is){regex}",
            _extract_complete_tokens(f"*{pattern}*"),
            tier=0,
        )


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the top-ranked match) and ``verdict`` to rows with ``page_id`` and ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path follows, up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Each row is evaluated independently on its full URL; ``page_id`` only spreads frequent URLs
    across tasks to avoid skew, and may be duplicated or null.
    """
    passthrough = PassthroughColumns(pages, "page_id", "url")
    host, path, query = (
        regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    case_mapping = (string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = passthrough.rows.withColumns(
        {"host": translate(host, *case_mapping), "path": path}
    )
    parsed_df = parsed_df.withColumn("address", concat("host", "path", query))

    url_tokens = regexp_extract_all(
        translate("address", *case_mapping), lit(_TOKEN_PATTERN), 0
    )
    url_tokens_df = parsed_df.select(
        "page_id",
        "address",
        explode(array_union(url_tokens, lit([_ANY_URL]))).alias("token"),
    )
    schema = "name string, verdict string, regex string, tokens array<string>, tier int"
    rules_df = literal_frame(pages.sparkSession, list(map(asdict, rules)), schema)
    rule_tokens_df = rules_df.withColumn("token", explode("tokens")).drop("tokens")

    # A token such as "com" can occur in most URLs. Its count also sizes the salt if the index is too big to broadcast.
    token_stats = GroupStats.of(url_tokens_df, "token", among=rule_tokens_df)
    rarest_token = F.min(struct(coalesce("members", lit(0)), "token"))["token"].alias(
        "token"
    )
    token_counts_df = rule_tokens_df.join(token_stats.figures, "token", "left")
    index_df = materialize_rows(
        token_counts_df.groupBy("name", "verdict", "regex", "tier").agg(rarest_token)
    )

    matches_df = token_stats.join(url_tokens_df, index_df).where(
        regexp_like("address", "regex")
    )
    best_match = F.max(
        struct("tier", length("name"), col("verdict") == BLOCK, "name", "verdict")
    ).alias("best")
    joined_df = null_safe_join(
        parsed_df,
        matches_df.groupBy("page_id", "address").agg(best_match),
        ["page_id", "address"],
        "left",
    )
    result_df = joined_df.withColumns(
        {"rule": col("best.name"), "verdict": coalesce("best.verdict", lit(default))}
    )
    return passthrough.restore(result_df, "host", "path", "rule", "verdict")
