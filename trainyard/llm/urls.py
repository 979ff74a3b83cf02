"""URL filtering with explicit allow/block rules and a trained classifier as the fallback."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from trainyard.execution import lookup_table, repartition_if_small
from trainyard.llm.texts import fold_case
from trainyard.models.text import TextClassifier, with_term_vector

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


class UrlRule(NamedTuple):
    """An 'allow' or 'block' ``verdict`` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str

    def outcome(self) -> Column:
        """Return a struct of the rule's name and verdict for matching rows, and null otherwise."""
        host_matches = (col("host") == self.host) | col("host").endswith(
            f".{self.host}"
        )
        name = lit(self.host + self.path)
        verdict = lit(self.verdict)
        outcome = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(host_matches & col("path").startswith(self.path), outcome)


def parse_url_parts(url_col: str = "url") -> list[Column]:
    """Extract ``host`` (ASCII-lowercased) and ``path`` from a URL column.

    Both are empty if the URL is null or has no '://'.
    """
    url = coalesce(url_col, lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return [fold_case(host).alias("host"), path.alias("path")]


@dataclass(frozen=True)
class UrlFilter:
    """Logistic regression on hashed character n-grams of the host and path."""

    classifier: TextClassifier

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, buckets: int = 1 << 16, iterations: int = 30
    ) -> UrlFilter:
        """Train on rows with a non-null ``url`` and boolean ``blocked``.

        With no such rows, the classifier allows every URL.
        """
        examples = labelled_df.dropna(subset=["url", "blocked"]).select(
            *parse_url_parts(), col("blocked").cast("int").alias("label")
        )
        vectors = with_term_vector(lookup_table(examples), _url_ngrams(), buckets)
        return cls(TextClassifier.fit_logistic(vectors, iterations=iterations))

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each row.

        The longest matching rule takes precedence, and 'block' wins ties. If no rule matches, a
        URL is blocked when its score exceeds ``threshold``. A null or malformed ``url`` has no
        host and is allowed. URLs are never truncated, and empty input gives empty output.
        """
        url_parts = repartition_if_small(pages.select("page_id", "url")).select(
            "page_id", *parse_url_parts()
        )
        vectors = with_term_vector(url_parts, _url_ngrams(), self.classifier.buckets)
        score = col("probabilities")[1]
        is_blocked = (score > threshold) & (col("host") != "")
        model_outcome = struct(
            lit(None).cast("string").alias("rule"),
            when(is_blocked, "block").otherwise("allow").alias("verdict"),
        )
        sorted_rules = sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule[0] != "block")
        )
        return (
            self.classifier.with_probabilities(vectors)
            .withColumn(
                "outcome",
                coalesce(*(rule.outcome() for rule in sorted_rules), model_outcome),
            )
            .select("page_id", "host", "path", "outcome.*", score.alias("score"))
        )


def _url_ngrams() -> Column:
    """Return character n-grams of the host and path, with boundary markers and a source prefix."""

    def prefixed_ngrams(part: str, length: int) -> Column:
        padded = concat(lit("^"), part, lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(ngrams, lambda ngram: concat(lit(part[0]), ngram))

    return concat(
        *(prefixed_ngrams(part, n) for part in ("host", "path") for n in _NGRAM_LENGTHS)
    )
