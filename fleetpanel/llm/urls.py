"""URL filtering by host and path rules, falling back to gradient-boosted trees if none matches.

All logic, including the fitted trees, runs as built-in column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.llm.fitting import bounded_sample
from fleetpanel.llm.tasks import column
from fleetpanel.operators.partitioning import LookupTable
from fleetpanel.sources.scratch import materialize, scratch_scope

# Hostname keywords that indicate advertising, adult content, gambling, drug sales or spam.
BLOCKLIST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_SUFFIXES = ("top_level", "domain", "extension")


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Like the host, empty for null or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_section(url: Column) -> Column:
    """Extract the first directory of the URL path."""
    return F.regexp_extract(extract_path(url), "^/([^/]*)/", 1)


def _count_char(text: Column, char: Column | str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char)))


def _digit_ratio(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""
    distinct_chars = F.array_distinct(F.array_remove(F.split(text, ""), ""))
    probs = F.transform(
        distinct_chars, lambda char: _count_char(text, char) / F.length(text)
    )
    return F.aggregate(
        probs, F.lit(0.0), lambda acc, p: acc - F.zeroifnull(p * F.log2(p))
    )


def _split_url(url: Column) -> list[Column]:
    url = F.coalesce(url.cast("string"), F.lit(""))
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    parts = {
        "url": url,
        "host": extract_host(url),
        "path": extract_path(url),
        "query": query,
    }
    return [part.alias(name) for name, part in parts.items()]


def _lexical_features() -> dict[str, Column]:
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "depth": _count_char(path, "/"),
        "host_depth": _count_char(host, "."),
        "host_hyphens": _count_char(host, "-"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": F.regexp_count(query, F.lit("[^&]+")),
        "n_escapes": _count_char(url, "%"),
    }


def _suffix_keys() -> list[Column]:
    """Return a hashed join key for each suffix type in `_SUFFIXES`."""
    suffixes = (
        F.substring_index("host", ".", -1),
        F.substring_index("host", ".", -2),
        F.regexp_extract("path", r"\.([^./]*)$", 1),
    )
    return [
        F.xxhash64(F.lit(name), suffix) for name, suffix in zip(_SUFFIXES, suffixes)
    ]


def _with_features(
    urls_df: DataFrame,
    suffix_lookup: LookupTable,
    block_rate: float,
    fold: Column | None = None,
) -> tuple[DataFrame, list[str]]:
    """Add feature columns and return their names too. Suffix statistics exclude ``fold`` if set."""
    features = _lexical_features()

    def get_count(name: str) -> Column:
        by_fold = F.col(name)
        return F.zeroifnull(
            by_fold[0] + by_fold[1] if fold is None else by_fold[1 - fold]
        )

    for name, key in zip(_SUFFIXES, _suffix_keys()):
        n = get_count("n")
        n_blocked = get_count("n_blocked")
        stats = {
            f"{name}_block_rate": (n_blocked + 20 * block_rate) / (n + 20),
            f"{name}_log_count": F.log1p(n if fold is None else 2 * n),
        }
        urls_df = suffix_lookup.join_to(
            urls_df.withColumn("suffix", key), "left"
        ).withColumns(stats)
        urls_df = urls_df.drop("suffix", "n", "n_blocked")
        features |= {stat_name: F.col(stat_name) for stat_name in stats}
    return urls_df.withColumns(features), list(features)


def _tree_to_sql(lines: Iterator[str], features: list[str]) -> str:
    """Convert the next subtree in an MLlib tree's debug string to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    index, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines, features)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, features)
    return f"IF({features[int(index)]} <= {threshold}D, {left_sql}, {right_sql})"


def weak_label_urls(
    pages_df: DataFrame,
    keywords: Sequence[str] = BLOCKLIST_WORDS,
    url_column: str = "url",
) -> DataFrame:
    """Weakly label unreviewed URLs as ``blocked`` if the host contains any of ``keywords``.

    The keywords are not model features, so the trees learn to generalize to similar URLs.
    """
    url = column(url_column).cast("string")
    is_blocked = F.arrays_overlap(
        F.split(extract_host(url), "[^a-z]+"), F.array(*map(F.lit, keywords))
    )
    return pages_df.select(url.alias("url"), is_blocked.alias("blocked"))


@dataclass(frozen=True)
class UrlFilter:
    """A fitted URL classifier: label counts per suffix, and the log odds of blocking as SQL."""

    suffixes: LookupTable
    block_rate: float
    log_odds: str

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        n_trees: int = 20,
        max_depth: int = 4,
        max_labelled: int = 50_000,
    ) -> UrlFilter:
        """Train on the ``url`` and ``blocked`` columns, ignoring rows where either is null.

        Suffix statistics use all rows, while the trees are fitted on at most ``max_labelled``.
        Training uses out-of-fold target encoding with two folds to avoid label leakage. Empty
        input produces a filter that blocks nothing.
        """
        urls_df = labelled_df.dropna(subset=["url", "blocked"]).select(
            *_split_url(F.col("url")),
            F.col("blocked").cast("boolean").cast("int").alias("label"),
            F.pmod(F.hash("url"), F.lit(2)).alias("half"),
        )
        fold_filters = [F.col("half") == fold for fold in (0, 1)]
        counts_df = urls_df.select(
            "*", F.explode(F.array(*_suffix_keys())).alias("suffix")
        )
        counts_df = counts_df.groupBy("suffix").agg(
            F.array(*map(F.count_if, fold_filters)).alias("n"),
            F.array(
                *(
                    F.count_if(in_fold & (F.col("label") == 1))
                    for in_fold in fold_filters
                )
            ).alias("n_blocked"),
        )
        suffix_lookup = LookupTable.of(materialize(counts_df), ["suffix"])
        block_rate = urls_df.agg(F.avg("label")).first()[0]
        if block_rate is None:
            return cls(suffix_lookup, 0.0, "double('-infinity')")
        with scratch_scope(labelled_df.sparkSession):
            sample_df = materialize(bounded_sample(urls_df, max_labelled, ["url"]))
            sample_df, features = _with_features(
                sample_df, suffix_lookup, block_rate, F.col("half")
            )
            sample_df = materialize(sample_df.select("label", *features))
            train_df = VectorAssembler(
                inputCols=features, outputCol="features"
            ).transform(sample_df)
            model = GBTClassifier(
                maxIter=n_trees,
                maxDepth=max_depth,
                stepSize=0.3,
                minInstancesPerNode=2,
                seed=0,
            ).fit(train_df)
        tree_exprs = (
            _tree_to_sql(iter(t.toDebugString.splitlines()[1:]), features)
            for t in model.trees
        )
        terms = (
            f"{2 * weight}D * {expr}"
            for weight, expr in zip(model.treeWeights, tree_exprs)
        )
        return cls(suffix_lookup, block_rate, " + ".join(terms))

    def judge(
        self,
        pages_df: DataFrame,
        rules: Sequence[Rule] = (),
        threshold: float = 0.5,
        url_column: str = "url",
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every row.

        The longest matching rule determines the verdict, with ties going to the first listed. If
        no rule matches, the verdict is ``block`` for scores above ``threshold`` and ``allow``
        otherwise. Null URLs are treated as empty, long URLs are not truncated, and duplicate rows
        get the same result. Existing columns with the same names are overwritten.
        """
        output_columns = ["host", "path", "rule", "verdict", "block_score"]
        input_row = F.struct(
            *map(column, pages_df.drop(*output_columns).columns)
        ).alias("row")
        urls_df = pages_df.select(input_row, *_split_url(column(url_column)))
        urls_df, _ = _with_features(urls_df, self.suffixes, self.block_rate)
        host, path = F.col("host"), F.col("path")
        rule_matches = [
            F.when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        ]
        urls_df = urls_df.withColumns(
            {
                "ruling": F.coalesce(*rule_matches, F.lit(None).cast("array<string>")),
                "block_score": 1 / (1 + F.exp(-F.expr(self.log_odds))),
            }
        )
        prediction = F.when(F.col("block_score") > threshold, "block").otherwise(
            "allow"
        )
        verdict_columns = {
            "rule": F.col("ruling")[0],
            "verdict": F.coalesce(F.col("ruling")[1], prediction),
        }
        return urls_df.withColumns(verdict_columns).select("row.*", *output_columns)
