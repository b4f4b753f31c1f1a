"""Score document quality with hierarchical empirical Bayes.

A logistic classifier scores each text from its statistics and discriminative words. Its evidence is
combined with a prior estimated from the other documents under the same path. The path mean is shrunk
towards the host mean, which is in turn shrunk towards the corpus mean. The shrinkage strength at
each level is estimated from the variance between paths and between hosts.
"""

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.llm import ragged
from fleetpanel.llm.fitting import bounded_sample, fit_logistic
from fleetpanel.llm.tasks import column
from fleetpanel.llm.telling_words import DiscriminativeWords
from fleetpanel.llm.words import Words, rolling_hashes, count_hashes
from fleetpanel.operators.partitioning import LookupTable, prevent_broadcast
from fleetpanel.sources.scratch import materialize, materialize_and_cleanup

STATISTICS = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "line_breaks",
    "sign_words",
    "commonest_word",
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
)

# Bounds on a prior's weight as a document pseudo-count. The minimum applies when groups differ
# completely, and the maximum when they do not differ at all.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e9


def text_statistics(texts: pa.Array) -> pa.Array:
    """Compute the `STATISTICS` features over each full text, or null if it has no words.

    Ratio features are square-root transformed.
    """
    words = Words(texts)
    data, hashes = words.data, words.hashes()
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(ragged.sums(words.ends - words.starts, words.offsets), 1)
    is_letter = ((data | 32) - ord("a") < 26) | (data > 127)
    is_digit = data - ord("0") < 10
    is_punctuation = (data == ord(".")) | (data == ord(","))
    _, word_counts, word_count_offsets = count_hashes(hashes, words.offsets)
    bigrams, bigram_offsets = words.windows(2)
    trigrams, trigram_offsets = words.windows(3)
    _, trigram_counts, trigram_count_offsets = count_hashes(
        rolling_hashes(hashes, trigrams, 3), trigram_offsets
    )

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(words.bounds))

    ratios = [
        count_per_text(data - ord("A") < 26) / n_bytes,
        count_per_text(is_digit) / n_bytes,
        count_per_text((data > 32) & ~(is_letter | is_digit | is_punctuation))
        / n_bytes,
        count_per_text(is_punctuation) / n_bytes,
        np.minimum(count_per_text(data == ord("\n")) / n_words, 1),
        ragged.sums(~(is_letter | is_digit)[words.starts], words.offsets) / n_words,
        ragged.reduce_runs(np.maximum, word_counts - 1, word_count_offsets) / n_words,
        ragged.sums(word_counts - 1, word_count_offsets) / n_words,
        ragged.sums(hashes[bigrams] == hashes[bigrams + 1], bigram_offsets) / n_words,
        ragged.sums(trigram_counts - 1, trigram_count_offsets) / n_words,
    ]
    matrix = np.column_stack(
        [np.log(n_words), np.log(n_bytes / n_words), *np.sqrt(ratios)]
    )
    return ragged.from_matrix(matrix).take(
        pa.array(np.arange(len(texts)), mask=words.counts == 0)
    )


def _fit_classifier(df: DataFrame, max_labelled: int) -> tuple[Column, float]:
    """Fit the classifier. Return its log-odds column and the class prior log odds it includes."""
    features = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    features += [F.col("evidence"), F.col("sure_evidence")]
    train_df = df.dropna(subset=["statistics", "taught"])
    train_df = train_df.select("doc_id", F.array(*features).alias("inputs"), "taught")
    sample = bounded_sample(train_df, max_labelled, ["doc_id"]).toArrow()
    x = ragged.to_matrix(sample["inputs"], len(features))
    y = sample["taught"].to_numpy()
    weights, intercept = fit_logistic(x, y)
    terms = (feature * weight for feature, weight in zip(features, weights.tolist()))
    return sum(terms, F.lit(intercept)), log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))


def _prior_weight(groups: DataFrame, parents: list[str], noise_var: float) -> float:
    """Estimate the weight of a parent's mean as a prior for its groups, as a document pseudo-count.

    The weight is the document-level variance divided by the variance of sibling groups' true means.
    The latter is estimated by ANOVA from the group sizes ``n`` and sums ``total``.
    """
    parent_stats = groups.groupBy(*parents).agg(
        F.expr("sum(total * total / n) - pow(sum(total), 2) / sum(n) AS squares"),
        F.expr("sum(n) - sum(n * n) / sum(n) AS size"),
        F.expr("count(*) - 1 AS freedom"),
    )
    valid_stats = parent_stats.filter("freedom > 0")
    ss_between, effective_n, dof = (
        valid_stats.groupBy().sum("squares", "size", "freedom").first()
    )
    if not dof or ss_between <= dof * noise_var:
        return _STRONGEST_PRIOR
    return min(
        max(noise_var * effective_n / (ss_between - dof * noise_var), _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add prior estimates of each row's ``value`` based only on its ``host`` and ``path`` keys.

    Both priors are leave-one-out, to avoid leaking the row's own value: ``host_prior`` uses the
    host's other paths, and ``path_prior`` also uses the path's other rows. Each path's contribution
    to its host is bounded, regardless of the path's size.
    """
    path_stats = materialize(
        df.dropna(subset="value")
        .groupBy("host", "path")
        .agg(
            F.count("*").cast("double").alias("n"),
            F.sum("value").alias("total"),
            F.var_pop("value").alias("variance"),
        )
    )
    global_mean, noise_var = path_stats.selectExpr(
        "coalesce((sum(total) + 0.5D) / (sum(n) + 1), 0.5D)",
        "try_divide(sum(n * variance), sum(n - 1))",
    ).first()
    noise_var = global_mean * (1 - global_mean) if noise_var is None else noise_var
    path_weight = _prior_weight(path_stats, ["host"], noise_var)
    n = F.zeroifnull("n")
    total = F.zeroifnull("total")
    discount = path_weight / (n + path_weight)
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum(n * discount).alias("n"), F.sum(total * discount).alias("total")
        )
    )
    host_weight = _prior_weight(host_stats, [], noise_var)

    joined = LookupTable.of(
        host_stats.toDF("host", "host_n", "host_total"), ["host"]
    ).join_to(df, "left")
    joined = LookupTable.of(path_stats.select("path", "n", "total"), ["path"]).join_to(
        joined, "left"
    )
    host_prior = (
        F.zeroifnull("host_total") - total * discount + host_weight * global_mean
    ) / (F.zeroifnull("host_n") - n * discount + host_weight)
    path_prior = (total - F.zeroifnull("value") + path_weight * host_prior) / (
        n - F.col("value").isNotNull().cast("int") + path_weight
    )
    return joined.select(
        *df.columns, host_prior.alias("host_prior"), path_prior.alias("path_prior")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_labelled: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every row of ``docs``, given ``labels`` with the same id and a ``quality`` of 0 or 1.

    Returns ``doc_id``, ``text_score``, ``host_prior``, ``path_prior``, the combined
    ``quality_score``, and a ``keep`` flag for scores of at least ``threshold``. For web pages, derive
    ``host`` and ``path`` with `urls.extract_host` and `urls.extract_section`. The classifier is
    trained on at most ``max_labelled`` documents and uses all their discriminative words. Every row
    contributes to the priors, using its label if present and its text score otherwise.

    Null, empty and blank texts score 0 and are excluded from training and the priors. Long texts
    are not truncated. A null host or path is treated as an empty string. Null labels are ignored,
    and duplicate labels are averaged. With no labels, every non-blank text scores 0.5. Duplicate
    rows and rows with a null id are scored normally. Other columns are ignored.
    """
    doc_id = column(id_column).alias("doc_id")
    host, path = (F.coalesce(part.cast("string"), F.lit("")) for part in (host, path))
    texts = docs.select(
        doc_id,
        F.xxhash64(host).alias("host"),
        F.xxhash64(host, path).alias("path"),
        column(text_column).cast("string").alias("text"),
    )
    binary_label = (F.col("quality").cast("double") > 0).cast("int")
    doc_labels = labels.groupBy(doc_id).agg(F.avg(binary_label).alias("label"))

    def score_documents() -> DataFrame:
        matched_labels = materialize(
            doc_labels.dropna().join(prevent_broadcast(texts), "doc_id", "semi")
        )
        train_labels = materialize(
            bounded_sample(matched_labels, max_labelled, ["doc_id"])
        )
        df = LookupTable.of(train_labels, ["doc_id"]).join_to(texts, "left")
        word_model = DiscriminativeWords.learn(df.select("text", "label"))
        feature_extractors = {"statistics array<double>": text_statistics}
        df = word_model.with_evidence(
            df.withColumnRenamed("label", "taught"), feature_extractors
        )
        # Avoid a broadcast: labels grow with the corpus, and rows without text are cheap to shuffle.
        df = materialize(df.join(prevent_broadcast(matched_labels), "doc_id", "left"))
        log_odds, label_log_odds = _fit_classifier(df, max_labelled)
        df = df.withColumn("log_odds", log_odds)
        df = df.drop("statistics", "evidence", "sure_evidence", "taught")
        text_score = _sigmoid(F.col("log_odds"))
        df = with_site_priors(df.withColumn("value", F.coalesce("label", text_score)))
        prior = F.least(F.greatest("path_prior", F.lit(1e-9)), F.lit(1 - 1e-9))
        score = _sigmoid(
            F.col("log_odds") - label_log_odds + F.log(prior / (1 - prior))
        )
        score = F.zeroifnull(F.round(score, 9))
        return df.select(
            "doc_id",
            text_score.alias("text_score"),
            "host_prior",
            "path_prior",
            score.alias("quality_score"),
            (score >= threshold).alias("keep"),
        )

    return materialize_and_cleanup(docs.sparkSession, score_documents)
