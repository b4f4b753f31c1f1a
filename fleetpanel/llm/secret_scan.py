"""Detect and redact credentials in text using regex rules and a character-level CNN.

The rules match assignments to sensitive names, cloud access keys and long hexadecimal strings.
Any other token that is long or mixes letters and digits is a candidate, which the CNN scores in
context. Scores are calibrated on held-out findings, and the threshold is the highest that meets
the target recall on them. The CNN only adds findings; it never overrides a rule.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from itertools import compress
from math import floor, inf
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.llm import char_cnn, ragged
from fleetpanel.llm.fitting import bounded_sample, fit_logistic, sigmoid
from fleetpanel.llm.tasks import column, make_batched_udf
from fleetpanel.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"

# Matches a secret that is identifiable only by the name it is assigned to.
ASSIGNMENT_PATTERN = _ASSIGNMENT_PREFIX_PATTERN + _VALUE_CHAR_PATTERN + "{6,}"

# Rule name -> (pattern, minimum secret length). The last capture group is the secret.
RULES = {
    "assign": (f"{_ASSIGNMENT_PREFIX_PATTERN}({_VALUE_CHAR_PATTERN}+)", 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED = "learned"

# A run of letters, digits and these symbols is a candidate if it reaches a minimum length.
# The minimum is lower for tokens that contain both letters and digits.
_TOKEN_SYMBOLS = b"+/_-"
_LONG_TOKEN, _MIXED_TOKEN = 16, 8

# Report candidates from about 95% calibrated probability, even if recall is met without them.
_CONFIDENT_LOG_ODDS = 3.0

# Minimum findings per class in both the training and calibration sets; below it, use rules only.
_MIN_FINDINGS = 10

# A token is benign if it consists only of numbers and conventionally cased words.
_BENIGN_SEGMENT_PATTERN = r"\d*+(?:[A-Z]++(?![a-z])|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)\d*+"
_BENIGN_TOKEN_PATTERN = re.compile(
    rf"{_BENIGN_SEGMENT_PATTERN}(?:[+/_-]{_BENIGN_SEGMENT_PATTERN})*+".encode()
)

# Common identifier and path words, used for negative examples when a text has few Latin words.
_COMMON_WORDS = """
account address archive article backup category client comment config content customer data default
document download example file folder gallery handler header image index item library manager media
message module network news number object order page product profile project release report request
resource search server service setting static status system table template update user version video
""".split()

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)
_LABELLED_SCHEMA = (
    "array<struct<before: string, value: string, after: string, is_secret: boolean>>"
)


class _Candidate(NamedTuple):
    row: int
    start: int
    end: int
    secret_start: int
    kind: str


def _to_ascii_bytes(texts: ragged.ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Replace each non-ASCII code point with one placeholder byte, preserving character offsets."""
    data, offsets = ragged.from_binary(texts)
    is_continuation = data & 0xC0 == 0x80
    return np.minimum(data[~is_continuation], 127), offsets - np.flatnonzero(
        is_continuation
    ).searchsorted(offsets)


def _find_rule_matches(texts: pa.Array) -> list[_Candidate]:
    matches = []
    for kind, (pattern, min_length) in RULES.items():
        # Prefilter with Arrow's linear-time regex so Python only finds offsets in matching texts.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern.encode(), texts[row].as_py()):
                if len(match[match.lastindex]) >= min_length:
                    matches.append(
                        _Candidate(
                            row, *match.span(), match.start(match.lastindex), kind
                        )
                    )
    return matches


def _find_token_candidates(
    data: np.ndarray, offsets: np.ndarray, matches: list[_Candidate]
) -> list[_Candidate]:
    """Return the candidate tokens that are not fully covered by rule matches."""
    is_letter = (data | 32) - ord("a") < 26
    is_digit = data - ord("0") < 10
    is_symbol = np.logical_or.reduce([data == symbol for symbol in _TOKEN_SYMBOLS])
    starts, ends = ragged.find_true_runs(is_letter | is_digit | is_symbol, offsets)
    starts, lengths = (
        x[ends - starts >= _MIXED_TOKEN] for x in (starts, ends - starts)
    )
    is_unmatched = np.ones(len(data), bool)
    for match in matches:
        is_unmatched[
            offsets[match.row] + match.start : offsets[match.row] + match.end
        ] = False
    flags = (
        is_letter.view(np.uint8)
        | is_digit.view(np.uint8) * 2
        | is_unmatched.view(np.uint8) * 4
    )
    edges = np.column_stack([starts, starts + lengths]).ravel()
    flags = np.bitwise_or.reduceat(np.append(flags, np.uint8(0)), edges)[::2]
    is_candidate = (flags == 7) | (flags >= 4) & (lengths >= _LONG_TOKEN)
    rows = offsets.searchsorted(starts[is_candidate], "right") - 1
    spans = zip(
        rows.tolist(),
        (starts[is_candidate] - offsets[rows]).tolist(),
        lengths[is_candidate].tolist(),
    )
    return [
        _Candidate(row, start, start + length, start, LEARNED)
        for row, start, length in spans
    ]


def _find_candidates(
    texts: pa.Array,
) -> tuple[list[_Candidate], list[char_cnn.StringInContext]]:
    """Return rule matches and tokens sorted by row, start and kind, plus each value in context."""
    data, offsets = _to_ascii_bytes(texts)
    ascii_texts = ragged.to_binary(data, offsets)
    matches = _find_rule_matches(ascii_texts)
    candidates = sorted(
        matches + _find_token_candidates(data, offsets, matches),
        key=lambda candidate: candidate[:2],
    )
    ascii_texts = ascii_texts.to_pylist()
    return candidates, [
        (
            ascii_texts[row][max(start - char_cnn.BEFORE, 0) : start],
            ascii_texts[row][start:end],
            ascii_texts[row][end : end + char_cnn.AFTER],
        )
        for row, _, end, start, _ in candidates
    ]


def _group_by_text(
    n_texts: int, candidates: list[_Candidate], fields: dict[str, list]
) -> pa.Array:
    offsets = np.searchsorted(
        [candidate.row for candidate in candidates], np.arange(n_texts + 1)
    )
    return ragged.to_lists(
        pa.StructArray.from_arrays(fields.values(), list(fields)), offsets
    )


def _generate_negative_examples(texts: DataFrame, n_negatives: int) -> DataFrame:
    """Generate key-length negative examples by joining ordinary words into identifiers and paths.

    Contexts are sampled from the texts, in any script. Words also come from them when available.
    """
    texts = texts.where(F.col("text").rlike(r"\S"))
    texts = materialize(bounded_sample(texts, n_negatives, ["text"]).distinct())
    words = texts.select(
        F.regexp_extract_all("text", F.lit(r"\S{1,15}"), 0).alias("words")
    )
    stride = F.ceil(F.size("words") / (2 * n_negatives) * texts.count()).cast("int")
    starts = F.sequence(F.lit(1), F.size("words"), stride)
    windows = F.transform(starts, lambda start: F.slice("words", start, 18))
    windows = words.select(F.explode(windows).alias("run")).distinct()
    windows = materialize(windows.orderBy(F.xxhash64("run"), "run").limit(n_negatives))

    def pick_common_word(salt: int) -> Column:
        return F.get(
            F.lit(_COMMON_WORDS), F.pmod(F.hash("run", F.lit(salt)), len(_COMMON_WORDS))
        )

    def extract_latin_word(word: Column) -> Column:
        return F.regexp_extract(word, r"^([A-Za-z][a-z]*)[.,]?$", 1)

    corpus_words = F.array_remove(
        F.transform(F.slice("run", 6, 10), extract_latin_word), ""
    )
    parts = F.array_join(
        F.concat(corpus_words, F.array(*map(pick_common_word, range(4)))), " "
    )
    separator = F.get(F.lit(["", "_", "-", "/"]), F.pmod(F.hash("run"), F.lit(4)))
    length = _LONG_TOKEN + F.pmod(F.hash(F.reverse("run")), F.lit(33))
    space = F.lit(" ")
    before, after = (
        F.array_join(F.slice("run", *span), " ") for span in ((1, 5), (16, 3))
    )
    return windows.select(
        F.right(F.concat(before, space), F.lit(char_cnn.BEFORE)).alias("before"),
        F.left(F.replace(parts, space, separator), length).alias("value"),
        F.left(F.concat(space, after), F.lit(char_cnn.AFTER)).alias("after"),
        F.lit(False).alias("is_secret"),
    )


def weak_label_findings(
    docs: DataFrame, text_column: str = "text", n_negatives: int = 400
) -> DataFrame:
    """Build weakly labelled findings for `SecretScanner.train` from an unlabelled corpus.

    Rule matches are positives. Candidates made only of words and numbers are negatives, as are
    ``n_negatives`` synthetic examples built from ordinary words. Other candidates stay unlabelled
    because they include the corpus's undetected keys. These labels alone would only reproduce the
    rules, so each context is also paired with a synthetic key in a common credential alphabet.
    """

    def assign_label(candidate: _Candidate, value: bytes) -> bool | None:
        if candidate.kind != LEARNED:
            return True
        return False if _BENIGN_TOKEN_PATTERN.fullmatch(value) else None

    def label_batch(texts: pa.Array) -> pa.Array:
        candidates, examples = _find_candidates(texts)
        indexed_fields = enumerate(("before", "value", "after"))
        fields = {
            name: [example[i] for example in examples] for i, name in indexed_fields
        }
        fields["is_secret"] = [*map(assign_label, candidates, fields["value"])]
        return _group_by_text(len(texts), candidates, fields)

    text = column(text_column).cast("string")
    findings = docs.select(
        F.inline(make_batched_udf(label_batch, _LABELLED_SCHEMA)(text))
    ).distinct()
    findings = findings.unionByName(
        _generate_negative_examples(docs.select(text.alias("text")), n_negatives)
    )
    findings = findings.withColumn(
        "hex", F.sha2(F.concat("before", "value", "after"), 384)
    )
    base64 = F.base64(F.unhex("hex"))
    base62 = F.translate(base64, "+/", "")
    encodings = [
        F.col("hex"),
        F.upper("hex"),
        base64,
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
    synthetic_key = F.get(
        F.array(*encodings), F.pmod(F.hash("hex"), F.lit(len(encodings)))
    )
    length = _LONG_TOKEN + F.pmod(F.hash(F.reverse("hex")), F.lit(33))
    variants = F.array(
        F.struct("value", "is_secret"),
        F.struct(
            F.left(synthetic_key, length).alias("value"), F.lit(True).alias("is_secret")
        ),
    )
    return findings.select("before", "after", F.inline(variants))


def _recall_threshold(scores: np.ndarray, recall: float) -> float:
    """Return the highest threshold expected to achieve ``recall`` on new secrets, by score rank."""
    return float(np.sort(scores)[max(floor((len(scores) + 1) * (1 - recall)) - 1, 0)])


@dataclass(frozen=True)
class SecretScanner:
    """Column functions that detect and redact secrets. Without a network, only the rules apply.

    Texts are scanned in full regardless of length, and a null text has no findings. Each row is
    processed independently of the rest of the table.
    """

    network: char_cnn.CharCnn | None = None
    slope: float = 1.0
    intercept: float = 0.0
    threshold: float = inf

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        recall: float = 0.98,
        max_findings: int = 40_000,
        steps: int = 600,
        seed: int = 0,
    ) -> SecretScanner:
        """Train a scanner on rows of ``before``, ``value``, ``after`` and ``is_secret``.

        Uses at most ``max_findings`` distinct rows and holds out a quarter of the values for
        calibration. Rows with a null value or label are ignored, and null contexts are treated as
        empty. If either class has too few findings, logs a warning and returns a rules-only scanner.
        """
        feature_columns = ["before", "value", "after"]
        valid = findings.dropna(subset=["value", "is_secret"]).fillna(
            "", feature_columns
        )
        with scratch_scope(findings.sparkSession):
            rows = materialize(
                valid.select(
                    *feature_columns, F.col("is_secret").cast("boolean")
                ).distinct()
            )
            sample = bounded_sample(rows, max_findings, feature_columns).toArrow()
        ascii_columns = (
            ragged.to_binary(*_to_ascii_bytes(sample[name])).to_pylist()
            for name in feature_columns
        )
        examples = list(zip(*ascii_columns))
        labels = sample["is_secret"].to_numpy()
        is_holdout = np.array([crc32(value) % 4 == 0 for _, value, _ in examples], bool)
        class_counts = np.bincount(2 * is_holdout + labels, minlength=4)
        if class_counts.min() < _MIN_FINDINGS:
            log.warning(
                "Only the rules apply, so other keys go unnoticed: %d harmless and %d secret"
                " findings to learn from and %d and %d to calibrate on, where each must reach %d",
                *class_counts,
                _MIN_FINDINGS,
            )
            return cls()
        network = char_cnn.train(
            [*compress(examples, ~is_holdout)], labels[~is_holdout], steps, seed
        )
        scores = network.log_odds([*compress(examples, is_holdout)])
        holdout_labels = labels[is_holdout]
        (slope,), intercept = fit_logistic(scores[:, None], holdout_labels)
        threshold = _recall_threshold(
            slope * scores[holdout_labels] + intercept, recall
        )
        return cls(
            network, float(slope), intercept, min(threshold, _CONFIDENT_LOG_ODDS)
        )

    def _scan(self, texts: pa.Array) -> tuple[list[_Candidate], np.ndarray]:
        """Return the findings in the texts and their probabilities."""
        candidates, examples = _find_candidates(texts)
        scores = (
            self.network.log_odds(examples)
            if self.network
            else np.full(len(candidates), np.nan)
        )
        log_odds = self.slope * scores + self.intercept
        is_secret = np.array([c.kind != LEARNED for c in candidates], bool) | (
            log_odds >= self.threshold
        )
        return [*compress(candidates, is_secret)], (
            sigmoid(log_odds[is_secret]) if self.network else scores[is_secret]
        )

    def find(self, text: Column) -> Column:
        """Return a text's findings sorted by start, then by kind (`RULES` order, learned last).

        Each has a ``kind``, the ``start`` and exclusive ``end`` of the whole match in code points,
        and the network's ``probability``. Findings of different kinds may overlap.
        """

        def scan_batch(texts: pa.Array) -> pa.Array:
            findings, probabilities = self._scan(texts)
            fields = {
                name: [getattr(c, name) for c in findings]
                for name in ("kind", "start", "end")
            }
            fields["probability"] = pa.array(probabilities, from_pandas=True)
            return _group_by_text(len(texts), findings, fields)

        return make_batched_udf(scan_batch, _FINDINGS_SCHEMA)(text.cast("string"))

    def redact(self, text: Column, mask: str = "[REDACTED]") -> Column:
        """Replace each contiguous span of secrets with ``mask``, preserving assignment names."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            result, spans_by_row = texts.to_pylist(), {}
            for finding in self._scan(texts)[0]:
                spans_by_row.setdefault(finding.row, []).append(
                    (finding.secret_start, finding.end)
                )
            for row, spans in spans_by_row.items():
                segments, cursor = [], 0
                for start, end in sorted(spans):
                    if start > cursor or not segments:
                        segments.append(result[row][cursor:start])
                    cursor = max(cursor, end)
                result[row] = mask.join([*segments, result[row][cursor:]])
            return pa.array(result, pa.string())

        return make_batched_udf(redact_batch, "string")(
            F.make_valid_utf8(text.cast("string"))
        )
