"""Table-level queries for each operator, with the signature ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpanel.functions.numeric import double_array_literal
from fleetpanel.llm.bpe import BpeCodec
from fleetpanel.llm.embeddings import near_duplicate_vectors
from fleetpanel.llm.filter_audit import (
    audit_filters,
    find_failing_ids,
    find_duplicate_ids,
)
from fleetpanel.llm.jaccard import near_duplicates
from fleetpanel.llm.lines import remove_common_lines
from fleetpanel.llm.maxscore import quantize, top_k
from fleetpanel.llm.packing import pack_into_pieces
from fleetpanel.llm.quality import classify_quality
from fleetpanel.llm.secret_scan import RULES, SecretScanner, weak_label_findings
from fleetpanel.llm.substrings import remove_repeated_passages
from fleetpanel.llm.urls import Rule, UrlFilter, weak_label_urls
from fleetpanel.llm.whitening import Whitening, is_finite
from fleetpanel.llm.words import WHITESPACE_CHARS
from fleetpanel.sources.scratch import materialize, materialize_and_cleanup

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents on 3-word shingles with a Jaccard threshold of 0.9."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows; return each document's word counts and remaining-text hash."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 20
    )
    text = F.coalesce("text", F.lit(""))
    normalized = F.trim(
        F.regexp_replace(
            text, f"[{WHITESPACE_CHARS}]{{2,}}|[{WHITESPACE_CHARS}&&[^ ]]", " "
        )
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by 8-bit quantized dot product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantize(F.col("embedding"), 256).alias("weights")
    )
    matches = top_k(
        vectors.filter(F.col("id") % 50 == 0), vectors, k=5, skip_own_id=True
    )
    return matches.withColumnRenamed("match_id", "vec_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    codec = BpeCodec.compile(docs, get_tokenizer_path("byte_bpe_50k.json"))
    return docs.select("doc_id", codec.round_trip(F.col("text")).alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("coded.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets; return rule match counts and hash, plus all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    scanner = SecretScanner.train(weak_label_findings(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return docs.select("doc_id", scanner.find(F.col("text")).alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings at cosine similarity 0.9 and flag the ones to keep."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to the tree model."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return UrlFilter.train(weak_label_urls(pages)).judge(pages, URL_RULES).drop("url")


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify training quality, using documents labelled good and not ``toxic`` as positives.

    Documents have no URL, so the source is used as the host and the language as the path.
    """
    if "toxic" in labels.columns:
        is_toxic = F.col("toxic").cast("boolean")
        labels = labels.withColumn(
            "quality", F.when(is_toxic, 0).otherwise(F.col("quality"))
        )
    return classify_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its evidence and priors, and the predicted class."""
    return classify_documents(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of 4096 word-level tokens; return the pieces with checksums."""
    pieces = pack_into_pieces(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=2, sequence_length=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 8 whitened components of each embedding, after quantizing it to 1/1024.

    A large offset is also added, so the covariance is only numerically stable if the data is
    centred first. ``deviation`` is n squared times the vector's squared distance from the mean.
    It serves as an exact check on the fitted sums and is null on bigint overflow.
    """

    def compute_components() -> DataFrame:
        valid = read_table(spark, data_dir, "embeddings").filter(
            is_finite(F.col("embedding"))
        )
        quantized = F.transform(
            "embedding", lambda c: F.floor(1024 * c.cast("double")) + F.lit(1e5)
        )
        vectors = materialize(valid.select("vec_id", quantized.alias("x")))
        model = Whitening.fit(vectors, 8, "x")

        def scale_and_centre(x: Column, total: Column) -> Column:
            return F.try_subtract(F.try_multiply(x, F.lit(model.n)), total)

        bigint_arrays = (
            array.try_cast("array<bigint>")
            for array in (F.col("x"), double_array_literal(model.total))
        )
        deviation = F.aggregate(
            F.zip_with(*bigint_arrays, scale_and_centre),
            F.lit(0).cast("bigint"),
            lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
        )
        new_columns = {"deviation": deviation, "whitened": model.transform(F.col("x"))}
        whitened = materialize(vectors.withColumns(new_columns).drop("x"))
        return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            F.lit(model.n).cast("bigint").alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.get(
                double_array_literal(model.explained).cast("array<double>"), "pos"
            ).alias("explained"),
            F.lit(model.identity_error(whitened)).alias("identity_error"),
        )

    return materialize_and_cleanup(spark, compute_components)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals and cost per source and step for all 120 orderings of five filters.

    The filters reject texts that (A) are short, (B) are repetitive, (C) have a high uppercase
    ratio, (D) contain special symbols, or (E) duplicate an earlier text.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    conditions = {
        "A": F.size(words) < 50,
        "B": 100.0 * F.size(F.array_distinct(words)) < 65.0 * F.size(words),
        "C": 100.0 * F.regexp_count(text, F.lit("[A-Z]")) > 5.0 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    labelled = {
        "good": labels.filter("quality = 1"),
        "toxic": labels.filter("toxic = 1"),
    }

    def run_audit() -> DataFrame:
        failing_ids = find_failing_ids(docs, conditions) | {
            "E": find_duplicate_ids(docs)
        }
        return audit_filters(
            docs, failing_ids, labelled, part=F.col("source"), separator=""
        )

    return materialize_and_cleanup(spark, run_audit)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in 3 or more documents; return line counts and a remaining-text hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_common_lines(docs, min_length=20, min_documents=3)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)
