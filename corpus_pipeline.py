"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` holds the input tables. Every stage but the last preserves its input columns, including
any extra ones. Empty input produces empty output, and texts are never truncated for length.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpanel.llm.jaccard import near_duplicates
from fleetpanel.llm.queries import classify_documents, pack_documents, read_table
from fleetpanel.llm.secret_scan import (
    ASSIGNMENT_PATTERN,
    SecretScanner,
    weak_label_findings,
)
from fleetpanel.llm.substrings import remove_repeated_passages
from fleetpanel.llm.tasks import column
from fleetpanel.sources.scratch import materialize_and_cleanup


def _select_input_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.select(*map(column, docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``.

    Drops junk and toxic texts, and rows with no words or a null id. Rows that share an id are all
    kept if any of them is accepted.
    """
    predictions = classify_documents(docs, read_table(spark, sf_dir, "labels"))
    return _select_input_columns(
        docs, docs.join(predictions.filter("keep").select("doc_id"), "doc_id", "semi")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar documents, keeping the smallest id in each connected component.

    Documents match on the Jaccard similarity of their 5-word shingles, with a threshold of 0.8.
    Rows with no words never match and are kept. Rows with a null id are dropped, and for duplicate
    ids the row whose text sorts first is kept.
    """
    components = near_duplicates(docs, width=5, threshold=0.8)
    canonical_ids = components.filter("doc_id = component_id").select("doc_id")
    doc_id_window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    records = docs.select("doc_id", F.struct("*").alias("row"))
    records = records.withColumn("turn", F.row_number().over(doc_id_window)).filter(
        "turn = 1"
    )
    return records.join(canonical_ids, "doc_id", "semi").select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words and recompute ``n_chars``.

    If a secret's name is removed, its value is removed too, because `mask_secrets` could no longer
    detect the value on its own.

    Documents that lose all their words are dropped, including duplicate rows of 20 or more words.
    Null, empty and short texts are unchanged.
    """
    other_columns = F.struct(*map(column, docs.drop("text").columns)).alias("rest")
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", other_columns),
        window=20,
        inseparable=ASSIGNMENT_PATTERN,
    )
    filtered = deduplicated.filter("n_removed = 0 OR n_removed < n_words").select(
        "rest.*", "text"
    )
    return _select_input_columns(
        docs, filtered.withColumn("n_chars", F.length("text").cast("bigint"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets detected by the rules and the neural network, and recompute ``n_chars``.

    All rows are kept, including duplicates and rows with a null id. Null text stays null.
    """
    scanner = SecretScanner.train(weak_label_findings(docs))
    masked = docs.withColumn("text", scanner.redact(F.col("text")))
    return _select_input_columns(
        docs, masked.withColumn("n_chars", F.length("text").cast("bigint"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its tokens as segments of packed 4096-token sequences.

    Null or empty text yields only the end token. Duplicate rows and rows with a null id are
    packed like any other row. Other columns are dropped.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared scratch directory, read back by
    the next stage, and cleaned up once that stage's output has been written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_and_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
