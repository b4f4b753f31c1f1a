"""Remove boilerplate lines shared by many documents, such as menus and licence notices.

Runs entirely in the JVM. Lines are exploded, normalised and hashed, and only the hashes and
positions are shuffled. The positions to drop are then joined back to each document, and its text
is rebuilt without those lines.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.llm.tasks import column
from fleetpanel.operators.partitioning import skew_join
from fleetpanel.sources.scratch import materialize, materialize_and_cleanup

# Approximate number of lines per task when splitting a skewed join key.
SHARE_LINES = 10_000

_WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
_NO_ID = -(2**63)

# Lines are keyed by two independent 64-bit hashes, and rows by their id and text hash.
_KEY, _ROW = ["hash", "check"], ["id", "version"]


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashed_lines(df: DataFrame, min_length: int) -> DataFrame:
    line = F.col("line")
    # For ASCII input, lower() is equivalent to translate() and much faster.
    is_ascii = F.octet_length(line) == F.length(line)
    lowercased = F.translate(line, ascii_uppercase, ascii_lowercase)
    return (
        df.select(
            *_ROW, F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
        )
        .withColumn("line", F.btrim(line, F.lit(_WHITE_SPACE)))
        .filter(F.length(line) >= min_length)
        .withColumn("key", F.when(is_ascii, F.lower(line)).otherwise(lowercased))
        .selectExpr(
            *_ROW, "position", "xxhash64(key) AS hash", "xxhash64(1, key) AS check"
        )
    )


def _find_positions_to_drop(
    df: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return the line positions to drop per affected row. Each group is bounded by one text."""
    lines = materialize(_hashed_lines(df, min_length))
    line_stats = lines.groupBy(*_KEY).agg(
        F.count_distinct("id").alias("n_documents"),
        F.max("id").alias("keeper"),
        F.count("*").alias("n_rows"),
    )
    common_lines = materialize(line_stats.filter(F.col("n_documents") >= min_documents))
    occurrences = skew_join(
        lines, common_lines, _KEY, "id", loads=common_lines, limit=SHARE_LINES
    )
    duplicates = occurrences.filter(F.col("id") != F.col("keeper"))
    return duplicates.groupBy(*_ROW).agg(
        F.sort_array(F.collect_set("position")).alias("dropped")
    )


def remove_common_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines that appear in at least ``min_documents`` documents.

    Each such line is kept only in the document with the largest id among those that contain it.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z, and are always kept if that leaves fewer than ``min_length`` code points.
    Retained lines are rejoined unchanged. Every row is returned with ``n_lines``, ``n_dropped`` and
    ``dropped`` (zero-based line numbers), which overwrite existing columns of the same names.

    A null or empty text counts as one empty line and is left unchanged. Long texts are not
    truncated. Rows with the same id count as one document. All rows with a null id also count as
    one document, with the smallest id. Empty input gives empty output, and other columns pass
    through.
    """
    docs = docs.drop("n_lines", "n_dropped", "dropped")
    text = column(text_column).cast("string")
    keyed_docs = docs.select(
        F.coalesce(column(id_column).cast("bigint"), F.lit(_NO_ID)).alias("id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
        F.struct(*map(column, docs.drop(text_column).columns)).alias("rest"),
    )
    positions_to_drop = materialize_and_cleanup(
        docs.sparkSession,
        lambda: _find_positions_to_drop(keyed_docs, min_length, min_documents),
    )
    # Use a shuffle hash join, building on the small position lists, to avoid sorting the texts.
    joined = keyed_docs.join(
        positions_to_drop.hint("shuffle_hash"), _ROW, "left"
    ).withColumns(
        {
            "lines": _split_lines(F.col("text")),
            "dropped": F.coalesce("dropped", F.array()),
        }
    )
    positions_to_keep = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    rebuilt_text = F.array_join(
        F.transform(positions_to_keep, lambda i: F.get("lines", i)), "\n"
    )
    audit_cols = {
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.size("dropped").cast("bigint"),
        "dropped": F.col("dropped"),
    }
    cleaned_text = F.when(F.size("dropped") > 0, rebuilt_text).otherwise(F.col("text"))
    cleaned_docs = joined.withColumns({"text": cleaned_text, **audit_cols})
    flattened = cleaned_docs.select(
        "rest.*", F.col("text").alias(text_column), *audit_cols
    )
    return flattened.select(*map(column, docs.columns), *audit_cols)
