"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input schema, recomputing ``n_chars``
when they remove text. Documents left with only whitespace after deduplication are dropped. Null and empty texts fail
the quality rules; later stages pass them through unchanged. See ``tallyloom.llm.rows`` for how null ids, duplicate rows
and extra columns are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from tallyloom.llm import quality
from tallyloom.llm.line_dedup import remove_repeated_lines
from tallyloom.llm.near_dedup import drop_near_duplicates
from tallyloom.llm.queries import blocked_words, read_corpus_table, sequence_layout
from tallyloom.llm.rows import nest_columns, unnest_columns
from tallyloom.llm.suffix_dedup import remove_repeated_spans
from tallyloom.plans.lineage import ScratchSpace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and abusive documents. The word blocklist is derived from the labels in ``sf_dir``."""
    ledger = quality.build_ledger(
        _nest_metadata(docs), blocked_words=blocked_words(docs, sf_dir)
    )
    return unnest_columns(
        quality.apply_policy(ledger, quality.CIVIL).filter("kept"), ["text"]
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, keeping the first occurrence."""
    return _drop_emptied_docs(
        remove_repeated_lines(_nest_metadata(docs)), "n_removed_lines"
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings, keeping the first occurrence."""
    return _drop_emptied_docs(remove_repeated_spans(_nest_metadata(docs)), "n_removed")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document chunk."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ScratchSpace(free_shuffles=True) as scratch:
        for _, stage in STAGES:
            result = scratch.keep(stage(spark, docs, sf_dir))
            scratch.release(docs)
            docs = result
        return scratch.retain(docs)


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text`` and nest the other columns in a struct so operator output cannot overwrite them."""
    nested_df = nest_columns(docs, doc_id=col("doc_id"), text=col("text"))
    return nested_df.withColumn("row", col("row").withField("text", lit("")))


def _drop_emptied_docs(df: DataFrame, removed_col: str) -> DataFrame:
    updates = {"text": col("text")}
    if "n_chars" in df.schema["row"].dataType.names:
        text_length = length("text").cast(df.schema["row"].dataType["n_chars"].dataType)
        updates["n_chars"] = when(col(removed_col) > 0, text_length).otherwise(
            col("row.n_chars")
        )
    return unnest_columns(
        df.filter((col(removed_col) == 0) | col("text").rlike(r"\S")), updates
    )
