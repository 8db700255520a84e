"""Queries that run each operator on a full table, as ``(spark, data_dir)`` functions with digests for auditing."""

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    length,
    lit,
    struct,
    xxhash64,
)

from tallyloom.llm import byte_bpe, nearest, packing, quality, warc
from tallyloom.llm.line_dedup import remove_repeated_lines
from tallyloom.llm.near_dedup import mark_near_duplicates
from tallyloom.llm.rows import utf8
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.suffix_dedup import remove_repeated_spans
from tallyloom.llm.url_filter import classify_urls
from tallyloom.plans.lineage import materialize, scratch_path
from tallyloom.sources.tables import read_or_log, table_path

logger = logging.getLogger(__name__)

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table, including any extra columns in the files."""
    return read_or_log(name, table_path(data_dir, name), spark.read.parquet)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place, line || chr(10) || lead(line) OVER w || chr(10) || lead(line, 2) OVER w AS content
    FROM lines WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, place FROM windows WHERE regexp_matches(content, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, place + unnest([0, 1, 2]) AS place, true AS removed FROM later
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text,
           count(*) AS n_lines, count(removed) AS n_removed_lines
    FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte strings, with a digest of the rest."""
    return remove_repeated_spans(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest.search(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read back the record metadata."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_pages(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards whose counts differ by at most one, co-locating identical texts where they fit."""
    doc_metadata = _read_texts(spark, data_dir).select(
        "doc_id",
        (length(utf8("text")).cast("long") + 1).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        xxhash64(utf8("text")).alias("content"),
    )
    return assign_shards(doc_metadata, shards=16, key="content").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens and return the position of each chunk."""
    return sequence_layout(_read_texts(spark, data_dir), tokenizer_dir)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` like ``packed_sequences``. A checksum replaces each chunk's token ids to avoid shuffling them."""
    tokenizer_path = _resolve_tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    chunks = packing.token_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    chunk_metadata = chunks.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return packing.pack(chunk_metadata, SEQUENCE_TOKENS)


def blocked_words(docs: DataFrame, data_dir: str) -> list[str]:
    """Learn a blocklist of abusive words from ``docs`` and the ``labels`` table. Empty if the table is missing."""
    try:
        labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        logger.warning(
            "%s has no labels, so no document is rejected as abusive.", data_dir
        )
        return []
    return quality.learn_blocked_words(docs, labels)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each document's quality metrics and failure bitmask, then apply the quality and abuse policy."""
    docs = _read_texts(spark, data_dir)
    ledger = materialize(
        quality.build_ledger(docs, blocked_words=blocked_words(docs, data_dir)).drop(
            "text"
        )
    )
    base_failed = (
        col("failed").bitwiseAND(quality.rule_mask(quality.BASE.enforced)) != 0
    )
    evaluated = quality.apply_policy(ledger, quality.CIVIL).withColumn(
        "base_failed", base_failed
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


BASE_QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), recurring AS (
    SELECT doc_id, place FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM recurring) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the URL rule that applies, and whether the page is allowed."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) r(host, path, verdict)
    ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and of the decoded bytes."""
    ranks_path = _resolve_tokenizer_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip(_read_texts(spark, data_dir), ranks_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return mark_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _resolve_tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, as tokenizer_dir or in the variable TOKENIZER_DIR."
        )
    return os.path.join(directory, name)
