"""Text quality filtering: compute metrics once, store a rule failure bitmask in a ledger, and apply policies later."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from tallyloom.llm import arrays
from tallyloom.llm.rows import with_struct_fields
from tallyloom.llm.tasks import map_values
from tallyloom.llm.words import split_words
from tallyloom.plans.lineage import ScratchSpace, materialize_with_metrics

MEASURES = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first occurrence included",
    "n_lines": "lines with a word",
    "n_letter_words": "words that hold a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_blocked_words": "words on the caller's list, ignoring case and outer punctuation",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# Failure condition for each rule. A rule's position is its bit index in stored ledgers, so only append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "blocked_words": "n_blocked_words > 0",
    "abusive": "n_blocked_words >= 2 AND 100 * n_blocked_words >= n_words",
}

_MAX_RULES = 63
_SLICE_BYTES = 1 << 18
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_PUNCTUATION = "\"'()[]{}.,:;!?"


@dataclass(frozen=True)
class Policy:
    """A set of rules that reject a document. Changing a policy requires a new version, but no rescan of the texts."""

    version: str
    enforced: tuple[str, ...]


BASE = Policy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.enforced,
        "symbol_heavy",
        "odd_word_length",
        "few_letters",
        "shouting",
        "bullet_list",
    ),
)
CIVIL = Policy("civil-1", (*STANDARD.enforced, "abusive"))
STRICT = Policy(
    "strict-1", (*STANDARD.enforced, "trailing_off", "repeated_lines", "blocked_words")
)


def rule_mask(names: Iterable[str], rules: Mapping[str, str] = RULES) -> int:
    """Return the bitmask for the named rules. Raises ``KeyError`` for an unknown name."""
    bits = {name: 1 << position for position, name in enumerate(rules)}
    return sum(bits[name] for name in set(names))


def build_ledger(
    docs: DataFrame, rules: Mapping[str, str] = RULES, blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Add the ``MEASURES`` columns, computed over each full ``text``, and a ``failed`` bitmask of rule failures.

    Runs in a single scan with no shuffle. Rows are evaluated independently of ids, duplicates and other columns.
    Output columns overwrite input columns of the same name. Null text is treated as empty, so all its metrics are zero.
    """
    if len(rules) > _MAX_RULES:
        raise ValueError(f"A ledger holds at most {_MAX_RULES} rules.")
    compute_metrics = partial(
        _compute_measures, blocked_words=[word.lower() for word in blocked_words]
    )
    fields = ", ".join(f"{name} long" for name in MEASURES)
    bit_exprs = (
        f"if({condition}, {rule_mask([name], rules)}L, 0L)"
        for name, condition in rules.items()
    )
    ledger = with_struct_fields(
        docs, map_values("text", compute_metrics, f"struct<{fields}>", _SLICE_BYTES)
    )
    return ledger.withColumn("failed", expr(" | ".join(["0L", *bit_exprs])))


def learn_blocked_words(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    min_documents: int = 3,
    lift: float = 20.0,
) -> list[str]:
    """Learn a blocklist of toxic words for ``build_ledger`` from ``labels``, which has columns ``doc_id, toxic``.

    Labels with nulls or no matching document are ignored. Documents are deduplicated by id using ``max(text)``, and
    count as toxic if any of their labels is. The list is empty unless there are both toxic and non-toxic examples.

    Args:
        max_labelled: maximum number of labelled documents to use, sampled by a hash of the id.
        min_documents: minimum number of toxic documents that must contain a word.
        lift: minimum ratio of a word's relative document frequency in toxic documents to that in non-toxic ones.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_labelled)
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    with ScratchSpace(free_shuffles=True) as scratch:
        examples, totals = materialize_with_metrics(
            scratch.keep,
            examples,
            toxic="count_if(toxic)",
            harmless="count_if(NOT toxic)",
        )
        toxic_words = (
            examples.select(
                "toxic",
                map_values(
                    "text", _extract_normalised_words, "array<string>", _SLICE_BYTES
                ).alias("words"),
            )
            .selectExpr("toxic", "explode(array_distinct(words)) AS word")
            .groupBy("word")
            .agg(
                expr("count_if(toxic) AS in_toxic"),
                expr("count_if(NOT toxic) AS in_harmless"),
            )
            .filter((col("word") != "") & (col("in_toxic") >= min_documents))
            # Apply add-one smoothing to the non-toxic counts, so absence from a small sample does not inflate the lift.
            .filter(
                col("in_toxic") * (totals["harmless"] + 1)
                >= (col("in_harmless") + 1) * totals["toxic"] * lift
            )
        )
        return sorted(row.word for row in toxic_words.select("word").collect())


def apply_policy(
    ledger: DataFrame, policy: Policy = STANDARD, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add a ``kept`` flag, true if no enforced rule failed, and a ``policy`` column with the policy version."""
    passes_policy = col("failed").bitwiseAND(rule_mask(policy.enforced, rules)) == 0
    return ledger.withColumns({"kept": passes_policy, "policy": lit(policy.version)})


def ablations(
    ledger: DataFrame,
    policies: Sequence[Policy] = (BASE, STANDARD, STRICT),
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Compute the effect of toggling each rule in each policy, from a single count of the ledger by failure bitmask.

    Returns ``policy, rule, enforced, n_failed, n_kept, n_kept_if_toggled``; no rows for an empty ledger.
    """
    cases = [
        struct(
            lit(policy.version).alias("policy"),
            lit(name).alias("rule"),
            lit(name in policy.enforced).alias("enforced"),
            expr(f"{rule_mask(policy.enforced, rules)}L AS mask"),
            expr(f"{rule_mask([name], rules)}L AS bit"),
        )
        for policy in policies
        for name in rules
    ]
    return (
        ledger.groupBy("failed")
        .agg(count("*").alias("documents"))
        .select("failed", "documents", inline(array(*cases)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            expr("sum(if(failed & bit != 0, documents, 0)) AS n_failed"),
            expr("sum(if(failed & mask = 0, documents, 0)) AS n_kept"),
            expr(
                "sum(if(failed & (mask ^ bit) = 0, documents, 0)) AS n_kept_if_toggled"
            ),
        )
    )


def _compute_measures(texts: pa.Array, blocked_words: list[str]) -> pa.Array:
    texts = texts.cast(pa.string()).fill_null("")
    data, offsets = arrays.flatten_bytes(texts)
    metrics = {
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets))
    }
    metrics |= _word_measures(texts, blocked_words) | _line_measures(texts)
    return arrays.struct_array(**{name: metrics[name] for name in MEASURES})


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(words), _PUNCTUATION)


def _extract_normalised_words(texts: pa.Array) -> pa.ListArray:
    words, offsets = split_words(texts)
    return arrays.list_array(_normalise_words(words), offsets)


def _word_measures(texts: pa.Array, blocked_words: list[str]) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)
    word_metrics = {
        "word_chars": pc.utf8_length(vocab),
        "n_letter_words": pc.match_substring_regex(vocab, r"\pL"),
        "n_upper_words": pc.utf8_is_upper(vocab),
        "n_blocked_words": pc.is_in(
            _normalise_words(vocab), pa.array(blocked_words, pa.string())
        ),
    }
    metrics = {
        name: arrays.segment_sums(np.asarray(values)[codes], offsets)
        for name, values in word_metrics.items()
    }
    in_repeated_ngram = _in_repeated_window(
        codes, len(vocab), arrays.parent_indices(offsets)
    )
    return metrics | {
        "n_words": np.diff(offsets),
        "n_repeat_words": arrays.segment_sums(in_repeated_ngram, offsets),
    }


def _in_repeated_window(
    codes: np.ndarray, vocab_size: int, text_idx: np.ndarray, width: int = 3
) -> np.ndarray:
    """Return a mask of words covered by an n-gram that repeats within its text. N-gram ids are exact, not hashed."""
    starts = np.flatnonzero(text_idx[: 1 - width] == text_idx[width - 1 :])
    ngram_ids = text_idx[starts]
    for step in range(width):
        ngram_keys = pa.array(ngram_ids * vocab_size + codes[starts + step])
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(codes), bool)
    covered[starts[:, None] + np.arange(width)] = True
    return covered


def _line_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = arrays.get_offsets(line_lists)
    trimmed = pc.ascii_trim_whitespace(lines)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    text_line_keys = (
        arrays.parent_indices(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(text_line_keys, return_index=True)[1]] = False
    line_metrics = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "n_bullet_lines": pc.match_substring_regex(trimmed, r"^(?:[•‣◦]|[-*] )"),
        "n_ellipsis_lines": pc.or_(
            pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…")
        ),
    }
    return {
        name: arrays.segment_sums(np.asarray(values), offsets)
        for name, values in line_metrics.items()
    }
