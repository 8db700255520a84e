"""Synthetic test documents and brute-force reference implementations of the corpus operators."""

import random
import re
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "It's  two\u00a0spaces \u2003 \x1c\x85 and\r\n\r\n  a\ttab ~ ~~ x~y  ",
    "ÉCOLE e\u0301cole \u0301 ΣΊΣΥΦΟΣ İstanbul 日本語 の テキスト 🙂🙂 \x00 12345 <|endoftext|>",
]


def generate_text(seed, num_words):
    """Generate random words from a vocabulary large enough that different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéghilmnoprstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def reference_deduplicate_lines(texts, window=3):
    """Return each text's lines after removing repeats of non-blank line windows."""
    seen, result = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            content = "\n".join(lines[start : start + window])
            if content in seen and WORD_PATTERN.search(content):
                duplicate_indices.update(range(start, start + window))
            seen.add(content)
        result.append(
            [line for index, line in enumerate(lines) if index not in duplicate_indices]
        )
    return result


def reference_repeated_spans(texts, window=100):
    """Return the maximal byte ranges in each text that are covered by previously seen windows."""
    seen, result = set(), []
    for data in ((text or "").encode() for text in texts):
        spans = []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + window,
                    )
                )
            seen.add(data[start : start + window])
        result.append(spans)
    return result


def bytes_outside_spans(text, spans):
    """Return the byte segments of ``text`` not covered by ``spans``."""
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), None]
    return [
        data[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]


def shingle_set(text):
    words = [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def near_duplicate_components(docs):
    """Map the id of each ``(doc_id, text)`` to the lowest id in its connected component (Jaccard >= 0.75)."""
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in docs}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            component_ids[a] != component_ids[b]
            and overlap
            and 100 * overlap
            >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return component_ids
