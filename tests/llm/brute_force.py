"""Brute-force reference implementations of the deduplication operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

Documents = list[tuple[int, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _runs(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    )
    return [(run[0], run[-1] + 1) for run in runs]


def remove_duplicate_byte_spans(docs: Documents, min_length: int) -> list[tuple]:
    """Return (doc_id, removed spans, remaining bytes) for each document."""
    encoded_texts = [(text or "").encode() for _, text in docs]
    hash_counts = Counter(
        hash(data[i : i + min_length])
        for data in encoded_texts
        for i in range(len(data))
    )
    result = []
    for (doc_id, _), data in zip(docs, encoded_texts):
        removal_mask, span_end = [], 0
        for i in range(len(data)):
            if (
                i + min_length <= len(data)
                and hash_counts[hash(data[i : i + min_length])] > 1
            ):
                span_end = i + min_length
            removal_mask.append(i < span_end)
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append((doc_id, _runs(removal_mask), remaining_bytes))
    return result


def remove_duplicate_word_spans(docs: Documents, window_size: int) -> list[tuple]:
    """Return (doc_id, removed spans, remaining text) for each document, ordered by doc_id."""
    seen_ngrams, result = set(), []
    for doc_id, text in sorted(docs):
        words = split_words(text)
        removal_mask = [False] * len(words)
        for i in range(len(words) - window_size + 1):
            if (ngram := tuple(words[i : i + window_size])) in seen_ngrams:
                removal_mask[i : i + window_size] = [True] * window_size
            seen_ngrams.add(ngram)
        remaining_text = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        result.append((doc_id, _runs(removal_mask), remaining_text))
    return result


def maximal_repeats(texts: list, min_length: int) -> set[tuple[int, frozenset]]:
    """Return (length, {(text index, start), ...}) for each left- and right-maximal repeat."""
    occurrences_by_substring = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start, end in combinations(range(len(text) + 1), 2):
            if end - start >= min_length:
                occurrences_by_substring[tuple(text[start:end])].append(
                    (text_index, start)
                )

    def context_differs(occurrences: list[tuple[int, int]], offset: int) -> bool:
        positions = [(text_index, start + offset) for text_index, start in occurrences]
        return (
            len(
                {
                    texts[i][pos] if 0 <= pos < len(texts[i]) else (i,)
                    for i, pos in positions
                }
            )
            > 1
        )

    return {
        (len(substring), frozenset(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if context_differs(occurrences, -1)
        and context_differs(occurrences, len(substring))
    }


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[i : i + shingle_size]) for i in starts}


def cluster_near_duplicates(
    docs: Documents, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) per document, using all-pairs Jaccard."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, shingle_size))) for doc_id, text in docs
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                min_label, max_label = sorted((components[id_a], components[id_b]))
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]
