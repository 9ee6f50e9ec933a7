"""Brute-force reference implementations of the exact operators. Documents must be in corpus order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpora import Document, ascii_lower, split_words


def compute_word_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """Count the words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def deduplicate_word_ngrams(
    docs: Sequence[Document], ngram_size: int
) -> dict[Document, list[str]]:
    """Return each document's words, excluding those covered by an n-gram seen earlier in the corpus."""
    seen_ngrams, results = set(), {}
    for doc in docs:
        words, removed_positions = split_words(doc[1]), set()
        for start in range(len(words) - ngram_size + 1):
            ngram = " ".join(words[start : start + ngram_size])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + ngram_size))
            seen_ngrams.add(ngram)
        results[doc] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return results


def deduplicate_byte_spans(
    docs: Sequence[Document], span_length: int
) -> dict[Document, tuple[bytes, int]]:
    """Remove all copies of repeated byte spans; return each document's remaining bytes and number of removed runs."""
    texts = {doc: (doc[1] or "").encode() for doc in docs}
    counts = Counter(
        hash(text[i : i + span_length])
        for text in texts.values()
        for i in range(len(text) - span_length + 1)
    )
    results = {}
    for doc, text in texts.items():
        removal_mask = bytearray(len(text))
        for start in range(len(text) - span_length + 1):
            if counts[hash(text[start : start + span_length])] > 1:
                removal_mask[start : start + span_length] = b"\1" * span_length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[doc] = remaining_bytes, sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        )
    return results


def tokenize_terms(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_benchmark_matches(
    text: str | None,
    benchmark_items: Sequence[Document],
    ngram_size: int,
    slop: int = 0,
) -> tuple[int, int, str]:
    """Return the word count, the number of words covered by benchmark n-gram matches, and the matched item IDs."""
    words = tokenize_terms(text)
    matched_positions = set()
    matched_ids = set()
    positions_by_word: dict[str, list[int]] = {}
    for pos, word in enumerate(words):
        positions_by_word.setdefault(word, []).append(pos)
    for item_id, item_text in benchmark_items:
        terms = tokenize_terms(item_text)
        for ngram in (
            terms[i : i + ngram_size]
            for i in range(max(len(terms) - ngram_size + 1, bool(terms)))
        ):
            for start in positions_by_word.get(ngram[0], ()):
                n_matched = 0
                for pos in range(start, min(start + len(ngram) + slop, len(words))):
                    n_matched += words[pos] == ngram[n_matched]
                    if n_matched == len(ngram):
                        matched_positions.update(range(start, pos + 1))
                        matched_ids.add(item_id)
                        break
    return (
        len(words),
        len(matched_positions),
        ",".join(sorted(map(str, matched_ids - {None}))),
    )


def get_shingles(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    """Return the distinct word shingles. A non-blank text with fewer than ``shingle_size`` words is one shingle."""
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def links(
    docs: Sequence[Document], shingle_size: int, threshold_pct: int
) -> dict[tuple[Document, Document], float]:
    """Return the Jaccard similarity of every document pair at or above the threshold."""
    shingles = {doc: get_shingles(doc[1], shingle_size) for doc in docs}
    similarities = {}
    for left, right in combinations(docs, 2):
        intersection_size = len(shingles[left] & shingles[right])
        union_size = len(shingles[left]) + len(shingles[right]) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            similarities[left, right] = intersection_size / union_size
    return similarities


def earliest_linked(
    docs: Sequence[Document], shingle_size: int, threshold_pct: int
) -> dict[Document, Document]:
    """Map each document to the earliest document in its connected component of near-duplicates."""
    index_by_doc = {doc: index for index, doc in enumerate(docs)}
    parents = list(range(len(docs)))

    def find_root(index: int) -> int:
        while parents[index] != index:
            index = parents[index]
        return index

    for pair in links(docs, shingle_size, threshold_pct):
        min_root, max_root = sorted(find_root(index_by_doc[doc]) for doc in pair)
        parents[max_root] = min_root
    return {doc: docs[find_root(index)] for doc, index in index_by_doc.items()}
