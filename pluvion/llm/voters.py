"""Cheap, noisy labeling functions for toxicity: seed lexicons, regex patterns, and lexicons mined from labeled texts.

A *term* is the 64-bit hash of a word or of a stem, meaning the word's first few bytes. Stems cover inflected forms
in languages that have no curated word list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pluvion.functions.sql import aggregate, with_columns
from pluvion.llm.corpus import Columns, get_passthrough_columns, map_texts
from pluvion.llm.linear import SparseRows
from pluvion.llm.ragged import find_sorted, parent_indices, mix64
from pluvion.llm.samples import collect_sample
from pluvion.llm.words import LOW_BYTE_MASKS, PUNCTUATION, Words, sliding_uint64

# A term's low bits encode its kind: the stem length in bytes, or 0 for a whole word.
KIND_BITS = 15
TERM_KINDS = (0, 3, 4, 5, 6, 7, 8, 9, 10)
MINED_KINDS = {
    "words": (0,),
    "short_stems": (3, 4, 5),
    "middle_stems": (5, 6, 7),
    "long_stems": (7, 8, 9, 10),
}
MINING_BAGS = 3
CONFIDENT_GAIN = 8
PREFILTER_BITS = 18

# Common abusive English words, by category.
LEXICONS = {
    "insults": "clown coward creep cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons",
    "contempt": "brainless disgusting dumb pathetic repulsive stupid ugly useless vile worthless",
    "dehumanising": "filth garbage parasite parasites scum subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit",
}

# Common abusive phrases, in RE2 syntax.
PATTERNS = {
    "addressed_insult": r"(?i)\byou(?:'re| are)? (?:such an? |an? |so )?(?:\w+ )?(?:idiot|moron|loser|stupid|pathetic)",
    "threat": r"(?i)\b(?:i(?:'ll| will)|going to|gonna) (?:kill|hurt|beat|destroy) you\b",
    "wishing_harm": r"(?i)\b(?:kill yourself|drop dead|go to hell|hope you die)\b",
    "silencing": r"(?i)\b(?:shut up|get lost|nobody (?:likes|wants|asked) you)\b",
}


class TermList:
    """Distinct terms to look up in texts. A term's feature index is its position in the list."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.order = np.argsort(terms)
        self.kinds = terms & KIND_BITS
        self.ordered = terms[self.order]
        self.sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self.sieve[_prefilter_indices(terms)] = True

    def __len__(self) -> int:
        return len(self.terms)

    def find_in(self, texts: pa.Array) -> SparseRows:
        """Return a sparse binary document-term matrix for the texts."""
        occurrences = []
        for text_indices, terms in _extract_terms(texts, {0, *self.kinds.tolist()}):
            candidates = np.flatnonzero(self.sieve[_prefilter_indices(terms)])
            positions = find_sorted(self.ordered, terms[candidates])
            occurrences.append(
                (
                    text_indices[candidates[positions >= 0]],
                    self.order[positions[positions >= 0]],
                )
            )
        counts = SparseRows.counted(occurrences, len(texts), len(self).bit_length())
        return SparseRows(counts.features, np.ones_like(counts.values), counts.bounds)


@dataclass(frozen=True)
class LabelingFunctions:
    """Lexicons, which fire on texts containing any of their terms, followed by regex patterns, which fire on a match."""

    names: tuple[str, ...]
    terms: TermList
    lexicon_bits: np.ndarray
    patterns: tuple[str, ...]

    @classmethod
    def of(
        cls, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]
    ) -> LabelingFunctions:
        """Build labeling functions from named term lists and named regex patterns."""
        terms = np.unique(np.concatenate([np.empty(0, np.int64), *lexicons.values()]))
        bitmasks = np.zeros(len(terms), np.int64)
        for bit_index, lexicon in enumerate(lexicons.values()):
            bitmasks[np.searchsorted(terms, lexicon)] |= 1 << bit_index
        return cls(
            (*lexicons, *patterns), TermList(terms), bitmasks, tuple(patterns.values())
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return one bitmask per text, with a bit set for each labeling function that fires."""
        term_matrix = self.terms.find_in(texts)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            votes,
            parent_indices(np.diff(term_matrix.bounds)),
            self.lexicon_bits[term_matrix.features],
        )
        for bit_index, pattern in enumerate(
            self.patterns, len(self.names) - len(self.patterns)
        ):
            matches = pc.match_substring_regex(texts, pattern).fill_null(False)
            votes[matches.to_numpy(zero_copy_only=False)] |= 1 << bit_index
        return votes

    def unpacked(self, votes: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a boolean matrix with one column per labeling function."""
        return (votes[:, None] >> np.arange(len(self.names)) & 1).astype(bool)


def hash_word_terms(text: str) -> np.ndarray:
    """Return the whole-word term hash of each word in a text."""
    return next(_extract_terms(pa.array([text]), [0]))[1]


@dataclass(frozen=True)
class DiscriminativeTerms:
    """Terms associated with high labels in a sample, ranked by confidence, plus its document-term matrix and labels."""

    terms: TermList
    rows: SparseRows
    labels: np.ndarray

    @classmethod
    def of(
        cls, sample: DataFrame, seed_lexicons: Iterable[np.ndarray] = ()
    ) -> DiscriminativeTerms:
        """Select terms from a materialized ``bounded_sample`` with labels between 0 and 1.

        Keep every term that occurs in at least two texts and has a mean label above 0.6; the sample's size in bytes
        bounds the number of such terms. Remaining terms from ``seed_lexicons`` are appended regardless of frequency.
        """
        counts = map_texts(sample, _count_terms, "term long, n long, mass double")
        term_stats = aggregate(counts, ["term"], n="sum(n)", share="sum(mass) / sum(n)")
        # Lower bound of the Wilson score interval for the mean label, with z = 2.
        wilson_lower_bound = "(share + 2 / n - 2 * sqrt(abs(share * (1 - share)) / n + 1 / n / n)) / (1 + 4 / n)"
        scored = with_columns(
            term_stats.filter("n > 1 AND share > 0.6"),
            surety=f"round({wilson_lower_bound}, 9)",
        )
        ranked = (
            scored.select("term", "surety")
            .toArrow()
            .sort_by([("surety", "descending"), ("term", "ascending")])
        )
        selected_terms = ranked["term"].to_numpy()
        seed_terms = np.concatenate([np.empty(0, np.int64), *seed_lexicons])
        terms = TermList(
            np.concatenate([selected_terms, np.setdiff1d(seed_terms, selected_terms)])
        )

        def extract_features(batch: pa.RecordBatch) -> Columns:
            return {
                **get_passthrough_columns(batch),
                **terms.find_in(batch["text"]).columns(),
            }

        table = collect_sample(
            map_texts(
                sample,
                extract_features,
                "draw double, label double, features array<int>",
            )
        )
        return cls(terms, SparseRows.from_columns(table), table["label"].to_numpy())

    def lexicons(self) -> dict[str, np.ndarray]:
        """Mine a short lexicon for each group of term kinds and each of several overlapping subsets of the sample.

        With so many rare terms, some occur only in toxic texts by chance. To avoid selecting them, a text that
        contains a high-confidence term contributes no positive gain to its low-confidence terms.
        """
        text_indices = parent_indices(np.diff(self.rows.bounds))
        text_weights = 3 * self.labels - 2
        lexicons = {}
        is_confident = (
            np.bincount(self.rows.features, text_weights[text_indices])
            >= CONFIDENT_GAIN
        )[self.rows.features]
        is_eligible = (
            is_confident
            | (text_weights[text_indices] < 0)
            | ~np.isin(text_indices, text_indices[is_confident])
        )
        for name, kinds in MINED_KINDS.items():
            for bag in range(MINING_BAGS):
                mask = (
                    is_eligible
                    & np.isin(self.terms.kinds, kinds)[self.rows.features]
                    & (text_indices % MINING_BAGS != bag)
                )
                if selected := _greedy_set_cover(
                    text_indices[mask], self.rows.features[mask], text_weights.copy()
                ):
                    lexicons[f"mined_{name}_{bag}"] = self.terms.terms[selected]
        return lexicons


def _greedy_set_cover(
    text_indices: np.ndarray, features: np.ndarray, text_weights: np.ndarray
) -> list[int]:
    """Select features while the best marginal gain is at least 2. Toxic texts have weight 1 and clean texts -2."""
    selected = []
    while (gains := np.bincount(features, text_weights[text_indices], 1)).max() >= 2:
        selected.append(int(gains.argmax()))
        text_weights[text_indices[features == selected[-1]]] = 0
    return selected


def _extract_terms(
    texts: pa.Array, kinds: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each term kind, yield the text indices and term hashes of all occurrences."""
    words = Words.split(texts, PUNCTUATION, lower=True)
    chunks = sliding_uint64(words.data)
    word_lengths = words.ends - words.starts
    prefixes = chunks[words.starts]
    for kind in kinds:
        word_indices = np.flatnonzero(word_lengths >= kind)
        hashes = (
            mix64(prefixes[word_indices] & LOW_BYTE_MASKS[min(kind, 8)])
            if kind
            else words.hashes
        )
        if kind > 8:
            hashes = mix64(
                hashes
                ^ chunks[words.starts[word_indices] + 8] & LOW_BYTE_MASKS[kind - 8]
            )
        yield words.texts[word_indices], hashes.view(np.int64) & ~KIND_BITS | kind


def _count_terms(batch: pa.RecordBatch) -> Columns:
    labels = batch["label"].to_numpy()
    stats_by_kind = []
    for text_indices, terms in _extract_terms(batch["text"], TERM_KINDS):
        encoded = pa.array(terms).dictionary_encode()
        codes = encoded.indices.to_numpy()
        terms = encoded.dictionary.to_numpy()
        term_matrix = SparseRows.counted(
            [(text_indices, codes)], len(batch), len(terms).bit_length()
        )
        label_sums = np.bincount(
            term_matrix.features, np.repeat(labels, np.diff(term_matrix.bounds))
        )
        stats_by_kind.append((terms, np.bincount(term_matrix.features), label_sums))
    return dict(zip(("term", "n", "mass"), map(np.concatenate, zip(*stats_by_kind))))


def _prefilter_indices(terms: np.ndarray) -> np.ndarray:
    return (terms.view(np.uint64) >> 64 - PREFILTER_BITS).view(np.int64)
