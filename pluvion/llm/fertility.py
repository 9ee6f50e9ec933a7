"""Quality filters based on how well public tokeniser vocabularies compress a text.

Prose has a typical token length, rarely needs byte fallback and has high token diversity. Symbol-heavy text,
all-caps text, mojibake and repetitive text each fail one of these checks. Typical values vary by language and
script, so the tolerance bands are fitted on the corpus itself, separately for each language and script.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvion.functions.sql import aggregate, with_columns, double, select_exprs
from pluvion.llm.corpus import (
    DOC_KEY_SCHEMA,
    Columns,
    get_passthrough_columns,
    checkpoint_for_join,
    with_doc_key,
    map_texts,
    exclude_documents,
)
from pluvion.llm.ragged import find_runs, mix64, totals
from pluvion.llm.vocabularies import (
    BATCH_BYTES,
    TaskLocalCache,
    WordVocabulary,
    vocabulary_path,
    word_vocabulary,
)
from pluvion.llm.words import LINE_BREAK, Words, match_char_class
from pluvion.session import materialize

DEFAULT_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TOKEN_METRICS = ("chars_per_token", "fallback_share", "token_entropy")

# Maps each rejection reason to its metric and the direction of the deviation.
REJECTION_CRITERIA = {
    "byte_fallback": ("fallback_share", "+"),
    "short_tokens": ("chars_per_token", "-"),
    "long_tokens": ("chars_per_token", "+"),
    "low_entropy": ("token_entropy", "-"),
}
FALLBACK_SCALE = 0.25

SYMBOL_PATTERN = rb"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
MAX_WORD_BYTES = 512
FULL_ENTROPY_TOKENS = 256
HISTOGRAM_BINS_PER_UNIT = 200

# Unicode blocks of the major scripts, as inclusive code point ranges.
SCRIPT_BLOCKS = (
    (0x00C0, 0x024F, "Latin"),
    (0x0370, 0x03FF, "Greek"),
    (0x0400, 0x052F, "Cyrillic"),
    (0x0530, 0x058F, "Armenian"),
    (0x0590, 0x05FF, "Hebrew"),
    (0x0600, 0x06FF, "Arabic"),
    (0x0900, 0x097F, "Devanagari"),
    (0x0980, 0x09FF, "Bengali"),
    (0x0B80, 0x0BFF, "Tamil"),
    (0x0E00, 0x0E7F, "Thai"),
    (0x10A0, 0x10FF, "Georgian"),
    (0x1200, 0x137F, "Ethiopic"),
    (0x1E00, 0x1EFF, "Latin"),
    (0x3040, 0x30FF, "Kana"),
    (0x3400, 0x9FFF, "Han"),
    (0xAC00, 0xD7AF, "Hangul"),
)
SCRIPTS = ("Other", *dict.fromkeys(script for _, _, script in SCRIPT_BLOCKS))


class ToleranceBand(NamedTuple):
    """Maximum allowed deviation of a metric from its group median.

    The limit is the larger of ``spreads`` robust standard deviations and ``tolerance`` times the median. Because
    ``fallback_share`` is usually 0, its tolerance is relative to ``FALLBACK_SCALE`` instead.
    """

    spreads: float
    tolerance: float

    def excludes(self, metric: str, direction: str) -> str:
        """Return a SQL predicate for a metric falling below ('-') or above ('+') the band around the ``norm`` baseline."""
        scale = (
            double(FALLBACK_SCALE)
            if metric == "fallback_share"
            else f"norm.{metric}_median"
        )
        max_deviation = f"greatest({double(self.spreads)} * norm.{metric}_spread, {double(self.tolerance)} * {scale})"
        return f"{direction}({metric} - norm.{metric}_median) > {max_deviation}"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated trigrams.
    No metric may fall outside its ``wide`` band, and at most one outside its ``narrow`` band: prose that is an outlier on
    one metric (e.g. from a few long numbers) is rarely one on another. Bands require ``min_texts`` distinct texts per group.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    wide: ToleranceBand = ToleranceBand(spreads=5.0, tolerance=0.2)
    narrow: ToleranceBand = ToleranceBand(spreads=2.0, tolerance=0.05)
    min_texts: int = 10


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[str] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the output of ``compute_text_metrics`` with ``base_failed``, a rejection ``reason`` and a ``kept`` flag.

    Each text is checked against the bands for its language and script. If the language is null or has too few texts,
    the script-level bands apply; if the script also has too few, only the base rules do. A text without words fails
    the base rules. See ``pluvion.llm.corpus`` for other edge cases.
    """
    too_short = f"n_words < {rules.min_words}"
    repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics_df = materialize(
        with_columns(
            compute_text_metrics(docs, vocabularies),
            base_failed=f"{too_short} OR {repetitive}",
        )
    )
    baselines = checkpoint_for_join(
        fit_metric_baselines(metrics_df.filter("NOT base_failed")).filter(
            f"n_texts >= {rules.min_texts}"
        )
    )
    lang_baselines = select_exprs(baselines, "script", "lang", of_lang="struct(*)")
    script_baselines = select_exprs(
        baselines.filter("lang IS NULL"), "script", of_script="struct(*)"
    )
    df = metrics_df.join(lang_baselines, ["script", "lang"], "left").join(
        script_baselines, "script", "left"
    )

    def violations_expr(band: ToleranceBand) -> str:
        checks = (
            f"IF({band.excludes(*criterion)}, '{name}', NULL)"
            for name, criterion in REJECTION_CRITERIA.items()
        )
        return f"array_compact(array({', '.join(checks)}))"

    df = with_columns(
        with_columns(df, norm="nvl(of_lang, of_script)"),
        grave=violations_expr(rules.wide),
        slight=violations_expr(rules.narrow),
    )
    reason_expr = f"""CASE
        WHEN {too_short} THEN 'too_short'
        WHEN {repetitive} THEN 'repetitive'
        WHEN size(grave) > 0 THEN array_join(grave, ' and ')
        WHEN size(slight) > 1 THEN array_join(slight, ' and ')
    END"""
    return select_exprs(
        with_columns(df, reason=reason_expr),
        *metrics_df.columns,
        "reason",
        kept="reason IS NULL",
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[str] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Drop documents rejected by ``evaluate_quality``, returning the remaining rows unchanged."""
    return exclude_documents(
        docs, evaluate_quality(docs, vocabularies, rules).filter("NOT kept")
    )


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[str] | None = None
) -> DataFrame:
    """Compute counts and token metrics per row, splitting words on ASCII whitespace. The ``lang`` column is optional.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in a repeated trigram). The metrics ``chars_per_token``,
    ``fallback_share`` and ``token_entropy`` are averaged over the vocabulary files, and are null for texts without
    words. Entropy is normalised by the maximum possible for the token count, with the count capped at 256. Words
    are tokenised individually, and split into chunks if longer than 512 bytes.
    """
    paths = list(vocabularies or map(vocabulary_path, DEFAULT_VOCABULARIES))
    vocabulary_cache = TaskLocalCache(word_vocabulary)
    df = with_doc_key(
        docs, lang=f"CAST({'lang' if 'lang' in docs.columns else 'NULL'} AS STRING)"
    )
    df = with_columns(df, text_hash="xxhash64(text)", text="make_valid_utf8(text)")

    def compute_batch_metrics(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"])
        counts = _counts(words)
        chunks = words.cut_to(MAX_WORD_BYTES)
        encoded = chunks.strings().dictionary_encode()
        vocabulary_metrics = [
            _compute_token_metrics(
                vocabulary_cache[path], encoded, chunks.bounds, counts["word_chars"]
            )
            for path in paths
        ]
        means = np.mean(vocabulary_metrics, axis=0)
        metrics = {
            name: pa.array(mean, mask=words.counts == 0)
            for name, mean in zip(TOKEN_METRICS, means)
        }
        return {
            **get_passthrough_columns(batch),
            **counts,
            **metrics,
            "script": _detect_scripts(words),
        }

    metric_fields = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in TOKEN_METRICS),
    ]
    schema = f"doc_id long, {DOC_KEY_SCHEMA}, text_hash long, lang string, script string, {', '.join(metric_fields)}"
    return map_texts(df, compute_batch_metrics, schema, BATCH_BYTES)


def fit_metric_baselines(metrics_df: DataFrame) -> DataFrame:
    """Compute each metric's median and robust spread by ``script`` and ``lang``, and by script alone (null ``lang``).

    Quartiles are computed from histograms of all ``n_texts`` distinct texts, so duplicates count only once.
    """
    distinct_texts = metrics_df.select(
        "script", "lang", "text_hash", *TOKEN_METRICS
    ).distinct()
    exploded = with_columns(
        distinct_texts, lang="explode(array_distinct(array(lang, NULL)))"
    )
    unpivoted = exploded.unpivot(
        ["script", "lang"], list(TOKEN_METRICS), "measure", "value"
    ).filter("value IS NOT NULL")
    group_keys = ["script", "lang", "measure"]
    binned = with_columns(
        unpivoted,
        value=f"round(value * {HISTOGRAM_BINS_PER_UNIT}) / {HISTOGRAM_BINS_PER_UNIT}",
    )
    histogram = aggregate(binned, [*group_keys, "value"], n="count(*)")
    agg_exprs = {"n_texts": f"sum(n) DIV {len(TOKEN_METRICS)}"}
    for metric in TOKEN_METRICS:
        quartiles = f"percentile(IF(measure = '{metric}', value, NULL), array(0.25, 0.5, 0.75), n)"
        agg_exprs[f"{metric}_median"] = f"{quartiles}[1]"
        agg_exprs[f"{metric}_spread"] = f"({quartiles}[2] - {quartiles}[0]) / 1.349"
    return aggregate(histogram, ["script", "lang"], **agg_exprs)


def _counts(words: Words) -> dict[str, np.ndarray]:
    def count_per_text(
        positions: np.ndarray, bounds: np.ndarray = words.text_bounds
    ) -> np.ndarray:
        return np.diff(np.searchsorted(positions, bounds))

    lines = Words.split_bytes(words.data, words.text_bounds, LINE_BREAK)
    nonblank_lines = np.flatnonzero(
        np.searchsorted(words.starts, lines.starts)
        < np.searchsorted(words.starts, lines.ends)
    )
    _, duplicate_lines = _find_duplicate_hash_pairs(
        lines.hashes[nonblank_lines], lines.texts[nonblank_lines]
    )
    ngram_starts, hashes = words.windows(REPEAT_NGRAM_SIZE)
    is_repeated = np.zeros(len(words.starts), bool)
    for ngram_indices in _find_duplicate_hash_pairs(hashes, words.texts[ngram_starts]):
        is_repeated[
            ngram_starts[ngram_indices][:, None] + np.arange(REPEAT_NGRAM_SIZE)
        ] = True
    n_continuation_bytes = count_per_text(
        np.flatnonzero(match_char_class(words.data, rb"[\x80-\xBF]"))
    )
    return {
        "n_words": words.counts,
        "word_chars": totals(words.ends - words.starts, words.bounds)
        - n_continuation_bytes,
        "n_symbols": count_per_text(
            np.flatnonzero(match_char_class(words.data, SYMBOL_PATTERN))
        ),
        "n_dup_lines": np.bincount(
            lines.texts[nonblank_lines[duplicate_lines]], minlength=len(words.counts)
        ),
        "n_repeat_words": count_per_text(np.flatnonzero(is_repeated), words.bounds),
    }


def _find_duplicate_hash_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two index arrays that pair equal hashes within each text, linking each to the next in sort order."""
    keys = hashes + mix64(text_indices.astype(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates], order[duplicates + 1]


def _compute_token_metrics(
    vocabulary: WordVocabulary,
    words: pa.DictionaryArray,
    bounds: np.ndarray,
    n_chars: np.ndarray,
) -> list[np.ndarray]:
    token_ids, word_bounds = vocabulary.encode(words)
    bounds = word_bounds[bounds]
    n_tokens = np.maximum(np.diff(bounds), 1)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        token_ids[start:end].sort()
    run_starts, counts = find_runs(
        token_ids, np.repeat(np.arange(len(n_tokens), dtype=np.int32), np.diff(bounds))
    )
    bounds = np.searchsorted(run_starts, bounds)
    entropy = (
        np.log2(n_tokens) - totals(counts * np.log2(counts), bounds, float) / n_tokens
    )
    return [
        n_chars / n_tokens,
        totals(counts * vocabulary.is_fallback[token_ids[run_starts]], bounds)
        / n_tokens,
        entropy / np.log2(np.clip(n_tokens, 2, FULL_ENTROPY_TOKENS)),
    ]


def _detect_scripts(words: Words) -> pa.Array:
    """Return each text's dominant script by character count, ignoring non-letter ASCII characters."""
    data = np.frombuffer(words.data, np.uint8)
    n_texts = len(words.counts)
    code_points = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    text_indices = (
        np.searchsorted(words.text_bounds, np.flatnonzero(data >= 0xC0), "right") - 1
    )
    script_ids = np.zeros(len(code_points), np.int64)
    for first, last, script in SCRIPT_BLOCKS:
        script_ids[(first <= code_points) & (code_points <= last)] = SCRIPTS.index(
            script
        )
    counts = np.bincount(
        text_indices * len(SCRIPTS) + script_ids, minlength=n_texts * len(SCRIPTS)
    ).reshape(n_texts, -1)
    counts[:, SCRIPTS.index("Latin")] += totals(
        match_char_class(words.data, rb"[A-Za-z]"), words.text_bounds, np.int32
    )
    return pa.array(SCRIPTS).take(counts.argmax(axis=1))
