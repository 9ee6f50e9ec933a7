"""Pack tokenized documents into training sequences without splitting any document that fits in one.

Executors tokenize and chunk the documents. Only the histogram of chunk lengths, at most ``capacity`` entries, is
collected to the driver, so ``pluvion.llm.bin_packing`` solves the whole corpus as a single instance. Chunks are then
numbered within each length, and that number maps each chunk to one of the slots allocated for its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pluvion.functions.sql import aggregate, with_columns, window_clause, select_exprs
from pluvion.llm.bin_packing import BinPattern, pack_bins
from pluvion.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Columns,
    checkpoint_for_join,
    with_doc_key,
    map_texts,
)
from pluvion.llm.ragged import to_list_array, sizes_to_offsets, parent_indices
from pluvion.llm.vocabularies import BATCH_BYTES, TaskLocalCache, TextTokenizer
from pluvion.operators.bounded import collect_at_most, create_small_df
from pluvion.session import materialize

MIN_GROUPS = 2048
MAX_GROUP_PIECES = 4_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_token_id: int = 2,
    with_ids: bool = True,
) -> DataFrame:
    """Assign every chunk of every row a position in a sequence of at most ``capacity`` tokens.

    Each row is encoded with the given ``tokenizers`` file and terminated with ``eos_token_id``. Rows longer than
    ``capacity`` are split into chunks of that length, of which the first may be shorter. The result has ``doc_id``,
    ``piece`` (zero-based chunk index), ``start`` (token offset within the row), ``length``, ``ids_crc32`` (checksum of
    the ids as little-endian 32-bit integers), ``sequence_id`` and ``offset`` (both contiguous from 0), plus ``ids``
    if ``with_ids`` is set.

    A null or empty text produces only the EOS token. Every row is packed, so duplicate rows and null ids are
    preserved. Ties are broken by document key, so the packing does not depend on the table's physical layout.
    Other columns are ignored, and an empty table gives an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for a token")
    extra_columns = ["ids"] if with_ids else []
    tokenizer_cache = TaskLocalCache(TextTokenizer)
    schema = f"doc_id long, {DOC_KEY_SCHEMA}, piece int, start long, length long, ids_crc32 long"
    chunks = materialize(
        map_texts(
            with_columns(with_doc_key(docs), text="make_valid_utf8(text)"),
            lambda batch: _tokenize_and_chunk(
                batch, tokenizer_cache[tokenizer_path], capacity, eos_token_id
            ),
            schema + ", ids array<int>" * with_ids,
            BATCH_BYTES,
        )
    )
    length_counts = dict(
        collect_at_most(
            aggregate(chunks, ["length"], n="count(*)"), capacity, "piece lengths"
        )
    )
    # There are at most a few patterns per length, so the size of this table is bounded by the capacity.
    slot_ranges = create_small_df(
        docs.sparkSession,
        _places(pack_bins(length_counts, capacity)),
        "length long, first_no long, end_no long, each long, first_sequence long, first_offset long",
    )
    numbered = _number_chunks_by_length(chunks, length_counts)
    assignments = with_columns(
        numbered.join(broadcast(slot_ranges), "length").filter(
            "piece_no >= first_no AND piece_no < end_no"
        ),
        sequence_id="first_sequence + (piece_no - first_no) DIV each",
        offset="first_offset + (piece_no - first_no) % each * length",
    )
    return assignments.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    sequences = aggregate(
        chunks,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return select_exprs(
        sequences,
        "sequence_id",
        ids="flatten(pieces.ids)",
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
    )


def _tokenize_and_chunk(
    batch: pa.RecordBatch, tokenizer: TextTokenizer, capacity: int, eos_token_id: int
) -> Columns:
    ids, text_offsets = tokenizer.encode(batch["text"])
    ids, n_tokens = (
        np.insert(ids, text_offsets[1:], eos_token_id).astype("<u4", copy=False),
        np.diff(text_offsets) + 1,
    )
    n_chunks = -(-n_tokens // capacity)
    row_indices = parent_indices(n_chunks)
    chunk_indices = (
        np.arange(len(row_indices)) - sizes_to_offsets(n_chunks)[row_indices]
    )
    ends = n_tokens[row_indices] - capacity * (
        n_chunks[row_indices] - 1 - chunk_indices
    )
    lengths = np.minimum(ends, capacity)
    chunk_offsets = sizes_to_offsets(lengths)
    return {
        **{name: batch[name].take(row_indices) for name in ("doc_id", *DOC_KEY)},
        "piece": chunk_indices,
        "start": ends - lengths,
        "length": lengths,
        "ids_crc32": [
            zlib.crc32(ids[start:end])
            for start, end in zip(
                chunk_offsets[:-1].tolist(), chunk_offsets[1:].tolist()
            )
        ],
        "ids": to_list_array(ids.view("<i4"), chunk_offsets),
    }


def _number_chunks_by_length(
    chunks: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Add ``piece_no``, a zero-based row number within each chunk length.

    Frequent lengths are salted to avoid skew, since full-length chunks may account for most rows.
    """
    group_size = min(sum(length_counts.values()) // MIN_GROUPS + 1, MAX_GROUP_PIECES)
    n_salts = ", ".join(
        str(length_counts.get(length, 0) // group_size + 1)
        for length in range(max(length_counts, default=0) + 1)
    )
    salted = with_columns(
        chunks, salt=f"pmod(hash(variant, piece), array({n_salts})[int(length)])"
    )
    group_counts = aggregate(salted, ["length", "salt"], n="count(*)")
    group_offsets = checkpoint_for_join(
        select_exprs(
            group_counts,
            "length",
            "salt",
            before=f"sum(n) {window_clause(['length'], ['salt'])} - n",
        )
    )
    ranked = with_columns(
        salted,
        place=f"row_number() {window_clause(['length', 'salt'], [*DOC_KEY, 'piece'])} - 1",
    )
    return with_columns(
        ranked.join(group_offsets, ["length", "salt"]), piece_no="before + place"
    )


def _places(packing: Counter[BinPattern]) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield the assigned range of chunk numbers and its starting sequence and offset."""
    n_assigned: Counter[int] = Counter()
    sequence_id = 0
    for pattern, n_sequences in sorted(packing.items(), reverse=True):
        offset = 0
        for length, n_per_sequence in Counter(pattern).items():
            yield length, n_assigned[length], n_assigned[
                length
            ] + n_per_sequence * n_sequences, n_per_sequence, sequence_id, offset
            n_assigned[length] += n_per_sequence * n_sequences
            offset += n_per_sequence * length
        sequence_id += n_sequences
