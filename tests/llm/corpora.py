"""Small test corpora. All prose is synthetic, generated from random syllables."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pluvion.llm.corpus import DOC_KEY, with_doc_key
from pluvion.operators.bounded import create_small_df

SYLLABLES = "the an re in er on st ing ed or ha ly ti en ou es at ble sh wh".split()

Document = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate ``n_words`` random words of one to three syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new, unique words."""
    words, rng = text.split(" "), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, a very long text and word, duplicate rows and IDs, and extreme IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, generate_text(903, 30_000)),
        (904, "é" * 3_000),
        (905, generate_text(905, 70)),
        (905, generate_text(905, 70)),
        (906, generate_text(906, 60)),
        (906, generate_text(907, 60)),
        (None, generate_text(908, 60)),
        (None, None),
        (-5, "naïve café 東京 🙂 \x00 end"),
        (2**63 - 1, generate_text(909, 55)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of documents with three partitions."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def deduplicate_and_sort(docs_df: DataFrame) -> list[Document]:
    """Collect the distinct documents in corpus order."""
    return [
        (row.doc_id, row.text)
        for row in with_doc_key(docs_df).distinct().orderBy(*DOC_KEY).collect()
    ]


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values in the given columns."""
    return Counter(tuple(row) for row in df.selectExpr(*columns).collect())
