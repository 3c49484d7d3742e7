"""Synthetic test documents. None of the text, addresses or keys are real."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.helpers import create_df

CORPUS_TABLES = ("documents", "benchmark")
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"

# Names that collide with operators' output or internal columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "digest",
        "host",
        "kept",
        "n_words",
        "size",
        "place",
        "block",
        "score",
        "bits",
    ),
    *(
        "leader",
        "factors",
        "shard",
        "secrets",
        "n_tokens",
        "Licence",
        "_run",
        "a.b",
        "c d",
    ),
)


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne su ta ri vo be du"
) -> str:
    """Generate random text in which word 5-grams are unlikely to repeat."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        replacement = generate_text(rng.random(), rng.randint(0, 1)).split()
        words[index : index + rng.randint(0, 1)] = replacement
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    return (doc_id, text, lang, source, None if text is None else len(text))


def create_corpus_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(
        spark,
        [make_document(*indexed_text) for indexed_text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect columns in ``doc_id`` order, as values for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        make_document(1, generate_text(1, 80)),
        make_document(1, generate_text(1, 80)),
        make_document(1, generate_text(2, 80)),
        make_document(2, generate_text(1, 80), None, None),
        make_document(None, generate_text(1, 80)),
        make_document(None, generate_text(3, 80)),
        make_document(3, None),
        make_document(4, ""),
        make_document(5, " \n\t"),
        make_document(-6, "\x00\x01 é 😀\r\n"),
        make_document(7, generate_text(7, 60_000)),
        make_document(8, "z" * 300_000),
        (None, None, None, None, None),
    ]


def assert_matches_corpus_sql(df: DataFrame, data_dir: str, query: str) -> None:
    ctes = ", ".join(
        f"{name} AS (FROM '{data_dir}/{name}.parquet')" for name in CORPUS_TABLES
    )
    assert_matches_sql(df, data_dir, f"WITH {ctes} SELECT * FROM ({query})")


def read_document_texts(data_dir: str) -> list[str | None]:
    """Read the document texts in ``data_dir``, ordered by ``doc_id``."""
    query = f"SELECT text FROM '{data_dir}/documents.parquet' ORDER BY doc_id"
    return [text for (text,) in fetch_sql_rows(data_dir, query)]
