"""Small test inputs for the training-data operators. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tallymill.llm.tables import SCHEMAS
from tallymill.sources.tables import table_path
from tests.builders import make_arrow_table, make_df

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouéü"]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row id_hash row_hash lines counts kept spans start key name before left fingerprint first leaks score "
    "features digest payload part step event taken target epoch _salt a.b v group query length position leaf"
).split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate random text in ten-word sentences. Texts from different seeds have no phrases in common."""
    rng = random.Random(str(seed))
    words = ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words)]
    return " ".join(
        f"{word}." if i % 10 == 0 or i == n_words else word
        for i, word in enumerate(words, 1)
    )


def make_documents_df(
    texts: Iterable[str | None], ids: Iterable[int | None] | None = None
) -> DataFrame:
    return make_df(
        enumerate(texts) if ids is None else zip(ids, texts),
        "doc_id bigint, text string",
    )


def make_chat_events_df(turns: Iterable[tuple[str, str]]) -> DataFrame:
    """Build the event log of one conversation, with one complete message event per ``(role, text)``."""
    return make_df(
        [
            (1, turn, turn, turn, "message", role, text)
            for turn, (role, text) in enumerate(turns)
        ],
        EVENTS_SCHEMA,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a map column, which Spark can neither hash nor sort, for each name in ``CLASHING_NAMES``."""
    return df.select(
        "*", *[create_map(lit("k"), lit(1)).alias(name) for name in CLASHING_NAMES]
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


EDGE_CASE_TABLES = {
    "documents": [
        (1, None, "en", "a", None),
        (2, "", None, "a", 0),
        (3, " \t\n\r\x0b\x0c", "en", None, 6),
        (4, generate_text("twice", 80), "en", "b", 1),
        (4, generate_text("twice", 80), "en", "b", 1),
        (4, generate_text("same id", 80), "de", "b", 1),
        (None, generate_text("no id", 80), "en", "", 1),
        (None, None, None, None, None),
        (5, generate_text("long", 60_000), "en", "c", 1),
        (6, "x" * 200_000, "en", "c", 1),
        (
            7,
            "one two three " * 30 + "\nsame\n\nsame\n \n \na\xa0b c # $ <> 😀",
            "fr",
            "😀",
            1,
        ),
        (
            -(2**63),
            f"{generate_text('host', 70)} {generate_text('item', 30)}",
            "en",
            "￿",
            1,
        ),
    ],
    "labels": [
        (4, 1, 0),
        (4, 0, 1),
        (None, 1, 1),
        (5, 1, 0),
        (6, 0, None),
        (7, None, 1),
        (2, 0, 0),
        (99, 1, 1),
    ],
    "benchmark": [
        (1, generate_text("item", 30)),
        (1, generate_text("item", 30)),
        (None, "never seen at all"),
        (2, None),
        (3, ""),
    ],
    "pages": [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/ x\r\n", f"<p>{generate_text('shared', 200)}"),
        (9, "http://a.example/9", f"<p>{generate_text('shared', 200)}"),
        (9, "http://a.example/9", f"<p>{generate_text('shared', 200)}"),
        (None, "http://a.example/", f"<p>{generate_text('shared', 200)}"),
        (4, "http://b.example/4", "é" * 499 + "a"),
        (5, "http://b.example/5", "é" * 499 + "a"),
        (6, "http://b.example/6", "é" * 500),
        (7, "http://b.example/7", "é" * 500),
        (
            8,
            "http://b.example/8",
            f"<article><p>{generate_text('long', 60_000)}</p></article>",
        ),
        (
            -(2**63),
            "http://c.example/",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\0",
        ),
    ],
}
