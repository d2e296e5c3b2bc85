"""Small test corpora. All texts, keys and passwords are synthetic."""

import zlib
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barmill.llm.sql import load_sql

Row = tuple[int | None, str | None]

_SYLLABLES = "ka ri to mu sen bal ion ür ña th é".split()
_EDGE_CASE_CHARACTERS = "İt'll <|endoftext|> é ́a  b　 ▁ ▁▁c 😀 �\x00 中文 ΟΔΟΣ"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "ids spans block identity Identity_ sha256 kept node counts words serial n_tokens shard start "
    "score labels trains query documents quality poor"
).split()
FAKE_SECRET = "password=madeUp123456"


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate lines of random pseudo-words. Texts from different seeds share no shingles."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_words(text: str, *positions: int, replacement: str = "edit") -> str:
    """Replace the words at the given positions with ``replacement``."""
    return " ".join(
        replacement if position in positions else word
        for position, word in enumerate(text.split())
    )


def generate_noisy_text(seed: int) -> str:
    """Generate text that is deliberately corrupted with symbols."""
    return generate_text(seed).replace(" ", "### ")


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (None, None),
    (None, generate_text(1)),
    (4, generate_text(1)),
    (5, generate_text(2)),
    (5, generate_text(2)),
    (6, generate_text(3)),
    (6, f"{generate_text(4)} {FAKE_SECRET}"),
    (-(2**63), replace_words(generate_text(3), 60)),
    (2**63 - 1, generate_text(5, 9000) + "\nReleased under the MIT License."),
    (7, "word"),
    (8, "WORD\n"),
    (9, "x" * 40_000),
    (10, _EDGE_CASE_CHARACTERS + " " * 40 + "."),
    (11, "same line\n\nsame line\n \n \nsame line\r\nother\n" * 30),
    (
        12,
        f"😀é token: '{'09af' * 6}' token=token: abcdefg AKIA{'09AF' * 4} API_key = x",
    ),
    *((20 + seed, generate_text(20 + seed)) for seed in range(12)),
    *((40 + seed, generate_noisy_text(40 + seed)) for seed in range(8)),
]
EDGE_CASE_LABELS = [
    *((20 + seed, 1) for seed in range(10)),
    *((40 + seed, 0) for seed in range(6)),
    *((None, 0), (4, None), (5, 0), (5, 1), (20, 1), (999, 0)),
]


def _make_documents_table(rows: Iterable[Row]) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(_make_documents_table(rows)).repartition(partitions)


def write_corpus(output_dir: Path, rows: list[Row], labels: list[tuple]) -> str:
    """Write the documents and labels tables, adding document columns that test name collisions."""
    table = _make_documents_table(rows)
    lengths = [None if text is None else len(text) for _, text in rows]
    table = table.append_column("n_chars", pa.array(lengths, pa.int64()))
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    pq.write_table(table, output_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, output_dir / "labels.parquet")
    return str(output_dir)


def read_document_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Return ``(doc_id, text)`` for every document, replacing null text with an empty string."""
    table = pq.read_table(
        Path(data_dir, "documents.parquet"), columns=["doc_id", "text"]
    )
    return [(row["doc_id"], row["text"] or "") for row in table.to_pylist()]


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's reference SQL queries in DuckDB."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        return pa.table(connection.sql(load_sql(query_name)))


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
