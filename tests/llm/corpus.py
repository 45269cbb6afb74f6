"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import struct
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from blotter.sources.tables import table_from_rows
from tests.support import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row spans words symbols smers position hash group node root digest first start length offset ids part end "
    "copy text_hash found label calibrates score n_tokens n_words kept component_id host path rule suffix entropy cut"
).split()


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "th er on an re he in ed nd ha at en es of or nt ea ti",
) -> str:
    rng = random.Random(seed)
    choices = syllables.split()
    words = ["".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)]
    return " ".join(word + rng.choice(["", "", "", ",", "."]) for word in words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, very long and mixed-script texts, null and reused IDs, and a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, generate_text(5, 60_000)),
        (6, "x" * 70_000),
        (
            7,
            "  Ünïcode İ ß 漢字かな 😀\u00a0 \u2003 x\x00y <|endoftext|> it's  \n\n 12.5, ok.\u3000 ",
        ),
        (None, generate_text(8, 50)),
        (None, None),
        (9, generate_text(9, 50)),
        (9, generate_text(9, 50)),
        (10, generate_text(10, 50)),
        (10, generate_text(11, 50)),
        (-(1 << 63), generate_text(12, 50)),
        ((1 << 63) - 1, generate_text(13, 50)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        table_from_rows(spark, rows, "doc_id bigint, text string")
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def get_reference_token_ids(
    text: str | None, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def write_corpus(output_dir: Path, docs: list[tuple], items: list[tuple] = ()) -> str:
    """Write ``(doc_id, text[, lang])`` rows as ``documents``, and ``(item_id, text)`` rows as ``benchmark``."""
    doc_ids, texts, languages = (
        [(*row, "en")[index] for row in docs] for index in range(3)
    )
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(languages, pa.string()),
        "source": pa.array([None] * len(docs), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    item_ids, item_texts = ([item[index] for item in items] for index in range(2))
    benchmark = pa.table(
        {
            "item_id": pa.array(item_ids, pa.int64()),
            "text": pa.array(item_texts, pa.string()),
        }
    )
    pq.write_table(benchmark, output_dir / "benchmark.parquet")
    return str(output_dir)


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_corpus_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
