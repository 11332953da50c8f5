"""Small test corpora. All texts are synthetic, including the garbled ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from martsmith.llm.queries import TOKENIZER_FILE_NAME
from martsmith.llm.tokens import resolve_tokenizer_path
from tests.rows import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "block",
        "bucket",
        "content",
        "copy",
        "count",
        "document",
        "dropped",
        "fingerprint",
        "guess",
        "hash",
        "ids",
    ),
    *(
        "length",
        "lines",
        "order",
        "place",
        "position",
        "preference",
        "rank",
        "record",
        "row",
        "score",
        "shard",
    ),
    *("size", "source_key", "start", "version", "words", "_stretch", "_value"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "x",
    "12345 67890 ?!",
    "Ünï\u0307códe ΣΑΣ İ 🍕 日本語 no\u00a0break\u2003space\x1c\x85end",
    "nul\0byte <|endoftext|> it's \u0301 mark",
    "a" * 3000,
]


def generate_text(seed: object, num_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame with the standard document columns plus the conflicting ones."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)
    )


def read_sample_rows(data_dir: object, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_text(
    text: str | None, eos_token_id: int, name: str = TOKENIZER_FILE_NAME
) -> list[int]:
    """Encode the full text as token IDs and append the EOS token."""
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]
