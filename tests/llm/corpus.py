"""Small synthetic corpora for the tests."""

import base64
import random
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from nightreel.llm.byte_bpe import SPLIT_PATTERN
from nightreel.llm.queries import tokenizer_file

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block fingerprint held_out ids kept listed n_tokens node part pool row row_key score start"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and paragraphs of random words mixed with frequent stop words."""
    rng = random.Random(seed)
    syllables = "an be co di en fa gu hi lo mé nu or pa ri so tu".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=num_words)
    return (
        "".join(generate_word() + separator for separator in separators)
        .capitalize()
        .strip()
    )


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "It's  two  spaces, we'll see.\n\n\nThree lines \n\tand a tab.  "),
    (
        6,
        "naïve é ΟΔΟΣ İ 漢字かな 👩‍👩‍👧 a  b  c 　 \x85d\x1c \0 1234567 <|endoftext|>",
    ),
    (7, "a" * 30_000 + " " * 3_000 + "ab" * 10_000),
    (8, generate_text(8, 30_000)),
    (9, generate_text(9, 80)),
    (9, generate_text(9, 80)),
    (10, generate_text(10, 50)),
    (10, generate_text(11, 50)),
    (None, generate_text(12, 40)),
    (None, None),
    (-(2**62), generate_text(13, 20)),
]


def generate_documents(count: int, first_id: int = 100) -> Rows:
    """Generate unrelated documents with log-normally distributed lengths."""
    rng = random.Random(count)
    ids = range(first_id, first_id + count)
    return [
        (doc_id, generate_text(doc_id, int(rng.lognormvariate(4, 1)) + 6))
        for doc_id in ids
    ]


def documents(spark: SparkSession, rows: Rows, num_partitions: int = 3) -> DataFrame:
    """Build a repartitioned DataFrame of the rows, with extra columns to test name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    """Load the named reference tokenizer, treating special tokens as ordinary text."""
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_library(name: str, text: str | None) -> list[int]:
    """Return the reference tokenizer's token ids for the full text."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def load_rank_encoding(
    path: str | Path, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a rank file into tiktoken for use as an independent reference encoder."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def run_duckdb_query(query: str, folder: Path, **tables: pa.Table) -> list[tuple]:
    """Run a DuckDB query against the folder's corpus tables and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for name in "documents", "embeddings":
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder / name}.parquet'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.execute(query).fetchall()
