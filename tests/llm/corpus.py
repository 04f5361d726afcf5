"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from obslake.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "One",
    "one",
    "two  Words",
    "ÄÖÜ İstanbul ΣΑΣ straße",
    "no break em\u0085next\x1cfile",
    "😀 astral 𝒳 and \x00 a nul",
    "日本語のテキストには空白がありません",
    "12345 67890 !!! ???",
]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key before rank repeats size score spans shard slot fingerprint component first kept mentions target copies "
    "weight features rare part formatted length block item_ids n_hit languages _salt _group _range"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo an er"
) -> str:
    """Generate sentences of pseudo-words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def make_documents_df(spark, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing :data:`CONFLICTING_COLUMN_NAMES`, a map column, and a column whose name needs quoting."""
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"tags": create_map(lit("a"), lit(1)), "odd.name": lit(1)}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    """Collect rows as dictionaries, keyed by ``id_column``."""
    return {row[id_column]: row for row in df.toArrow().to_pylist()}


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    """Lowercase A-Z and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def stored(data_dir: str, name: str) -> pa.Table:
    """Read a Parquet table from ``data_dir`` with PyArrow, bypassing Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def run_duckdb_sql(sql: str, **views: pa.Table) -> pa.Table:
    """Run a SQL query in DuckDB with the given Arrow tables registered as views."""
    with duckdb.connect() as connection:
        for name, table in views.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
