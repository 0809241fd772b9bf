"""Test data and helpers for the corpus tests, including edge cases. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

import fairband.llm
from fairband.queries.definitions import sql_definitions

FUNCTION_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und den von zu das mit sich auf".split(),
}
SYLLABLES = "ka lo mi ren sut vel pa dor ni shu bek tal".split()
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "Two WORDS",
    "\x00 nul\x00byte \x1c\x85",
    "no\xa0break ÉTÉ été İ \N{KELVIN SIGN} 漢字 😀 e\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|> it's 3.14, (really)!",
    "x" * 70_000,
]


def generate_text(num_words: int, seed: object, language: str = "en") -> str:
    """Generate deterministic synthetic sentences in which about 30% of words are function words."""
    rng = random.Random(f"{seed} {language}")

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS[language])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    tokens = [generate_word() for _ in range(num_words)]
    sentences = (
        " ".join(tokens[start : start + 12]) for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    ids, texts = [*zip(*rows)] or [(), ()]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus edge-case names and types."""
    edge_case_columns = {
        "row": lit(1),
        "a.b": lit(2),
        "tags": create_map(lit("k"), lit("v")),
    }
    return df.withColumns(
        {**edge_case_columns, **{name: lit("mine") for name in column_names}}
    )


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan as text."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def run_reference_sql(
    query_name: str, data_dir: str, *extra_sql_dirs: Path
) -> pa.Table:
    """Run the named reference query against the corpus tables in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        definitions = sql_definitions(
            Path(fairband.llm.__file__).parent, *extra_sql_dirs
        )
        return connection.sql(definitions[query_name]).to_arrow_table()
