"""Small test corpora. All texts, including the edge cases, are synthetic."""

import zlib
from collections.abc import Iterable, Mapping
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from cabledger.llm.queries import read_duckdb_sql
from tests.support import create_dataframe

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGES = {"page_id": "bigint", "url": "string", "html": "string"}
BENCHMARK = {"item_id": "bigint", "text": "string"}

SYLLABLES = {
    "north": "ka ko ki ta to nen lä ssa vi ha".split(),
    "south": "la lo me mi ra ro ción es ta do".split(),
    "west": "th er ing sh an wo ly st ea on".split(),
}

# Column names the operators use internally, plus two that require quoting.
CLASHING_COLUMNS = (
    """key row size score part node found count offset document cuts rank block digest
    content sums hash item_key distance copy copies start a.b `q`""".split()
)


def generate_text(seed: int, num_words: int, lang: str = "west") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Mapping | tuple]) -> DataFrame:
    return create_dataframe(spark, DOCUMENTS, rows)


def texts(spark: SparkSession, doc_texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return documents(spark, enumerate(doc_texts))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and huge texts, and duplicate rows and ids."""
    duplicate_row = (6, generate_text(1, 40), "west", "web")
    return [
        (1, None, "west", "web"),
        (2, "", None, None),
        (3, " \t\n", "west", "web"),
        (4, "12 345 !?", "north", "books"),
        (5, generate_text(2, 150_000, "north"), "north", "books"),
        duplicate_row,
        duplicate_row,
        (7, generate_text(3, 30, "south"), "south", None),
        (7, generate_text(4, 30, "south"), None, "web"),
        (None, generate_text(5, 30) + " 🚕", "west", "web"),
        (None, None, None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (lit("mine").alias(name) for name in CLASHING_COLUMNS)
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("extras"))


def assert_clashing_columns_kept(df: DataFrame, *overwritten_columns: str) -> None:
    table = df.drop("text", "html").toArrow()
    assert table.num_rows
    for name in set(CLASHING_COLUMNS) - set(overwritten_columns):
        assert set(table[name].to_pylist()) == {"mine"}


def run_reference_sql(query_name: str, **tables: DataFrame) -> pa.Table:
    """Run `sql/<query_name>.sql` in DuckDB against the given tables."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        return connection.sql(read_duckdb_sql(query_name)).to_arrow_table()
