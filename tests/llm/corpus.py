"""Helpers for building small test corpora. All words, languages and junk text are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_physical_plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "the ing er and ou wh st ly".split(),
    "bb": "sch ung ei ü keit ach tz ge".split(),
    "cc": "ción ña ll que os ía rr ue".split(),
    "dd": "ни ко ла ст ый же пр ов".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one two",
    "a\xa0b c\x1cd\x85e",
    "🏠 İ ẞ \x00",
]


def table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    return spark.createDataFrame(table(ddl, rows), ddl).coalesce(2)


def create_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def write_table(folder: Path, name: str, ddl: str, rows: Iterable[Sequence]) -> str:
    folder.mkdir(exist_ok=True)
    pq.write_table(table(ddl, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and internal columns."""
    internal_names = [
        "id",
        "row",
        "rows",
        "_row",
        "_record",
        "_salt",
        "count",
        "key",
        "a.b",
    ]
    extra_columns = {name: F.lit("extra") for name in [*internal_names, *names]}
    return df.withColumns(
        {**extra_columns, "meta.year": F.lit(2020), "_key": F.lit(1).cast("long")}
    )


def prose(draw: random.Random, words: int, language: str = "aa") -> str:
    """Generate text from synthetic words, with a few sentences per line."""
    sentences = []
    while words > 0:
        word_count = min(words, draw.randint(4, 14))
        lengths = (draw.randint(1, 4) for _ in range(word_count))
        sentence_words = [
            "".join(draw.choices(SYLLABLES[language], k=length)) for length in lengths
        ]
        sentences.append(
            " ".join(sentence_words).capitalize() + draw.choice([". ", ". ", ".\n"])
        )
        words -= word_count
    return "".join(sentences).strip()


def junk(draw: random.Random, words: int) -> str:
    tokens = prose(draw, words).split()
    return draw.choice(
        [
            " | ".join(tokens),
            " ".join(word.upper() + "!!" for word in tokens),
            " ".join(word + draw.choice("#$%") * 3 for word in tokens),
            " ".join(tokens[:1] * words),
        ]
    )


def assert_no_python(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))


def assert_no_shuffle(df: DataFrame) -> None:
    assert "Exchange" not in get_physical_plan(df).replace("BroadcastExchange", "")
