"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é　字 𠮷\x85 \x00 <|endoftext|>",
    "a\n\na\r\n a\n \n \na\n",
    "x" * 100_000,
    "again " * 20_000,
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame through Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, texts: dict | list[tuple]) -> DataFrame:
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return table(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(col_names, F.lit("theirs")))


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def generate_random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate words from a vocabulary large enough that n-grams do not repeat by chance."""
    syllables = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_low_quality_text(rng: random.Random, num_words: int) -> str:
    """Generate text with excessive symbols, uppercase words or word repetition."""
    corrupt_word = rng.choice(
        [
            lambda word: f"{word}###",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} " * 9,
        ]
    )
    return " ".join(map(corrupt_word, generate_random_words(rng, num_words)))
