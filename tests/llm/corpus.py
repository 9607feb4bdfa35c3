"""Small test corpora. All texts are synthetic, and many rows are deliberate edge cases."""

import random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ro mi tu ne sa lo vi da pe".split(),
    "bb": "sch ung ber ich ein keit ver tz ö lich".split(),
    "cc": "да ко ли ну про ст ше вы ож ен".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row rank salt _salt salts digest start size copies number place results others spans "
    "whole bucket parent leader block epoch ids length offset word n toxic kept odd.name"
).split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(1, 400_000)

EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", None, None),
    (3, " \t\r\n\v\f ", "aa", ""),
    (4, "12 + 34 = 46 ²", "bb", "web"),
    (5, generate_text(5, 40), "aa", "web"),
    (5, generate_text(5, 40), "aa", "web"),
    (6, generate_text(5, 40), "aa", None),
    (7, generate_text(7, 30, "bb"), "bb", "books"),
    (7, generate_text(8, 30, "cc"), "cc", "books"),
    (None, generate_text(9, 25), "aa", "Zines"),
    (-(2**63), "kaRO\u00a0mi e\u0301 😀 \x00 <|endoftext|> ", None, "web"),
    (2**63 - 1, LONG_TEXT, "aa", "books"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("a"), F.lit(1)).alias("unsortable")
    )


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return connection.execute(sql).fetchall()
