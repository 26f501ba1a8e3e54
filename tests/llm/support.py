"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c ",
    "one",
    "One  TWO\tthree\n",
    "It's 12345 o'clock, isn't it?  We'll SEE'S  \n\n  x",
    "ÉCOLE école école ́ İstanbul ΟΔΟΣ Straße",
    "no break    wide 　 \u0085next  line \x1c\x1f \x00 end ",
    "日本語のテキスト。한국어 \U0001f600\U0001f469‍\U0001f4bb ٣٤٥ ½ �",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(word_id: int) -> str:
    return "".join(
        "ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(word_id)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    ids = range(len(texts)) if ids is None else list(ids)
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and others that may collide with an operator's internal ones, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in (*names, *EXTRA_COLUMNS)})


EXTRA_COLUMNS = (
    "_fields",
    "_document",
    "_DROPPED",
    "_block",
    "_is_first",
    "key",
    "word",
    "bits",
    "count",
    "pos",
    "a.b",
)


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(row[name] == name for row in rows for name in EXTRA_COLUMNS)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
