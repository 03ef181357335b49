"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.llm.tables import DOCUMENTS

# Column names that the operators use internally.
CLASHING_NAMES = (
    "text_hash words lines joined size row stratum fingerprint family key hash shingle seeds "
    "candidates passage turns ends entry n_tokens n_docs start slot weight kept times copy "
    "other_doc_id tokenizer counts"
).split()


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random five-letter words."""
    rng = random.Random(seed)
    word_codes = (rng.randrange(vocab_size) * 2377 for _ in range(num_words))
    return " ".join(
        "".join(chr(97 + n // 26**position % 26) for position in range(5))
        for n in word_codes
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = DOCUMENTS.ddl
) -> DataFrame:
    """Build a DataFrame from null-padded rows, with extra columns to expose name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in schema.names
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_columns)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, blank or huge texts, and duplicate texts, rows and ids."""
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b\x0c\r ", "en", None),
        (4, "One", "en", "b"),
        (5, "Two WORDS", "de", "b"),
        (
            6,
            "ÉCOLE 東京 🙂 é a\u00a0b \x00 \x1c İß <|endoftext|> it's  x\n\n y ",
            "fr",
            "é",
        ),
        (7, random_text(7, 120_000), "en", "a"),
        (8, random_text(8, 60), "en", "b"),
        (8, random_text(8, 60), "en", "b"),
        (9, random_text(8, 60), None, None),
        (10, random_text(10, 50), "en", "c"),
        (10, random_text(11, 50), "en", "c"),
        (None, random_text(12, 40), "en", "c"),
        (None, random_text(13, 40), "en", "c"),
        (-(2**63), "same line here\n" * 30, "en", "c"),
        (2**63 - 1, "x" * 50_000, "en", "c"),
    ]
