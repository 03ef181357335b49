"""Stored settings for the text jobs: vocabulary bounds, extra stop words and synonyms."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import EXTRA_STOP_WORDS, MAX_DF, MIN_DF, SYNONYMS
from tagtide.functions.text import analyze
from tagtide.operators.terms import TermRules
from tagtide.schemas import TableSpec
from tagtide.sources.inputs import read_table
from tagtide.sources.tables import store

TEXT_SETTINGS = TableSpec(
    "text_settings", "min_df bigint, max_df double, extra_stop_words array<string>"
)
TEXT_SYNONYMS = TableSpec("text_synonyms", "word string, canonical string")


def save_text_settings(
    spark: SparkSession,
    folder: str,
    *,
    min_df: int = MIN_DF,
    max_df: float = MAX_DF,
    extra_stop_words: Collection[str] = EXTRA_STOP_WORDS,
    synonyms: Mapping[str, str] | DataFrame = SYNONYMS,
) -> None:
    """Save settings that override the defaults for jobs given this folder as ``settings_dir``."""
    if isinstance(synonyms, Mapping):
        synonyms = spark.createDataFrame(list(synonyms.items()), TEXT_SYNONYMS.ddl)
    store(synonyms, folder, TEXT_SYNONYMS)
    values = map(F.lit, (min_df, max_df, list(extra_stop_words)))
    settings_df = (
        spark.range(1, numPartitions=1)
        .select(*values)
        .toDF(*TEXT_SETTINGS.schema.names)
    )
    store(settings_df, folder, TEXT_SETTINGS)


def load_rules(stop_words_df: DataFrame, folder: str) -> TermRules:
    spark = stop_words_df.sparkSession
    return TermRules(
        stop_words_df,
        analyzer=partial(analyze, synonyms={}),
        synonyms=read_table(spark, folder, TEXT_SYNONYMS),
        **read_table(spark, folder, TEXT_SETTINGS).first().asDict(),
    )
