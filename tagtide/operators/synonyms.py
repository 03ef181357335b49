"""Map spelling variants to a canonical form so their counts can be merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize, release_materialized

# Plural and verb suffixes.
INFLECTION_SUFFIX_PATTERN = r"(?:s|ed|ing)\z"


def find_canonical_spellings(words: DataFrame) -> DataFrame:
    """Return the ``canonical`` spelling of each distinct ``word`` that is a variant of another.

    Each word links to the first of these candidates that matches a different input word: the word
    without hyphens, the part after its last dot, or the word without its inflection suffix. Links
    are resolved transitively by pointer jumping, which doubles the distance covered per iteration.
    """
    word = F.col("word")
    candidates = F.array(
        F.replace(word, F.lit("-")),
        F.substring_index(word, ".", -1),
        F.regexp_replace(word, INFLECTION_SUFFIX_PATTERN, ""),
    )
    links = materialize(
        words.select(word, F.posexplode(candidates).alias("choice", "canonical"))
        .filter(F.col("canonical") != word)
        .join(
            broadcast_if_small(words.select(word.alias("canonical"))),
            "canonical",
            "left_semi",
        )
        .groupBy(word)
        .agg(F.min_by("canonical", "choice").alias("canonical"))
    )
    while True:
        next_hops = broadcast_if_small(
            links.select("word", "canonical").toDF("canonical", "further")
        )
        updated_links = materialize(
            links.join(next_hops, "canonical", "left").select(
                word,
                F.coalesce("further", "canonical").alias("canonical"),
                F.isnotnull("further").alias("moved"),
            )
        )
        release_materialized(links)
        if updated_links.filter("moved").isEmpty():
            return updated_links.drop("moved")
        links = updated_links


def merge_spellings(mentions: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``canonical`` spelling and document frequencies.

    ``df`` counts documents containing the word, and ``merged_df`` those containing any spelling
    of it. ``mentions`` must have one row per ``doc_id`` and distinct word, and is scanned twice.
    """
    words = materialize(mentions.groupBy("word").agg(F.count("*").alias("df")))
    variants = broadcast_if_small(find_canonical_spellings(words))

    def add_canonical(df: DataFrame) -> DataFrame:
        joined = df.join(variants, "word", "left")
        return joined.withColumn("canonical", F.coalesce("canonical", "word"))

    grouped = add_canonical(mentions).groupBy("canonical")
    counts = grouped.agg(F.count_distinct("doc_id").alias("merged_df"))
    return (
        add_canonical(words)
        .join(counts, "canonical")
        .select("word", "canonical", "df", "merged_df")
    )
