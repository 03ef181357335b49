"""Read manually maintained CSV title lists (RFC 4180 quoting) from files or a file-content column.

All readers return ``export_id``, ``doc_id`` and ``title``. Invalid records have a validation error
in ``problem`` and keep their raw text in ``record``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Read the id as a string, because Spark's number parser also accepts signs and whitespace.
RECORD_DDL = "doc_id string, title string, malformed string"

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
    "multiLine": "true",
}

# An escaped quote ("") matches as two adjacent quoted strings, so it needs no special handling.
_QUOTED_FIELD_PATTERN = r'"[^"]*+"'
_RECORD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^"\n]++)++'


def land_exports(exports_df: DataFrame, folder: str) -> None:
    """Write each export as a CSV file in a new folder, prefixing every record with the export id.

    The layout is flat, which avoids committing a separate folder for each export.
    """
    records = F.regexp_extract_all(
        _normalize_line_endings(F.col("csv_text")), F.lit(_RECORD_PATTERN), 0
    )
    prefixed_records = F.transform(
        records,
        lambda record, index: F.concat_ws(
            ",",
            F.when(index > 0, F.col("export_id").cast("string")).otherwise("export_id"),
            record,
        ),
    )
    exports_df.select(F.array_join(prefixed_records, "\n")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder)


def read_landed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files written by ``land_exports``."""
    reader = spark.read.schema(f"export_id bigint, {RECORD_DDL}").options(
        **_CSV_OPTIONS
    )
    records_df = reader.csv(folder, header=True, lineSep="\n")
    original_record = F.regexp_replace("malformed", r"\A[^,]*,", "")
    return _validate_records(records_df.withColumn("malformed", original_record))


def read_export_files(
    spark: SparkSession, folder: str, line_sep: str | None = "\n"
) -> DataFrame:
    """Read the CSV files in all ``export_id=<id>`` partitions under ``folder``.

    With ``line_sep=None``, Spark detects each file's line separator, but also converts line
    breaks inside titles to LF.
    """
    reader = spark.read.schema(f"{RECORD_DDL}, export_id bigint").options(
        **_CSV_OPTIONS
    )
    return _validate_records(reader.csv(folder, header=True, lineSep=line_sep))


def parse_exports(exports_df: DataFrame) -> DataFrame:
    """Parse exports directly from the ``csv_text`` column, without intermediate files."""
    records = F.regexp_extract_all(
        _normalize_line_endings(F.col("csv_text")), F.lit(_RECORD_PATTERN), 0
    )
    fields = F.from_csv("text", RECORD_DDL, _CSV_OPTIONS)
    return _validate_records(
        exports_df.select("export_id", F.posexplode(records).alias("place", "text"))
        .filter(F.col("place") > 0)
        .select("export_id", F.inline(F.array(fields)))
    )


def _normalize_line_endings(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_QUOTED_FIELD_PATTERN})|\r(?=\n)", "$1")


def _validate_records(records_df: DataFrame) -> DataFrame:
    raw_id = F.col("doc_id")
    title = F.col("title")
    malformed = F.col("malformed")
    doc_id = F.when(raw_id.rlike(r"\A[0-9]+\z"), raw_id.try_cast("bigint"))
    validation_error = F.when(malformed.isNotNull(), "not exactly two fields").when(
        doc_id.isNull(), "doc_id is not a 64-bit whole number"
    )
    return records_df.select(
        "export_id",
        doc_id.alias("doc_id"),
        F.nullif(title, F.lit("")).alias("title"),
        validation_error.alias("problem"),
        F.coalesce(malformed, F.concat_ws(",", raw_id, title)).alias("record"),
    )
