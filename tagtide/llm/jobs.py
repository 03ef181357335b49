"""Jobs that run each training-data operator on its full input table with production settings."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import resolve_output_dir
from tagtide.llm.chat import expand_replies
from tagtide.llm.decontamination import find_contamination
from tagtide.llm.licenses import built_in_templates, read_templates, scan_licenses
from tagtide.llm.main_text import extract_main_text
from tagtide.llm.mixing import assign_cyclic_weights, mix_sources
from tagtide.llm.personal_data import find_personal_data
from tagtide.llm.quality import filter_quality
from tagtide.llm.simhash import find_near_duplicates
from tagtide.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from tagtide.llm.token_ledger import TokenLedger
from tagtide.llm.token_planes import read_token_planes, write_token_planes
from tagtide.llm.tokenizer import default_vocabulary_path, make_token_counter
from tagtide.llm.words import word_count
from tagtide.sources.inputs import read_spread, read_table

END_OF_DOCUMENT_ID = 2


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Store all documents as token ids in compressed byte planes, and verify the files.

    Returns doc_id, start, n_tokens and ids_crc32, read back from the written files.
    """
    documents = read_table(spark, data_dir, DOCUMENTS)
    return pack_and_verify(documents, output_dir, vocabulary, end_id)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every web page, returning page_id, url, text and n_chars."""
    return extract_main_text(read_spread(spark, data_dir, PAGES))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Group near-duplicates by SimHash; return doc_id, hex fingerprint and the group's lowest id."""
    groups = find_near_duplicates(
        read_spread(spark, data_dir, DOCUMENTS), shingle_words, radius
    )
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
) -> DataFrame:
    """Evaluate every document against quality rules with thresholds certified on labeled data."""
    documents = read_spread(spark, data_dir, DOCUMENTS)
    labels = read_table(spark, data_dir, LABELS)
    results = filter_quality(
        documents, labels, stratum, max_false_rejection, error_rate
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def license_findings(
    spark: SparkSession,
    data_dir: str,
    min_dice: float = 0.8,
    templates_dir: str | None = None,
) -> DataFrame:
    """Detect the licenses in each document and report the best-matching passage.

    ``templates_dir`` adds full license texts to the built-in templates, one ``<license>.txt`` each.
    """
    documents = read_spread(spark, data_dir, DOCUMENTS)
    templates = built_in_templates(spark)
    if templates_dir:
        templates = templates.unionByName(read_templates(spark, templates_dir))
    return scan_licenses(documents, templates, min_dice).drop("text_hash")


def token_totals(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    *,
    batch_id: str,
    vocabulary: str | None = None,
) -> DataFrame:
    """Incrementally sync the token count ledger with the documents and return its totals.

    Only new and changed texts are tokenized. Replaying a recorded batch id is a no-op.
    """
    ledger = open_ledger(spark, resolve_output_dir(spark, ledger_dir), vocabulary)
    ledger.sync(batch_id, read_spread(spark, data_dir, DOCUMENTS))
    return ledger.totals()


def source_mix(
    spark: SparkSession,
    data_dir: str,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources with round-robin weights 1, 2, 3 and report per-document usage."""
    weights = assign_cyclic_weights(read_table(spark, data_dir, DOCUMENTS))
    documents = read_spread(spark, data_dir, DOCUMENTS)
    usage = mix_sources(documents, weights, share, max_epochs, seed=seed).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data_report(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.7
) -> DataFrame:
    """Report each document's PII spans as kind:start:end.

    The per-kind counts and ``base_sha256`` cover the spans from the pattern-based detectors.
    ``spans`` also includes the ``n_learned`` spans detected from context.
    """

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    documents = read_spread(spark, data_dir, DOCUMENTS)
    annotated_docs = find_personal_data(
        documents, min_confidence=min_confidence
    ).documents
    return annotated_docs.withColumn(
        "base", F.filter("spans", lambda span: ~span["learned"])
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_learned"),
    )


def benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """List every document that contains a benchmark item, with the item and containment score."""
    documents = read_spread(spark, data_dir, DOCUMENTS)
    benchmark = read_table(spark, data_dir, BENCHMARK)
    matches = find_contamination(documents, benchmark, shingle_words, min_containment)
    return matches.drop("text_hash")


def chat_examples(
    spark: SparkSession, data_dir: str, keep_unanswered: bool = False
) -> DataFrame:
    """Format every assistant turn as a training example, with its context and loss mask."""
    turns = read_table(spark, data_dir, CONVERSATIONS)
    return expand_replies(turns, keep_unanswered=keep_unanswered)


def pack_and_verify(
    documents: DataFrame,
    output_dir: str | None = None,
    vocabulary: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Write token planes, then read back each document's offset and checksum."""
    folder = resolve_output_dir(documents.sparkSession, output_dir)
    index = write_token_planes(
        documents, folder, vocabulary or default_vocabulary_path(), end_id
    )
    return read_token_planes(index, folder, with_ids=False)


def open_ledger(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> TokenLedger:
    """Open a ledger with a word counter and a token counter named after the vocabulary file."""
    vocabulary_path = vocabulary or default_vocabulary_path()
    counters = {
        "words": word_count,
        Path(vocabulary_path).stem: make_token_counter(spark, vocabulary_path),
    }
    return TokenLedger(spark, folder, counters)
