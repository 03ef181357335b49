"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

    <folder>/batches/<name>/deltas   signed per-document counts: additions and retractions
    <folder>/batches/<name>/totals   the previous totals plus those deltas
    <folder>/batches/<name>/held     periodic checkpoint: all deltas so far, summed and sorted by id
    <folder>/commits/<number>.<name>.<hash of the batch id>

The empty marker file under ``commits`` is written last and commits the batch. A batch without a
marker is never read, and a batch id with one is never reapplied. Storage is append-only. To find
the counts to retract, a batch reads only the latest ``held`` checkpoint and the deltas after it,
regardless of the ledger's age.
"""

import hashlib
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import materialize, scratch_scope
from tagtide.llm.subsets import listed_rows
from tagtide.llm.tables import DOCUMENT_KEYS, select_with_document_keys
from tagtide.sources.files import Location

_GROUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_DDL = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)
_DELTAS_DDL = f"doc_id bigint, text_hash bigint, {_TOTALS_DDL}"


class TokenLedger:
    """A token count ledger stored in ``folder``. Supports one writer at a time.

    ``counters`` maps each tokenizer version to a function that counts the tokens in a text column.
    Only the texts in a batch are tokenized, and always in full. Deltas are compacted every
    ``compact_every`` batches, which does not affect results.

    A null or empty text counts as a document with zero tokens. A null source, language or id is
    treated as a regular value. Rows that share an id are all counted, including duplicates, and are
    later updated or deleted together. An empty batch changes nothing, and an empty ledger has no
    totals. If a batch both deletes and upserts an id, the upsert wins. Extra columns are ignored
    regardless of their names.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        counters: Mapping[str, Callable[[Column], Column]],
        compact_every: int = 32,
    ):
        self._spark = spark
        self._root = Location(spark, folder)
        self._counters = counters
        self._compact_every = compact_every

    def totals(self) -> DataFrame:
        """Return n_docs and n_tokens for each source, lang and tokenizer that has documents."""
        return self._read("totals", _TOTALS_DDL, self._committed()[-1:])

    def deltas(self) -> DataFrame:
        """Return the signed n_docs and n_tokens of all batches, by document and tokenizer."""
        return self._read("deltas", _DELTAS_DDL, self._committed())

    def has(self, batch_id: str) -> bool:
        return bool(self._root.find(f"commits/*.{_hash_batch_id(batch_id)}"))

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch unless its id is already committed. Return whether it was applied.

        ``changes`` has doc_id, text, lang, source and ``deleted``. Existing counts for its ids are
        retracted, and its non-deleted rows are counted. A new id is therefore an insert and an
        existing id an update; deleting an unknown id is a no-op.
        """
        if self.has(batch_id):
            return False
        with scratch_scope(self._spark):
            changed_ids = materialize(changes.select("doc_id").distinct())
            self._apply(
                batch_id,
                changed_ids,
                changes.filter(~F.col("deleted").eqNullSafe(True)),
            )
        return True

    def sync(self, batch_id: str, documents: DataFrame) -> bool:
        """Commit the inserts, updates and deletes that make the ledger match ``documents``.

        Changes are detected by comparing hashes. A new tokenizer version counts as a change to
        every document, and counts for a version that is no longer configured are retracted.
        """
        if self.has(batch_id):
            return False
        versions = F.explode(F.lit(list(self._counters))).alias("tokenizer")
        target = select_with_document_keys(documents, "source", "lang").select(
            "*", versions, F.lit(-1)
        )
        log = self._short_log(self._committed())
        grouped = (
            log.drop("n_tokens").union(target).groupBy(*DOCUMENT_KEYS, *_GROUP_KEYS)
        )
        mismatches = grouped.agg(F.sum("n_docs").alias("n_docs")).filter(
            F.col("n_docs") != 0
        )
        with scratch_scope(self._spark):
            changed_ids = materialize(mismatches.select("doc_id").distinct())
            incoming = documents.select("doc_id", "text", "lang", "source")
            self._apply(
                batch_id, changed_ids, listed_rows(incoming, changed_ids, "doc_id")
            )
        return True

    def _apply(
        self, batch_id: str, changed_ids: DataFrame, documents: DataFrame
    ) -> None:
        committed = self._committed()
        # The range filter lets the scan skip parts of the log that contain none of the batch's ids.
        id_range = changed_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
        candidates = self._short_log(committed).filter(
            F.col("doc_id").between(*id_range) | F.isnull("doc_id")
        )
        existing = listed_rows(candidates, changed_ids, "doc_id")
        retractions = existing.withColumns(
            {name: -F.col(name) for name in ("n_docs", "n_tokens")}
        )
        batch_name = uuid.uuid4().hex
        batch_dir = self._root / "batches" / batch_name
        signed_counts = self._counted(documents).unionByName(retractions)
        sorted_deltas = _sum_deltas(
            signed_counts, *DOCUMENT_KEYS, *_GROUP_KEYS
        ).sortWithinPartitions("doc_id")
        sorted_deltas.write.parquet(str(batch_dir / "deltas"))
        deltas = self._read("deltas", _DELTAS_DDL, [batch_name]).drop(*DOCUMENT_KEYS)
        _sum_deltas(self.totals().unionByName(deltas), *_GROUP_KEYS).write.parquet(
            str(batch_dir / "totals")
        )
        if len(committed) + 1 - self._compacted(committed) >= self._compact_every:
            checkpoint = _sum_deltas(
                self._short_log([*committed, batch_name]), *DOCUMENT_KEYS, *_GROUP_KEYS
            )
            partitioned = checkpoint.repartitionByRange("doc_id").sortWithinPartitions(
                "doc_id"
            )
            partitioned.write.parquet(str(batch_dir / "held"))
        (
            self._root
            / "commits"
            / f"{len(committed):010}.{batch_name}.{_hash_batch_id(batch_id)}"
        ).touch()

    def _short_log(self, batch_names: list[str]) -> DataFrame:
        """Read the latest checkpoint and later deltas, whose sums match the batches' full log."""
        num_compacted = self._compacted(batch_names)
        checkpoint = self._read("held", _DELTAS_DDL, batch_names[:num_compacted][-1:])
        return checkpoint.unionByName(
            self._read("deltas", _DELTAS_DDL, batch_names[num_compacted:])
        )

    def _compacted(self, batch_names: list[str]) -> int:
        """Return how many of these batches are covered by their latest ``held`` checkpoint."""
        for count in range(len(batch_names), 0, -1):
            if (self._root / "batches" / batch_names[count - 1] / "held").exists():
                return count
        return 0

    def _counted(self, documents: DataFrame) -> DataFrame:
        text = F.coalesce("text", F.lit(""))
        counts = F.array(
            *(counter(text).cast("long") for counter in self._counters.values())
        )
        by_version = F.explode(F.map_from_arrays(F.lit(list(self._counters)), counts))
        token_counts = select_with_document_keys(
            documents, "source", "lang", by_version.alias("tokenizer", "n_tokens")
        )
        return token_counts.withColumn("n_docs", F.lit(1))

    def _committed(self) -> list[str]:
        """Return the directory names of the committed batches, oldest first."""
        return [
            marker.split(".")[1] for marker in sorted(self._root.find("commits/[0-9]*"))
        ]

    def _read(self, dataset: str, ddl: str, batch_names: list[str]) -> DataFrame:
        paths = (f"{self._root}/batches/{name}/{dataset}" for name in batch_names)
        return self._spark.read.schema(ddl).parquet(*paths)


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum signed counts by ``keys``, dropping groups where both counts net to zero."""
    sums = deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    )
    return sums.filter((F.col("n_docs") != 0) | (F.col("n_tokens") != 0))


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()
