"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into fixed-size token
blocks. Slot ``i`` of the schedule is assigned to the source whose cumulative weight interval
contains the ``i``-th van der Corput point. A source's ``n``-th slot holds its ``n``-th block.
Because the points are evenly distributed, any contiguous range of the schedule matches the target
proportions to within a few blocks, and the full schedule matches them exactly.

Texts are read once and never shuffled. No step sorts an entire source in a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize
from tagtide.llm.tables import (
    DOCUMENT_KEYS,
    select_with_document_keys,
    null_safe_lookup_join,
)
from tagtide.llm.words import word_count
from tagtide.operators.ranking import add_global_row_number


@dataclass(frozen=True)
class Mix:
    """A mixing schedule and the document and source metadata used to build it.

    ``documents``: row (a unique id per input row), doc_id, text_hash, source, size.
    ``sources``: source, weight, source_size and target, among others.
    ``pieces``: slot, source, epoch, row, doc_id, and the document's token range in that slot:
    n_tokens starting at first_token, placed at offset in the block. Slot numbers are increasing
    but not consecutive.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's source size, source target and tokens ``taken`` across epochs."""
        token_counts = self.pieces.groupBy("row").agg(F.sum("n_tokens").alias("taken"))
        doc_usage = self.documents.join(token_counts, "row", "left").fillna(
            0, ["taken"]
        )
        return null_safe_lookup_join(doc_usage, self.sources, "source").select(
            *DOCUMENT_KEYS, "source", "size", "source_size", "target", "taken"
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    token_fraction: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
    count_tokens: Callable[[Column], Column] = word_count,
) -> Mix:
    """Build a schedule for ``documents`` (doc_id, text, source) from ``weights`` (source, weight).

    The token budget is ``token_fraction`` times the total token count, allocated to sources by
    weight. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources. Each source contributes its target rounded to a whole
    token, so only its last block can be partial.

    A null source is treated as a regular source. Sources without a positive weight contribute
    nothing, and duplicate weights resolve to the maximum. Null and empty texts have no tokens and
    are never sampled. Long texts span multiple blocks. Duplicate rows and rows with null ids are
    separate documents, and ties in the shuffle order are broken by id. Empty input produces an
    empty schedule. The schedule is deterministic for the same rows and seed, regardless of
    partitioning. Extra columns are ignored, regardless of name.
    """
    if token_fraction < 0 or max_epochs < 1 or block_tokens < 1:
        raise ValueError(
            "The share must not be negative; epochs and block size must be positive."
        )
    doc_sizes = select_with_document_keys(
        documents, "source", count_tokens(F.coalesce("text", F.lit(""))).alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row", F.monotonically_increasing_id())
    )
    sources = materialize(
        _compute_token_targets(doc_sizes, weights, token_fraction, max_epochs)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("n_slots", _ceil_div(F.col("quota"), block_tokens))
        .withColumn("source_no", F.monotonically_increasing_id())
    )
    blocks = _assign_blocks(
        null_safe_lookup_join(doc_sizes, sources, "source"), block_tokens, seed
    )
    block_start = F.col("block") * block_tokens
    start = F.greatest("start", block_start)
    end = F.least(F.col("start") + F.col("size"), block_start + block_tokens, "quota")
    pieces = blocks.join(_assign_slots(sources), ["source_no", "block"]).filter(
        end > start
    )
    span = {
        "offset": start - block_start,
        "first_token": start - F.col("start"),
        "n_tokens": end - start,
    }
    columns = "slot", "source", "epoch", "row", "doc_id", *span
    return Mix(doc_sizes, sources, pieces.withColumns(span).select(*columns))


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = documents.select("source").distinct()
    numbered = add_global_row_number(
        sources, [F.col("source").asc_nulls_last()], "place"
    )
    weight = F.lit(list(map(float, cycle)))[(F.col("place") % len(cycle)).cast("int")]
    return numbered.select("source", weight.alias("weight"))


def _compute_token_targets(
    doc_sizes: DataFrame, weights: DataFrame, token_fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget to sources by water-filling.

    Increases the tokens per unit of weight until uncapped sources absorb the remaining budget.
    """
    max_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = materialize(
        null_safe_lookup_join(totals, materialize(max_weights), "source", how="left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumn("most", F.col("source_size") * max_epochs)
    )
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("most") <= tokens_per_weight * F.col("weight")
        remaining_tokens, uncapped_weight = sources.agg(
            token_fraction * F.sum("source_size")
            - F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_tokens / uncapped_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least("most", tokens_per_weight * F.col("weight"))
            )
        tokens_per_weight = remaining_tokens / uncapped_weight


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each slot to a source, with its rank among that source's slots as ``block``.

    The first 2^m van der Corput points are the multiples of 2^-m in bit-reversed order. Each source
    gets a contiguous range of these cells, one per block. Points past the last range are skipped.
    """
    active = sources.filter(F.col("n_slots") > 0).select(
        "source", "source_no", "n_slots"
    )
    n_sources, n_cells = active.agg(
        F.count("*"), F.coalesce(F.sum("n_slots"), F.lit(0))
    ).first()
    n_bits = max(n_cells - 1, 1).bit_length()
    bucket = _range_bucket(
        _hash_to_unit_interval(F.xxhash64("source")), F.lit(n_sources)
    )
    ranges = _add_exclusive_prefix_sum(
        active, [], bucket, ["source"], F.col("n_slots"), "first_cell"
    )

    # Bin cells by the mean range length to turn the range join into an equi-join.
    bin_size = max(n_cells // max(n_sources, 1), 1)
    bounds = F.col("first_cell"), F.col("first_cell") + F.col("n_slots") - 1
    bins = F.sequence(*(_div(bound, bin_size) for bound in bounds))
    binned_ranges = broadcast_if_small(
        materialize(ranges.withColumn("zone", F.explode(bins)))
    )
    bit_reversed = F.conv(F.reverse(F.lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast(
        "long"
    )
    points = (
        sources.sparkSession.range(1 << n_bits)
        .toDF("slot")
        .withColumn("cell", bit_reversed)
    )
    assigned = (
        points.withColumn("zone", _div(F.col("cell"), bin_size))
        .join(binned_ranges, "zone")
        .filter(F.col("cell").between(*bounds))
    )
    bucket = _range_bucket(F.col("slot") / (1 << n_bits), F.col("n_slots"))
    ranked = _add_exclusive_prefix_sum(
        assigned, ["source_no"], bucket, ["slot"], F.lit(1), "block"
    )
    return ranked.select("slot", "source_no", "block")


def _assign_blocks(documents: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Return one row per document, epoch and overlapped block, with its stream offset ``start``."""
    epochs = F.sequence(F.lit(0), _ceil_div(F.col("quota"), F.col("source_size")) - 1)
    doc_epochs = (
        documents.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", *DOCUMENT_KEYS))
    )
    bucket = _range_bucket(_hash_to_unit_interval(F.col("draw")), F.col("n_docs"))
    order_by = ["draw", *DOCUMENT_KEYS, "row"]
    with_offsets = _add_exclusive_prefix_sum(
        doc_epochs, ["source_no", "epoch"], bucket, order_by, F.col("size"), "before"
    )
    start = F.col("epoch") * F.col("source_size") + F.col("before")
    block_ids = F.sequence(
        _div(start, block_tokens), _div(start + F.col("size") - 1, block_tokens)
    )
    return with_offsets.withColumn("start", start).withColumn(
        "block", F.explode(block_ids)
    )


def _add_exclusive_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the per-group exclusive prefix sum of ``amount``, ordered by ``bucket``, ``order_by``.

    Uses one window within each bucket (the ``stretch`` column) and another over the bucket totals.
    """
    keys = [*group_by, "stretch"]
    bucketed = df.withColumns({"stretch": bucket, "amount": amount})

    def sum_preceding(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("amount").over(running_window) - F.col("amount")

    totals = bucketed.groupBy(keys).agg(F.sum("amount").alias("amount"))
    totals_window = Window.partitionBy(*group_by).orderBy("stretch")
    offsets = totals.select(*keys, sum_preceding(totals_window).alias("shift"))
    local_sums = bucketed.withColumn(
        output_col, sum_preceding(Window.partitionBy(keys).orderBy(*order_by))
    )
    result = local_sums.join(offsets, keys).withColumn(
        output_col, F.col(output_col) + F.col("shift")
    )
    return result.drop("stretch", "amount", "shift")


def _range_bucket(fraction: Column, n_rows: Column) -> Column:
    """Map a uniformly distributed ``fraction`` to one of ``ceil(sqrt(n_rows))`` range buckets."""
    return F.floor(fraction * F.ceil(F.sqrt(n_rows)))


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return hash_value / 2.0**64 + 0.5


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _div(dividend + divisor - 1, divisor)
