import re
from collections import Counter, defaultdict

import pytest

from tagtide.llm.jobs import source_mix
from tagtide.llm.mixing import assign_cyclic_weights, mix_sources
from tagtide.llm.words import WORD_PATTERN
from tests.compare import rows
from tests.llm.corpus import edge_case_documents, table

WEIGHTS_DDL = "source string, weight double"


def redistribute_capped_targets(
    sizes: dict, weights: dict, budget_fraction: float = 1.0
) -> dict:
    """Cap token targets at three epochs, redistributing the excess until none exceeds the cap."""
    capped = {}
    while True:
        remaining = budget_fraction * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        targets = {
            source: remaining * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_cyclic_targets(usage: list) -> None:
    sizes, sampled_tokens = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_capped_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sources)}
    )
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_tokens[row.source] - row.target) <= 0.5
        epochs = sampled_tokens[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_handles_edge_case_documents(spark):
    documents = [*edge_case_documents(), (77, "", "en", "no words")]
    input_df = table(spark, documents)
    usage = (
        mix_sources(input_df, assign_cyclic_weights(input_df), block_tokens=7)
        .usage()
        .collect()
    )
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], len(re.findall(WORD_PATTERN, row[1] or ""))) for row in documents
    )
    assert_meets_cyclic_targets(usage)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, " ")]])
def test_schedule_is_empty_without_tokens(spark, documents):
    mix = mix_sources(
        table(spark, documents), assign_cyclic_weights(table(spark, documents))
    )
    assert mix.pieces.isEmpty()
    assert rows(mix.usage(), "target", "taken") == [(0.0, 0)] * len(documents)


def test_schedule_is_balanced_and_deterministic_with_full_blocks(
    spark, as_on_a_cluster
):
    sources = ["hot"] * 20 + ["b"] * 10 + [None] * 8 + ["tiny", "unweighted"]
    documents = [
        (n, "w " * (1 + n * 7 % 41), "en", sources[n % 40]) for n in range(2000)
    ]
    weight_rows = [("hot", 1.0), ("b", 2.0), ("b", 1.0), (None, 1.0), ("tiny", 5.0)]
    weights_df = table(spark, weight_rows, WEIGHTS_DDL)

    def collect_schedule(num_partitions: int, seed: int) -> list:
        input_df = table(spark, documents).repartition(num_partitions)
        pieces_df = mix_sources(input_df, weights_df, block_tokens=16, seed=seed).pieces
        return pieces_df.drop("row").orderBy("slot", "offset").collect()

    pieces = collect_schedule(2, 0)
    slot_sizes = Counter()
    slot_sources = {}
    consumed = defaultdict(int)
    for piece in pieces:
        assert piece.offset == slot_sizes[piece.slot]
        assert piece.first_token == consumed[piece.doc_id, piece.epoch]
        assert slot_sources.setdefault(piece.slot, piece.source) == piece.source
        slot_sizes[piece.slot] += piece.n_tokens
        consumed[piece.doc_id, piece.epoch] += piece.n_tokens
    last_slots = {source: slot for slot, source in slot_sources.items()}
    assert last_slots.keys() == {"hot", "b", None, "tiny"}
    assert {
        slot_sizes[slot] for slot in slot_sizes if slot not in last_slots.values()
    } == {16}

    totals = Counter(slot_sources.values())
    running_counts = Counter()
    for n_slots, source in enumerate(slot_sources.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - n_slots * totals[s] / len(slot_sources)) < 5
            for s in totals
        )

    def get_order(epoch: int) -> list:
        starts = (piece for piece in pieces if piece.first_token == 0)
        return [
            piece.doc_id
            for piece in starts
            if (piece.source, piece.epoch) == ("tiny", epoch)
        ]

    assert get_order(0) != get_order(2) and sorted(get_order(0)) == sorted(get_order(2))
    assert collect_schedule(5, 0) == pieces != collect_schedule(2, 1)


def test_job_meets_token_targets(spark, sample_dir):
    assert_meets_cyclic_targets(source_mix(spark, sample_dir).collect())
