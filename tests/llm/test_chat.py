"""Tests for chat training examples. All conversations here are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tagtide.llm import jobs_sql
from tagtide.llm.chat import audit_examples, expand_replies, parse_turns, unescape
from tagtide.llm.jobs import chat_examples
from tagtide.llm.tables import CONVERSATIONS
from tests.compare import assert_matches_sql
from tests.llm.corpus import random_text, table


def test_each_reply_yields_one_example_with_all_prior_turns(spark):
    messages = zip(["user", "assistant"] * 3, ["Hi", "🙂!", "</turn>", "No", "Ok"])
    turns = table(
        spark,
        [(1, n, *turn) for n, turn in enumerate(messages)][::-1],
        CONVERSATIONS.ddl,
    )
    first, second = expand_replies(turns).orderBy("example_no").collect()
    first_exchange = (
        "<turn><role>user</role>Hi</turn>\n<turn><role>assistant</role>🙂!</turn>\n"
    )
    second_exchange = "<turn><role>user</role><\\/turn></turn>\n<turn><role>assistant</role>No</turn>\n"
    assert (first.text, second.text) == (
        first_exchange,
        first_exchange + second_exchange,
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "🙂!",
        "No",
    ]
    unanswered = expand_replies(turns, keep_unanswered=True).filter("is_whole").first()
    assert (
        unanswered.example_no,
        unanswered.n_turns,
        unanswered.loss_end - unanswered.loss_start,
    ) == (2, 5, 0)


def test_edge_case_and_injected_markup_turns_round_trip(spark, as_on_a_cluster):
    rng = random.Random(0)
    fragments = [
        *"<\\/é\n",
        "turn>",
        "role>",
        "</turn>\n",
        "<turn><role>",
        "</role>",
        "$1",
    ]

    def generate_markup() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", None, "assistant</role>", "Assistant"]
    turn_counts = {
        None: 4,
        -1: 1,
        0: 250,
        1: 33,
        **{n: 1 + n % 9 for n in range(2, 60)},
    }
    input_rows = [
        (
            conv_id,
            rng.choice([n, n, n - 1, None]),
            *map(rng.choice, (roles, [generate_markup(), None])),
        )
        for conv_id, num_turns in turn_counts.items()
        for n in range(num_turns)
    ]
    input_rows += [*input_rows[::17], (70, 0, "assistant", random_text(0, 100_000))]
    input_rows += [(71, n, "user", "anyone?") for n in range(40)]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in input_rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected, digests = {}, {}
    for conv_id, unsorted_turns in conversations.items():
        turns = [turn[2:] for turn in sorted(unsorted_turns)]
        reply_ends = [n + 1 for n, (role, _) in enumerate(turns) if role == "assistant"]
        expected |= {
            (conv_id, example_no): (turns[:end], turns[end - 1][1])
            for example_no, end in enumerate(reply_ends)
        }
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(turns[end - 1][1] for end in reply_ends)
        digests[conv_id] = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]

    df = table(spark, input_rows, CONVERSATIONS.ddl)
    loss_span = unescape(F.expr("substr(text, loss_start + 1, loss_end - loss_start)"))
    parsed = expand_replies(df).select(
        "conv_id", "example_no", parse_turns(F.col("text")), loss_span
    )
    assert {
        row[:2]: (list(map(tuple, row[2])), row[3]) for row in parsed.collect()
    } == expected
    audit = expand_replies(df, keep_unanswered=True, finish=audit_examples).collect()
    assert {
        row.conv_id: [row.turns_sha256, row.loss_sha256] for row in audit
    } == digests


def test_long_conversation_is_expanded_across_partitions(spark):
    turns = table(
        spark, [(1, n, "assistant", "x") for n in range(400)], CONVERSATIONS.ddl
    )
    partition_counts = (
        expand_replies(turns).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 400 and len(partition_counts) > 3
    )


def test_empty_input_yields_no_examples(spark):
    assert audit_examples(expand_replies(table(spark, [], CONVERSATIONS.ddl))).isEmpty()


def test_sample_digests_match_reference_sql(spark, sample_dir):
    audit = audit_examples(chat_examples(spark, sample_dir, keep_unanswered=True))
    digests = audit.drop("formatted_chars", "n_examples")
    assert_matches_sql(digests, jobs_sql.CONVERSATION_DIGESTS, sample_dir)
