"""Build chat training examples: one per assistant turn, with all earlier turns as context.

Each turn is rendered as ``<turn><role>ROLE</role>TEXT</turn>`` plus a newline. Any of these four
markers in a role or text is escaped by adding a backslash after its ``<``, even if backslashes are
already there. The escaping is reversible, prevents turn injection and leaves other text unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_OPEN = "<turn><role>"
ROLE_CLOSE = "</role>"
TURN_CLOSE = "</turn>\n"

# Maximum examples per conversation chunk. Longer conversations are split across tasks.
EXAMPLES_PER_CHUNK = 32

_MARKER_SUFFIX_PATTERN = r"(?=\\*+/?(?:turn|role)>)"


def expand_replies(
    turns: DataFrame,
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
    finish: Callable[[DataFrame], DataFrame] = lambda examples: examples,
) -> DataFrame:
    """Build one training example per reply in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example_no (zero-based), n_turns, text, and the loss mask as the code point
    range [loss_start, loss_end). The mask covers only the text of the last turn. ``is_whole``
    flags examples that contain the full conversation. Turns after the last reply are not trained
    on; ``keep_unanswered`` retains them in an extra example with an empty mask.

    Turns are ordered by number, nulls last, then by role and text. Duplicate rows become separate
    turns. A null role or text is treated as empty, and rows with a null conv_id form one
    conversation. Nothing is truncated, so a conversation, like its last example, must fit in one
    row. Empty input produces no rows. Extra columns are ignored, regardless of name.

    ``finish`` is a post-processing step that receives all examples of each conversation. Applying
    it here avoids another shuffle for short conversations, whose examples are still co-located.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.struct(F.isnull("turn"), "turn", role.alias("role"), text.alias("text"))
    sorted_turns = F.sort_array(F.collect_list("entry"))
    conversations = (
        turns.select("conv_id", turn.alias("entry"))
        .repartition("conv_id")
        .groupBy("conv_id")
        .agg(
            F.transform(
                sorted_turns, lambda t: render_turn(t["role"], t["text"])
            ).alias("turns")
        )
        .withColumn("all_turns", F.size("turns"))
    )
    header = _render_header(F.lit(trainable_role))

    def get_example_end(rendered: Column, index: Column) -> Column:
        keep_trailing = F.lit(keep_unanswered) & (index + 1 == F.col("all_turns"))
        return F.when(rendered.startswith(header) | keep_trailing, index + 1)

    example_ends = F.array_compact(F.transform("turns", get_example_end))
    short_df, chunked_df = _chunk_conversations(
        conversations.withColumn("ends", example_ends)
    )
    return finish(_build_examples(short_df, header)).unionByName(
        finish(_build_examples(chunked_df, header))
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its formatted examples for validation against the source.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (over all text covered by the loss masks, unescaped and in order),
    formatted_chars and n_examples. n_turns and turns_sha256 are null unless an example contains
    the full conversation.
    """

    def to_plain_text(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    loss_text = F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    parsed_df = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        F.struct("example_no", unescape(loss_text).alias("text")).alias("target"),
        F.length("text").alias("chars"),
    )
    digest = F.sha2(F.array_join(F.transform("turns", to_plain_text), ""), 256)
    hashed_df = parsed_df.withColumns(
        {"n_turns": F.array_size("turns"), "digest": digest}
    ).drop("turns")
    aggregated_df = (
        hashed_df.repartition("conv_id")
        .groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("long").alias("n_turns"),
            F.max("digest").alias("turns_sha256"),
            F.concat_ws("", F.sort_array(F.collect_list("target"))["text"]).alias(
                "trained"
            ),
            F.sum("chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
    )
    return aggregated_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(_render_header(role), escape(text), F.lit(TURN_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_turn(rendered: Column) -> Column:
        role = F.substr(
            F.substring_index(rendered, ROLE_CLOSE, 1), F.lit(len(TURN_OPEN) + 1)
        )
        text = F.substring_index(rendered, ROLE_CLOSE, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_CLOSE), ""), parse_turn)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<")


def _render_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_OPEN), escape(role), F.lit(ROLE_CLOSE))


def _chunk_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return short conversations without a shuffle, and long ones chunked and repartitioned.

    Total example size grows quadratically with conversation length. Each chunk holds a slice of
    ``ends`` and only the turns those examples need.
    """
    is_long = F.col("all_turns") > EXAMPLES_PER_CHUNK
    chunk_offsets = F.sequence(
        F.lit(0), F.greatest(F.size("ends") - 1, F.lit(0)), F.lit(EXAMPLES_PER_CHUNK)
    )
    num_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunked_df = (
        conversations.filter(is_long)
        .withColumn("skipped", F.explode(chunk_offsets))
        .withColumn("ends", F.slice("ends", F.col("skipped") + 1, EXAMPLES_PER_CHUNK))
        .withColumn("turns", F.slice("turns", 1, F.array_max("ends")))
        .repartition(num_partitions, "conv_id", "skipped")
    )
    return conversations.filter(~is_long).withColumn("skipped", F.lit(0)), chunked_df


def _build_examples(chunks: DataFrame, reply_header: Column) -> DataFrame:
    # Use an outer explode: otherwise Spark infers a filter that formats each conversation again.
    examples = chunks.select("*", F.posexplode_outer("ends").alias("place", "n_turns"))
    last_turn = F.element_at("turns", F.col("n_turns"))
    reply_chars = F.length(last_turn) - F.length(reply_header) - len(TURN_CLOSE)
    formatted_df = examples.filter(F.col("place").isNotNull()).select(
        "conv_id",
        (F.col("skipped") + F.col("place")).alias("example_no"),
        "n_turns",
        (F.col("n_turns") == F.col("all_turns")).alias("is_whole"),
        F.concat_ws("", F.slice("turns", 1, F.col("n_turns"))).alias("text"),
        F.when(last_turn.startswith(reply_header), reply_chars)
        .otherwise(0)
        .alias("loss_chars"),
    )
    loss_end = F.length("text") - len(TURN_CLOSE)
    mask_columns = {"loss_start": loss_end - F.col("loss_chars"), "loss_end": loss_end}
    return formatted_df.withColumns(mask_columns).drop("loss_chars")
