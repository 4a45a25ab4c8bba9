"""Convert conversations into training examples: one per assistant reply, with all earlier turns as context.

A turn is formatted as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Text is escaped to
prevent marker injection: wherever ``<`` is followed by zero or more backslashes and ``|``, an extra backslash is
inserted. All other text is unchanged, and roles are percent-encoded. :func:`parse_turns` reverses both encodings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.documents import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Output size is quadratic in conversation length, so distribute a conversation's examples in chunks of this size.
EXAMPLES_PER_TASK = 32


def prefix_examples(
    conversations: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per ``target_role`` turn.

    The output columns are ``conv_id``, ``n_turns``, ``is_last``, ``text``, ``loss_start`` and ``loss_length``.
    ``text`` holds the first ``n_turns`` turns. Only the last is trainable: the loss mask covers ``loss_length``
    code points from the zero-based offset ``loss_start``, which is the reply without its markers.
    ``is_last`` flags an example that contains the full conversation. With ``keep_unanswered``, a conversation that
    does not end in a reply also gets such an example, with an empty mask, so that no turn is dropped.

    ``conversations`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are
    ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns. Null roles and
    texts are treated as empty, and all rows with a null ``conv_id`` form one conversation. Each example is a single
    string, so a conversation must fit in one row.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    footer = f"{TURN_END}\n"
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    formatted_df = (
        turns.withColumn(
            "written", F.concat(header, escape(F.col("text")), F.lit(footer))
        )
        .withColumns(
            {
                "n_turns": F.count("*").over(running_window),
                "end": F.sum(F.length("written")).over(running_window),
            }
        )
        .withColumn("is_reply", F.col("role") == target_role)
    )
    reply_length = F.length("written") - F.length(header) - len(footer)
    boundary = F.struct(
        "n_turns",
        "end",
        "is_reply",
        F.when(F.col("is_reply"), reply_length).otherwise(0).alias("length"),
    )
    transcripts = formatted_df.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "written")))["written"], ""
        ).alias("whole"),
        F.sort_array(F.collect_list(boundary)).alias("cuts"),
        F.count("*").alias("n_all"),
    )
    example_boundaries = F.filter(
        "cuts",
        lambda x: x["is_reply"]
        | (F.lit(keep_unanswered) & (x["n_turns"] == F.col("n_all"))),
    )
    return (
        _repartition_long_conversations(
            transcripts.withColumn("cuts", example_boundaries)
        )
        .select("conv_id", "whole", "n_all", F.inline("cuts"))
        .select(
            "conv_id",
            "n_turns",
            (F.col("n_turns") == F.col("n_all")).alias("is_last"),
            F.left("whole", F.col("end").cast("int")).alias("text"),
            (F.col("end") - len(footer) - F.col("length"))
            .cast("int")
            .alias("loss_start"),
            F.col("length").alias("loss_length"),
        )
    )


def escape(text: Column) -> Column:
    """Escape text so that it never contains ``<|``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(text: Column) -> Column:
    """Parse an example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, body = (
            F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)[i]
            for i in (0, 1)
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E\n"), ""), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substr("text", F.col("loss_start") + 1, "loss_length"))


def _repartition_long_conversations(conversations: DataFrame) -> DataFrame:
    """Distribute the example boundaries of long conversations across tasks. Short conversations are not reshuffled."""
    is_long = F.col("n_all") > EXAMPLES_PER_TASK
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("cuts"), F.lit(1)), F.lit(EXAMPLES_PER_TASK)
    )
    n_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = (
        conversations.filter(is_long)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("cuts", F.slice("cuts", "first", EXAMPLES_PER_TASK))
        .repartition(n_partitions, "conv_id", "first")
        .drop("first")
    )
    return conversations.filter(~is_long).unionByName(repartitioned_df)
