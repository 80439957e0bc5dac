"""Deduplicate logged conversations by prefix and render them as training text.

Chat services often log a snapshot of the conversation after every turn. A rolling prefix hash is
computed at each turn, and an anti-join drops any conversation whose final hash matches a proper
prefix of another. The remaining conversations are rendered turn by turn, so no task has to hold a
whole conversation in memory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.llm.prefixes import PREFIX_HASH, with_prefix_hashes
from corater.llm.tables import materialize_result
from corater.operators.numbering import add_group_row_number
from corater.operators.skew import salted_join
from corater.workspace import pin

UNKNOWN_ROLE = "unknown"

_TURN_KEY = ["conv_id", "order"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    Defaults to ChatML. The training loss applies only to turns from ``trained_role``.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape opening and closing markers by inserting a backslash after the first character."""
        for marker in filter(
            None, dict.fromkeys([self.opening.strip(), self.closing.strip()])
        ):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
        return text


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the maximal conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn with ``conv_id``, its position (``place``) from 1 to ``n_turns``, the
    rendered ``text`` and its zero-based character offset in the conversation (``start``). Turns
    from the trained role have a ``loss_span`` over the text and closing marker; ``end`` is exclusive.

    Conversations are compared by role and text in ``turn`` order, and duplicates keep the smallest
    id. Rows with a null ``conv_id`` and duplicate rows are dropped. A null text defaults to an empty
    string and a null role to ``unknown``. Null turns sort last, and ties are broken by role and then
    by text hash. Template markers in roles and texts are escaped to prevent turn injection. Other
    columns are ignored, and empty input produces empty output.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    content = F.struct(role.alias("role"), F.unhex(F.md5(text)).alias("digest"))
    sort_key = F.struct(
        F.isnull("turn").alias("is_last"), "turn", content.alias("content")
    )
    header = F.concat(
        F.lit(template.opening), template.defused(role), F.lit(template.separator)
    )
    rendered_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        sort_key.alias("order"),
        header.alias("header"),
        F.concat(template.defused(text), F.lit(template.closing)).alias("body"),
    )
    turn_lengths = rendered_turns.selectExpr(
        *_TURN_KEY, "length(header) + length(body) AS end"
    )
    maximal_turns = materialize_result(
        turns.sparkSession, lambda: _select_maximal_turns(turn_lengths)
    )
    body_start = F.col("end") - F.length("body")
    is_trained_role = F.col("order.content.role") == template.trained_role
    return (
        rendered_turns.dropDuplicates(_TURN_KEY)
        .join(maximal_turns.hint("merge"), _TURN_KEY)
        .select(
            *["conv_id", "place", F.col("last_place").alias("n_turns")],
            F.concat("header", "body").alias("text"),
            (body_start - F.length("header")).alias("start"),
            F.when(is_trained_role, F.struct(body_start.alias("start"), "end")).alias(
                "loss_span"
            ),
        )
    )


def assemble_chats(formatted_turns: DataFrame) -> DataFrame:
    """Aggregate turns into ``conv_id``, ``n_turns``, ``text`` and ``loss_spans`` per conversation.

    Each conversation must be small enough to fit in a single row.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "text")))
    return formatted_turns.groupBy("conv_id", "n_turns").agg(
        F.array_join(sorted_turns["text"], "").alias("text"),
        F.sort_array(F.collect_list("loss_span")).alias("loss_spans"),
    )


def _select_maximal_turns(turn_lengths: DataFrame) -> DataFrame:
    """Drop conversations that are a proper prefix of another or duplicate one with a smaller id."""
    numbered = add_group_row_number(
        pin(turn_lengths.distinct()), ["conv_id"], ["order"], "place"
    )
    hashed = with_prefix_hashes(
        numbered.withColumn("content", F.col("order.content")), ["end"]
    )
    prefixes = pin(hashed.drop("content"))
    by_final_hash = prefixes.filter("place = last_place").groupBy(*PREFIX_HASH)
    deduplicated = by_final_hash.agg(F.min("conv_id").alias("conv_id"))
    proper_prefixes = (
        prefixes.filter("place < last_place").select(*PREFIX_HASH).distinct()
    )
    maximal_ids = pin(
        deduplicated.join(proper_prefixes, PREFIX_HASH, "left_anti").select("conv_id")
    )
    return salted_join(
        prefixes.drop(*PREFIX_HASH), maximal_ids, ["conv_id"], "left_semi"
    )
