"""Chat conversations as training examples, one for each assistant turn.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break.  Control strings of this and other common chat
templates can't be forged from inside a text: each gets a backslash after its first
character, and those that have backslashes there get one more, so that taking one
away restores the text.  Roles are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: After the first character: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
CONTROL = r"(\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Break every control string in ``text`` so that ``unescape`` restores it."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations (conv_id, turn, role, text) into training examples.

    An example holds all turns up to an assistant turn, and only that reply is trained
    on.  Turns after the last reply, or a conversation without one, come as one more
    example that trains on nothing.  Returns conv_id, ``last_turn`` (how many turns the
    example holds), ``formatted``, the part of it to train on as ``loss_start`` (from 1)
    and ``loss_length`` in characters, and ``complete``, true for the one example that
    holds the whole conversation.

    Turns are ordered by turn, then role and text, nulls first.  Repeated turns are
    kept, null texts and roles are written as empty, and turns with a null conv_id form
    one conversation.  A conversation is built in one row, as its longest example is.
    """
    written = turns.select(
        "conv_id", F.struct(
            "turn", "role", "text",
            F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("reply"),
            F.coalesce(F.url_encode("role"), F.lit("")).alias("head"),
            escape(F.coalesce("text", F.lit(""))).alias("body")).alias("written"))
    whole = (written.groupBy("conv_id").agg(F.sort_array(F.collect_list("written")).alias("written"))
             .select("conv_id", F.transform("written", lambda t: F.concat(
                 F.lit(TURN_START), t.head, F.lit("\n"), t.body, F.lit(TURN_END))).alias("pieces"),
                     F.transform("written", lambda t: F.when(t.reply, F.char_length(t.body))).alias("losses")))
    n = F.size("pieces")
    ends = F.filter(F.sequence(F.lit(1), n), lambda k: F.col("losses")[k - 1].isNotNull() | (k == n))
    loss_length = F.coalesce(F.col("losses")[F.col("last_turn") - 1], F.lit(0))
    return (whole.withColumn("last_turn", F.explode(ends))
            .select("conv_id", "last_turn", F.array_join(F.slice("pieces", 1, F.col("last_turn")), "").alias("formatted"),
                    loss_length.alias("loss_length"), (F.col("last_turn") == n).alias("complete"))
            .select("conv_id", "last_turn", "formatted",
                    (F.char_length("formatted") - len(TURN_END) - F.col("loss_length") + 1).alias("loss_start"),
                    "loss_length", "complete"))


def read_conversations(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples: conv_id, ``turns`` as an array of
    (role, text), ``trained``, the texts trained on in order, and formatted_chars, the
    characters of all examples."""
    trained = F.struct("last_turn", unescape(F.expr("substring(formatted, loss_start, loss_length)")).alias("text"))
    read = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("complete"), F.col("formatted"))).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("loss_length") > 0, trained))).alias("trained"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"))
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    return read.select(
        "conv_id",
        F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
            F.url_decode(F.substring_index(F.substr(piece, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(piece, F.instr(piece, "\n") + 1)).alias("text"))).alias("turns"),
        F.col("trained.text").alias("trained"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, and sum up what its examples hold when read back."""
    read = read_conversations(chat_examples(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join("trained", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       "formatted_chars")
