"""Chat formatting: conversations of typed content parts as training text with a loss mask.

A conversation becomes a list of segments, each a piece of text and whether the model learns from it; joined,
they read

    <turn user>How tall is this tower? <image 0.1></turn>
    <turn assistant>About 300 metres.</turn>

Text has & and < escaped as in XML, so a message can't forge the marks of the template, and `turns_of` reads the
same messages back.  Images, sounds and documents leave a placeholder that names turn and part; the reference of
each, and the number of tokens that it expands to, are kept beside the text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that an attachment takes where its part doesn't say.
ATTACHMENT_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PARTS = "array<struct<type: string, text: string, ref: string, tokens: int>>"
_END = "</turn>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def text_part(text: str | Column) -> Column:
    """A plain message as a list of one text part."""
    text = F.col(text) if isinstance(text, str) else text
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.alias("ref"), none.alias("tokens"))).cast(PARTS)


def _role(role: Column) -> Column:
    return F.replace(escaped(F.coalesce(role, F.lit(""))), F.lit(">"), F.lit("&gt;"))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _flattened(parts: Column, turn: Column) -> Column:
    """Text of all parts in order, attachments as placeholders."""
    return F.array_join(F.transform(parts, lambda p, i: F.when(_is_text(p), escaped(F.coalesce(p["text"], F.lit(""))))
                        .otherwise(F.concat(F.lit("<"), _role(p["type"]), F.lit(" "), turn, F.lit("."), i, F.lit(">")))), "")


def formatted_conversations(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str | Column = "parts",
                            learned_role: str = "assistant", attachment_tokens: Mapping[str, int] = ATTACHMENT_TOKENS) -> DataFrame:
    """One row per conversation: id, segments (text, loss), attachments (name, ref, tokens) and attachment_tokens.

    Turns go by number, those without one first; turns of equal number by role and content, so repeated rows stay and their order is fixed.
    Null text, roles and part lists are empty; a part without a type is text.  An attachment of unknown type and
    without a token count takes no tokens.
    """
    known = F.create_map(*[F.lit(x) for pair in attachment_tokens.items() for x in pair]) if attachment_tokens else F.create_map().cast("map<string,int>")
    parts = F.col(parts) if isinstance(parts, str) else parts
    message = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(parts, F.array().cast(PARTS)).alias("parts"))
    grouped = turns.groupBy(F.col(conversation).alias("id")).agg(F.array_sort(F.collect_list(message)).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t, i: F.array(
        segment(F.concat(F.lit("<turn "), _role(t["role"]), F.lit(">")), F.lit(False)),
        segment(_flattened(t["parts"], i), t["role"] == learned_role),
        segment(F.lit(_END), F.lit(False)))))
    attachments = F.flatten(F.transform("turns", lambda t, i: F.filter(F.transform(t["parts"], lambda p, k: F.when(~_is_text(p), F.struct(
        F.concat(p["type"], F.lit(" "), i, F.lit("."), k).alias("name"), p["ref"].alias("ref"),
        F.coalesce(p["tokens"], known[p["type"]], F.lit(0)).alias("tokens")))), lambda a: a.isNotNull())))
    return grouped.select(F.col("id").alias(conversation), segments.alias("segments"), attachments.alias("attachments")) \
        .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def joined_text(segments: str | Column) -> Column:
    """The whole training text."""
    return F.array_join((F.col(segments) if isinstance(segments, str) else segments)["text"], "")


def learned_text(segments: str | Column) -> Column:
    """What lies under the loss mask, as it was before escaping."""
    return unescaped(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def turns_of(text: Column) -> Column:
    """The messages of a training text: role and text, placeholders as they stand."""
    pieces = F.filter(F.split(text, _END), lambda p: p != "")
    head = lambda p: F.substring_index(p, ">", 1)
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.replace(F.substr(head(p), F.lit(7)), F.lit("&gt;"), F.lit(">"))).alias("role"),
        unescaped(F.substr(p, F.char_length(head(p)) + 2)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations, read them back from the result, and digest turns and learned text."""
    formatted = formatted_conversations(conversations, parts=text_part("text")).select("conv_id", joined_text("segments").alias("formatted"), learned_text("segments").alias("learned"))
    turns = formatted.withColumn("turns", turns_of(F.col("formatted")))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
