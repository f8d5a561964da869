"""Conversations of typed content parts as one training string with a loss mask.

A turn is written as ``<|im_start|>role`` + newline + content + ``<|im_end|>`` + newline. Content
is an ordered list of parts; a visitor has one rule for each kind of part. Text is kept, with
control strings escaped; an image, audio clip or document becomes a placeholder, and its reference
and the number of tokens it expands to are recorded in the order of the placeholders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ATTACHMENTS = ("image", "audio", "document")
PART = "struct<kind:string,text:string,ref:string,tokens:int>"


def text_parts(text: Column) -> Column:
    """Plain text as a list with one text part."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("ref"), none.alias("tokens"))
    return F.array(part).cast(f"array<{PART}>")


def escape(text: Column) -> Column:
    """Add a backslash inside ``<|``, ``<\\|`` and so on: no ``<|`` is left, and nothing is lost."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _visit(content: Column) -> Column:
    """What the parts of a turn leave in the string, by their kind; an unknown kind counts as text.

    Neighbouring texts are escaped as one, since a control string may begin in one and end in the next.
    """

    def step(so_far: Column, part: Column) -> Column:
        ended = F.concat(so_far["done"], escape(so_far["text"]), F.lit("<|"), part["kind"], F.lit("|>"))
        held = part["kind"].isin(*ATTACHMENTS)
        more = F.concat(so_far["text"], F.coalesce(part["text"], F.lit("")))
        return F.when(held, F.struct(ended.alias("done"), F.lit("").alias("text"))).otherwise(
            F.struct(so_far["done"].alias("done"), more.alias("text"))
        )

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(content, start, step, lambda end: F.concat(end["done"], escape(end["text"])))


def format_chat(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from rows of ``conv_id, turn, role, content`` (a list of parts).

    Returns ``conv_id, formatted, loss_spans, attachments, expanded_tokens``. A loss span is the
    start and end (exclusive, in code points of ``formatted``) of the content of a turn by
    ``learn_from``. Turns come in the order of ``turn``, null first, ties by role and content;
    repeated rows are repeated turns. Null content, text and role count as empty, null token counts
    as 0, and a null ``conv_id`` is a conversation of its own. Other columns are ignored.
    """
    content = F.coalesce(F.col("content"), F.array().cast(f"array<{PART}>"))
    role = F.coalesce(F.col("role"), F.lit(""))
    held = F.filter(content, lambda p: p["kind"].isin(*ATTACHMENTS))
    held = F.transform(
        held, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                 F.coalesce(p["tokens"], F.lit(0)).alias("tokens"))
    )
    rows = turns.select(
        "conv_id", "turn",
        F.concat(F.lit(START), _escape_role(role), F.lit("\n")).alias("head"),
        _visit(content).alias("body"),
        (role == learn_from).alias("learnt"),
        held.alias("held"),
    )
    size = F.length("head") + F.length("body") + F.lit(len(END))
    before = Window.partitionBy("conv_id").orderBy("turn", "head", "body", "held")
    ended = F.sum(size.cast("long")).over(before.rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("at", ended - size)
    told = F.struct("at", "head", "body", "learnt", "held")
    joined = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(told)).alias("turns"))

    def span(t: Column) -> Column:
        start = t["at"] + F.length(t["head"])
        return F.struct(start.alias("start"), (start + F.length(t["body"])).alias("end"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    attachments = F.flatten(F.transform("turns", lambda t: t["held"]))
    return joined.select(
        "conv_id",
        text.alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learnt"]), span).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn, read back from a formatted conversation."""
    ended = F.split(formatted, r"<\|im_end\|>\n", -1)
    turns = F.slice(ended, F.lit(1), F.size(ended) - 1)

    def turn(t: Column) -> Column:
        role = F.substring_index(F.substring(t, F.lit(len(START) + 1), F.length(t)), "\n", 1)
        text = F.substring(t, F.length(role) + len(START) + 2, F.length(t))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    cut = F.transform(
        loss_spans,
        lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    return F.array_join(cut, "")


def turn_digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the string and its mask."""
    turns = read_turns(F.col("formatted"))
    written = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = chats.select(
        "conv_id", "formatted", "attachments", "expanded_tokens", turns.alias("_turns"),
        learnt_text(F.col("formatted"), F.col("loss_spans")).alias("_learnt"),
    )
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("_learnt").cast("long").alias("loss_chars"),
        F.sha2("_learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").alias("n_attachments"),
        "expanded_tokens",
    )
