"""Chat formatting: typed content parts to one training text per conversation.

Every part of a turn is visited by the handler of its type: text is escaped,
an image, a sound or a document becomes a placeholder, with its reference and
the number of tokens that will stand there. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LINE_BREAK = "<|line_break|>"
TRAINED_ROLE = "assistant"
#: Tokens for one unit of each kind: a 28-pixel square, a second, a page.
UNIT_TOKENS = {"image": 1.0, "audio": 25.0, "document": 600.0}
PARTS = "array<struct<type:string,text:string,ref:string,units:double>>"


def escape(text: Column) -> Column:
    """``text`` without control strings: every ``<`` before a bar gets one more backslash in between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def placeholder(kind: str) -> str:
    return f"<|{kind}|>"


def visit(part: Column, text: Callable[[Column], Column], attachment: Callable[[str, Column], Column]) -> Column:
    """The result of the handler for the part's type; unknown types with a text are text, others documents."""
    kind = F.coalesce(part["type"], F.lit("text"))
    return (
        F.when(kind == "image", attachment("image", part)).when(kind == "audio", attachment("audio", part))
        .when((kind == "text") | (part["text"].isNotNull() & (kind != "document")), text(part))
        .otherwise(attachment("document", part))
    )


def text_part(text: Column) -> Column:
    """A turn's parts where it is plain text."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), nothing.cast("string").alias("ref"), nothing.cast("double").alias("units")))


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, loss, attachments, attachment_tokens.

    ``parts`` is an array of structs (type, text, ref, units). ``loss`` lists
    the stretches to train on as (turn, start, length): ``turn`` counts from 0,
    ``start`` in characters from the turn's first. ``attachments`` lists (turn,
    part, type, ref, tokens) in the order of their placeholders.

    Turns are ordered by ``turn``, nulls first, then by role and content, so
    repeated turns all stay, side by side. Null roles, texts and part lists
    are empty; null conversation ids are one conversation. No rows, no result.
    """
    content = F.coalesce(F.col(parts).cast(PARTS), F.array().cast(PARTS))
    body = F.array_join(F.transform("parts", lambda p: visit(
        p, lambda p: escape(F.coalesce(p["text"], F.lit(""))), lambda kind, p: F.lit(placeholder(kind)))), "")
    tokens = lambda kind, p: F.ceil(F.coalesce(p["units"], F.lit(1.0)) * UNIT_TOKENS[kind]).cast("long")
    nothing = F.lit(None).cast("struct<part:int,type:string,ref:string,tokens:bigint>")
    found = F.filter(F.transform("parts", lambda p, i: visit(
        p, lambda p: nothing,
        lambda kind, p: F.struct(i.alias("part"), F.lit(kind).alias("type"), p["ref"].alias("ref"), tokens(kind, p).alias("tokens")))), lambda a: a.isNotNull())
    rows = (
        turns.select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), content.alias("parts"))
        .withColumn("head", F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n")))
        .select("conv", F.struct("turn", "role", body.alias("body"), "head", found.alias("found")).alias("said"))
    )
    chats = rows.groupBy("conv").agg(F.sort_array(F.collect_list("said")).alias("said"))
    loss = F.filter(
        F.transform("said", lambda s, i: F.when(s["role"] == TRAINED_ROLE, F.struct(
            i.alias("turn"), F.length(s["head"]).alias("start"), F.length(s["body"]).alias("length")))), lambda x: x.isNotNull())
    attachments = F.flatten(F.transform("said", lambda s, i: F.transform(s["found"], lambda a: F.struct(
        i.alias("turn"), a["part"].alias("part"), a["type"].alias("type"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    return chats.select(
        F.col("conv").alias(conv_id), F.size("said").cast("long").alias("n_turns"),
        F.array_join(F.transform("said", lambda s: F.concat(s["head"], s["body"], F.lit(END))), "").alias("formatted"),
        loss.alias("loss"), attachments.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_chats(chats: DataFrame) -> DataFrame:
    """``chats`` with what its formatted texts say: ``turns`` (role, text) and ``loss_text``, both unescaped.

    ``loss_text`` joins the stretches under the loss mask; placeholders stay in
    the texts as they are.
    """
    # Every turn begins with its mark, so only what follows the last one is empty.
    spans = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda span: span != "")

    def said(span: Column) -> Column:
        parts = F.split(F.substr(span, F.lit(len(START) + 1)), "\n", 2)
        return F.struct(unescape(F.replace(parts[0], F.lit(LINE_BREAK), F.lit("\n"))).alias("role"), unescape(parts[1]).alias("text"))

    return (
        chats.withColumn("spans", spans).withColumn("turns", F.transform("spans", said))
        .withColumn("loss_text", F.array_join(F.transform("loss", lambda m: unescape(
            F.substr(F.get("spans", m["turn"]), m["start"] + 1, m["length"]))), ""))
        .drop("spans")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation of rows (conv_id, turn, role, text): digests of all turns and of the trained text.

    Both are read back from the formatted text, so they show that it lost nothing.
    """
    chats = read_chats(format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
