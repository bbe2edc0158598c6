"""Render conversations as training text with a loss mask.

A turn's content is a list of typed parts. Text parts are written out; image, audio and document
parts become placeholders in their place, while a list in the same order records what each one
refers to and how many tokens it takes once a model has expanded it. Everything here is built from
DataFrame functions.

A conversation looks like ``<|turn|>user<|text|>Hello<|end|>``, turn after turn. Inside roles and texts,
strings that steer this or another common template get a ``~`` after their first character
(``<~|end|>``, ``[~INST]``); one that already has such marks gets one more, so the original always
comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character (< or [) of a control string.
CONTROL = r"(?=\||/?s>|/?INST\])"

#: What placeholders expand to: a token per image patch, audio frames a second, tokens a page.
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 512


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]~*)" + CONTROL, "$1~")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]~*)~" + CONTROL, "$1")


def part(kind: str, text: Column | None = None, reference: Column | None = None, width: Column | None = None,
         height: Column | None = None, seconds: Column | None = None, pages: Column | None = None) -> Column:
    """One content part: its kind is text, image, audio or document."""
    def of(value: Column | None, dtype: str) -> Column:
        return (F.lit(None) if value is None else value).cast(dtype)

    return F.struct(
        F.lit(kind).alias("kind"), of(text, "string").alias("text"), of(reference, "string").alias("reference"),
        of(width, "int").alias("width"), of(height, "int").alias("height"),
        of(seconds, "double").alias("seconds"), of(pages, "int").alias("pages"),
    )


def expanded_tokens(p: Column) -> Column:
    """How many tokens a placeholder takes after expansion; 0 where its size isn't known."""
    patches = F.ceil(p["width"] / PATCH_PIXELS) * F.ceil(p["height"] / PATCH_PIXELS)
    return F.coalesce(
        F.when(p["kind"] == "image", patches)
        .when(p["kind"] == "audio", F.ceil(p["seconds"] * TOKENS_PER_SECOND))
        .when(p["kind"] == "document", p["pages"].cast("long") * TOKENS_PER_PAGE),
        F.lit(0),
    ).cast("long")


def _piece(text: Column, trained: Column, kind: Column, reference: Column, tokens: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"), kind.alias("kind"), reference.alias("reference"),
                    tokens.alias("tokens"))


def _mark(text: Column) -> Column:
    none = F.lit(None).cast("string")
    return _piece(text, F.lit(False), none, none, F.lit(0).cast("long"))


def _is_text(p: Column) -> Column:
    return F.coalesce(p["kind"] == "text", F.lit(False))


def _runs(content: Column) -> Column:
    """Parts in arrays of their own, but text parts that follow each other in one."""
    starts = F.array_compact(F.transform(
        content, lambda p, i: F.when(~(_is_text(p) & _is_text(F.get(content, i - 1))), i)
    ))
    return F.transform(starts, lambda start, i: F.slice(
        content, start + 1, F.coalesce(F.get(starts, i + 1), F.size(content)) - start
    ))


def _visit(run: Column, trained: Column) -> Column:
    """A run of parts as a piece of the output: its text, or a placeholder that names its kind.

    Texts are escaped together, as a control string may begin in one part and end in the next.
    """
    p = run[0]
    is_text = _is_text(p)
    text = F.array_join(F.transform(run, lambda part: F.coalesce(part["text"], F.lit(""))), "")
    known = F.when(p["kind"].isin("image", "audio", "document"), p["kind"]).otherwise("attachment")
    return _piece(
        F.when(is_text, escape(text)).otherwise(F.concat(F.lit("<|"), known, F.lit("|>"))),
        is_text & trained,
        F.when(~is_text, known),
        p["reference"],
        expanded_tokens(p),
    )


def format_conversations(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation from turns of (conv_id, turn, role, content: array of parts).

    Returns conv_id; formatted, the whole text; segments, the same text cut where the loss mask
    changes hands, as (text, trained); attachments, the (kind, reference, tokens) behind each
    placeholder in order; attachment_tokens, their sum.

    Turns stand in the order of ``turn``; rows with the same turn follow by role, then content, and
    repeated rows all stay. A null turn comes first. A null role or text is empty, null content has
    no parts, an unknown kind of part becomes an ``attachment`` of 0 tokens. Rows with a null
    conv_id form one conversation. Other columns are ignored; an empty table gives an empty table.
    """
    def visit_turn(t: Column) -> Column:
        role = F.coalesce(t["role"], F.lit(""))
        opening = _mark(F.concat(F.lit(TURN), escape(role), F.lit(TEXT)))
        content = F.coalesce(t["content"], F.array().cast(turns.schema["content"].dataType))
        parts = F.transform(_runs(content), lambda run: _visit(run, role.isin(*trained_roles)))
        return F.concat(F.array(opening), parts, F.array(_mark(F.lit(END))))

    pieces = (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "content"))).alias("turns"))
        .select("conv_id", F.flatten(F.transform("turns", visit_turn)).alias("pieces"))
    )
    attachments = F.transform(
        F.filter("pieces", lambda p: p["kind"].isNotNull()), lambda p: F.struct(p["kind"], p["reference"], p["tokens"])
    )
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.transform("pieces", lambda p: F.struct(p["text"], p["trained"])).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(F.transform(attachments, lambda a: a["tokens"]), F.lit(0).cast("long"), lambda s, n: s + n).alias(
            "attachment_tokens"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """The (role, text) of each turn, read back from formatted text; placeholders stay in the text."""
    def parse(turn: Column) -> Column:
        halves = F.split(turn, r"\Q" + TEXT + r"\E", 2)
        return F.struct(
            unescape(F.substring(halves[0], len(TURN) + 1, 1 << 30)).alias("role"), unescape(halves[1]).alias("text")
        )

    turns = F.split(formatted, r"\Q" + END + r"\E", -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), parse)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
