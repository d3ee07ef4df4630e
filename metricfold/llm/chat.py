"""Conversations as training text with a loss mask, from a declarative template.

A finite-state machine over the roles judges the order of turns. Each turn gives
three segments (header, text, end mark), and only the texts of trained roles
count for the loss. Control strings inside texts are escaped, so the formatted
text can be read back exactly. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.llm.workspace import folded

SPANS = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, names of roles, roles trained on, and the allowed next roles after each role."""

    turn_start: str = "### "
    name_end: str = ": "
    turn_end: str = "</turn>\n"
    names: tuple[tuple[str, str], ...] = (("system", "System"), ("user", "User"), ("assistant", "Assistant"))
    trained: tuple[str, ...] = ("assistant",)
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")), ("system", ("user",)), ("user", ("assistant",)), ("assistant", ("user",)),
    )

    @property
    def escapes(self) -> tuple[tuple[str, str], ...]:
        """Each control string and what stands for it; the backslash comes first."""
        controls = ("\\", self.turn_start, self.turn_end.rstrip("\n"), self.name_end.rstrip(" "))
        return tuple((control, f"\\{i}") for i, control in enumerate(controls))


def _escaped(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for control, code in escapes:
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def _unescaped(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for control, code in reversed(escapes):
        text = F.replace(text, F.lit(code), F.lit(control))
    return text


def _mapped(value: Column, pairs: list[tuple[str, str]], other: Column) -> Column:
    for a, b in pairs:
        other = F.when(value == a, F.lit(b)).otherwise(other)
    return other


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv_id, valid, segments, formatted, loss_spans`` for every conversation.

    ``segments`` are (text, loss) in order, ``formatted`` is their text in one
    string, and ``loss_spans`` are the code points of the trained segments, end
    exclusive. ``valid`` says whether every role may follow the one before it;
    other conversations are formatted all the same. Turns are ordered by number
    (null first), then role and text; repeated rows are turns of their own. A
    null text or role is empty, and rows without a conversation id form one.
    """
    rows = turns.select(F.col(conv_id).alias("id"), F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("row"))
    chats = rows.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    in_text, in_name = template.escapes[:3], template.escapes
    allowed = F.create_map(*(F.lit(x) for before, after in template.follows for role_ in after for x in (f"{before}>{role_}", role_)))
    last = F.aggregate("turns", F.lit(""), lambda state, t: F.coalesce(F.try_element_at(allowed, F.concat(state, F.lit(">"), t["role"])), F.lit("!")))

    def segments(t: Column) -> Column:
        name = _mapped(t["role"], list(template.names), F.concat(F.lit("?"), _escaped(t["role"], in_name)))
        header = F.concat(F.lit(template.turn_start), name, F.lit(template.name_end))
        body = _escaped(t["text"], in_text)
        return F.array(*(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in (
            (header, F.lit(False)), (body, t["role"].isin(*template.trained)), (F.lit(template.turn_end), F.lit(False)))))

    def step(at: Column, s: Column) -> Column:
        end = at["next"] + F.length(s["text"])
        span = F.array(F.struct(at["next"].alias("start"), end.alias("end"))).cast(SPANS)
        return F.struct(end.alias("next"), F.when(s["loss"], F.concat(at["spans"], span)).otherwise(at["spans"]).alias("spans"))

    parts = chats.select("id", (last != "!").alias("valid"), F.flatten(F.transform("turns", segments)).alias("segments"))
    start = F.struct(F.lit(0).alias("next"), F.array().cast(SPANS).alias("spans"))
    return parts.select(
        F.col("id").alias(conv_id), "valid", "segments",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        folded(F.col("segments"), start, step, "spans").alias("loss_spans"),
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns, as structs of role and text, read back from formatted text."""
    pieces = F.split(formatted, r"\Q" + template.turn_end + r"\E", -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    names = [(shown, role) for role, shown in template.names]

    def read(piece: Column) -> Column:
        colon = F.position(F.lit(template.name_end), piece)
        name = F.substring(piece, F.lit(len(template.turn_start) + 1), colon - 1 - len(template.turn_start))
        body = F.substring(piece, colon + len(template.name_end), F.length(piece))
        other = _unescaped(F.substring(name, 2, 1 << 30), template.escapes)
        return F.struct(_mapped(name, names, other).alias("role"), _unescaped(body, template.escapes[:3]).alias("text"))

    return F.transform(pieces, read)


def loss_text(formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped, read back from formatted text."""
    return F.array_join(F.transform(loss_spans, lambda s: _unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]), template.escapes[:3])), "")


def chat_digests(chats: DataFrame, template: ChatTemplate = ChatTemplate(), conv_id: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what formatted conversations hold, to compare them with their source."""
    read = chats.select(conv_id, "valid", "formatted", read_turns(F.col("formatted"), template).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans"), template).alias("loss"))
    return read.select(
        conv_id, F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid",
    )
