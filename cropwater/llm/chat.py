"""Conversations rendered by a chat template, with each turn's place found from outside the template."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

SPAN = "struct<start: int, end: int>"
FORMATTED = f"struct<formatted: string, turns: array<{SPAN}>, loss: array<{SPAN}>, rewritten: boolean>"


def escape(text: str) -> str:
    """Put one more backslash into whatever could be read as a turn mark; other text stays as it is."""
    return re.sub(r"<(?=\\*/?turn)", r"<\\", text) if "turn" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*/?turn)", "<", text)


def turn_template(turns: list[Turn]) -> str:
    """``<turn role>``, a line end, the escaped text and ``</turn>`` for each turn."""
    roles = {role: quote(role) for role in {role for role, _ in turns}}
    return "".join([f"<turn {roles[role]}>\n{escape(text)}</turn>\n" for role, text in turns])


def read_turns(formatted: str) -> list[Turn]:
    """The inverse of ``turn_template``."""
    return [(unquote(role), unescape(text)) for role, text in re.findall(r"<turn ([^>]*)>\n(.*?)</turn>\n", formatted, re.S)]


def common_length(a: str, b: str) -> int:
    return len(os.path.commonprefix([a, b]))


def render(turns: list[Turn], template: Template = turn_template, loss_roles: tuple[str, ...] = ("assistant",)) -> dict:
    """Render a conversation turn by turn and locate every turn in the result.

    The template is a black box.  A turn's span is what its rendering adds to
    the rendering of the turns before it.  If an earlier part changes instead,
    the template rewrites history: ``rewritten`` is true and no spans are given,
    since a mask over them would cover other text.  The text of a turn to be
    learned lies where two renderings with different one-letter texts differ.
    """
    before, spans, loss = template([]), [], []
    for n, (role, text) in enumerate(turns):
        after = template(turns[: n + 1])
        if not after.startswith(before):
            return {"formatted": template(turns), "turns": [], "loss": [], "rewritten": True}
        spans.append({"start": len(before), "end": len(after)})
        if role in loss_roles:
            probes = [template([*turns[:n], (role, letter)]) for letter in "ab"]
            # What both share with the turns before needs no second look.
            known = len(before) if all(probe.startswith(before) for probe in probes) else 0
            start = known + common_length(probes[0][known:], probes[1][known:])
            loss.append({"start": start, "end": len(after) - (len(probes[0]) - start - 1)})
        before = after
    return {"formatted": before, "turns": spans, "loss": loss, "rewritten": False}


def format_conversations(conversations: DataFrame, template: Template = turn_template) -> DataFrame:
    """One formatted text per conversation, with turn spans and loss mask.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role``,
    ``text``.  Turns are ordered by ``turn``, ties by role and text; repeated
    rows are turns of their own.  Null roles and texts count as empty, rows
    without a ``conv_id`` form one conversation, an empty table gives an empty
    result.  Returns ``conv_id``, ``formatted``, ``turns`` and ``loss`` (spans
    in characters) and ``rewritten``.  A conversation is rendered as a whole,
    so its turns come together in one task.
    """

    @F.pandas_udf(FORMATTED)
    def formatted(conversations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([render([(t["role"] or "", t["text"] or "") for t in turns], template) for turns in conversations],
                            columns=["formatted", "turns", "loss", "rewritten"])

    return (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
            .select("conv_id", formatted("rows").alias("f")).select("conv_id", "f.*"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum them up, to compare them with their source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line end,
    text, line end of every turn), ``loss_chars`` and ``loss_sha256`` (over all
    text under the loss mask, unescaped) and ``formatted_chars``.
    """

    @F.pandas_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>")
    def digest(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss):
            turns = read_turns(text)
            learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), sha256(whole), len(learned), sha256(learned), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (format_conversations(conversations).select("conv_id", digest("formatted", "loss").alias("d"))
            .select("conv_id", "d.*"))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
