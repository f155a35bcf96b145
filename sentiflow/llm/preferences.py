"""Preference pairs of conversations as a shared prompt and two masked completions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What stands before and after a turn's text; ``{role}`` is its role."""

    before: str = "<|{role}|>\n"
    after: str = "<|end|>\n"
    #: The role whose turns bear loss.
    learned: str = "assistant"


def collect_turns(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``, an array of (``role``, ``text``) by turn number.

    Repeated rows count once.  Turns with the same number are ordered by role
    and text.  Rows without ``conv_id`` belong to no conversation and are left out.
    """
    rows = conversations.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _render(turns: Column, template: Template) -> Column:
    before = F.lit(template.before)
    return F.transform(turns, lambda t: F.concat(
        F.replace(before, F.lit("{role}"), F.coalesce(t["role"], F.lit(""))), F.coalesce(t["text"], F.lit("")), F.lit(template.after)))


def _learned_spans(turns: Column, template: Template) -> Column:
    """Start and length, in characters of the rendered turns, of the texts that bear loss with their end mark."""
    role = lambda t: F.coalesce(t["role"], F.lit(""))
    head = lambda t: F.length(F.replace(F.lit(template.before), F.lit("{role}"), role(t)))
    body = lambda t: F.length(F.coalesce(t["text"], F.lit(""))) + len(template.after)
    none = F.array().cast("array<struct<start:int,length:int>>")
    add = lambda seen, t: F.struct(
        (seen["at"] + head(t) + body(t)).alias("at"),
        F.when(role(t) == template.learned, F.concat(seen["spans"], F.array(F.struct(
            (seen["at"] + head(t)).alias("start"), body(t).alias("length"))))).otherwise(seen["spans"]).alias("spans"))
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]


def format_preferences(pairs: DataFrame, template: Template | None = None) -> DataFrame:
    """Render each pair's longest common prefix of turns once, and what follows it in either conversation.

    ``pairs`` needs ``pair_id`` and ``chosen`` and ``rejected``, arrays of
    (``role``, ``text``); other columns are ignored.  Returns one row per pair:

    - ``pair_id`` and ``common_turns``, the number of turns in the prefix;
    - ``prompt``, ``chosen`` and ``rejected``: rendered texts; prompt + chosen is the chosen conversation;
    - ``chosen_loss`` and ``rejected_loss``: (``start``, ``length``) of the parts of a completion that bear loss.

    The prompt bears none.  Null conversations count as empty, null roles and
    texts as equal to each other and rendered as empty.  Equal conversations
    give empty completions.
    """
    template = template or Template()
    turns = [F.coalesce(F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))),
                        F.array().cast("array<struct<role:string,text:string>>")).alias(c) for c in ("chosen", "rejected")]
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differs = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | ~F.get("chosen", i).eqNullSafe(F.get("rejected", i)))
    split = pairs.select("pair_id", *turns).withColumn("common_turns", differs[0])
    rest = {c: F.slice(c, F.col("common_turns") + 1, F.size(c)) for c in ("chosen", "rejected")}
    split = split.select("pair_id", "common_turns", F.slice("chosen", 1, F.col("common_turns")).alias("prompt"),
                         *(turns.alias(c) for c, turns in rest.items()))
    return split.select(
        "pair_id", "common_turns", *(F.array_join(_render(F.col(c), template), "").alias(c) for c in ("prompt", "chosen", "rejected")),
        *(_learned_spans(F.col(c), template).alias(f"{c}_loss") for c in ("chosen", "rejected")))
