"""Format preference pairs as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.llm.batches import RaggedArray
from duetlens.llm.frames import valid_text
from duetlens.llm.tokenizing import Encoder, Vocabulary
from duetlens.operators.joins import null_safe_join

_SIDES = ("chosen", "rejected")
_PAIRS_PER_SLICE = 1024
_MAX_TURN_SENTINEL = (1 << 63) - 1
_PAIR_SCHEMA = "conv_id long, part long, is_trainable boolean, " + ", ".join(
    f"{name}_turns long, {name} string, {name}_ids array<int>"
    + (f", {name}_mask array<boolean>" * (name in _SIDES))
    for name in ("prompt", *_SIDES)
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn as header, text and footer. Defaults to ChatML."""

    header: str = "<|im_start|>{role}\n"
    footer: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build one preference pair per ``conv_id`` from two tables of ``(conv_id, turn, role, text)``.

    Both tables must use the same turn numbering. Their longest common prefix of turns is rendered once, as
    ``prompt``, and the remaining turns become ``chosen`` and ``rejected``. Each of the three has a turn count
    (``_turns``) and token ids (``_ids``). A completion's loss mask (``_mask``) is true for the text and footer
    tokens of the trained role's turns. Headers and texts are tokenized separately, so no token crosses a mask
    boundary. ``is_trainable`` is true if both completions contain a turn by the trained role, which excludes
    identical and one-sided conversations.

    The turn at which the sides diverge is found by aggregation. Each row collects at most ``turns_per_part`` turn
    numbers. Longer conversations continue in rows with ``part`` 1, 2, ..., to be concatenated column by column.

    Null text is treated as empty, a null role becomes ``unknown``, and null turn numbers sort last. Rows are
    deduplicated, and distinct messages with the same turn number are ordered by role and text. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored.
    """
    vocabulary = Vocabulary(chosen.sparkSession, tokenizer_path)
    messages = (
        _normalize_messages(chosen, "chosen")
        .union(_normalize_messages(rejected, "rejected"))
        .groupBy("conv_id", "turn", "role", "text")
        .agg(*(F.bool_or(F.col("side") == side).alias(side) for side in _SIDES))
        .withColumn("place", F.coalesce("turn", F.lit(_MAX_TURN_SENTINEL)))
    )
    position = F.col("place")
    is_trained = F.col("role") == template.trained_role
    divergence = F.min(F.when(F.col("chosen") != F.col("rejected"), position))
    chosen_trainable, rejected_trainable = (
        F.max(F.when(F.col(side) & is_trained, position)) >= divergence
        for side in _SIDES
    )
    conversation_stats = messages.groupBy("conv_id").agg(
        divergence.alias("fork"),
        F.coalesce(chosen_trainable & rejected_trainable, F.lit(False)).alias(
            "is_trainable"
        ),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
    )

    in_prompt = F.col("fork").isNull() | (position < F.col("fork"))
    section_flags = [
        in_prompt.alias("prompt"),
        *((F.col(side) & ~in_prompt).alias(side) for side in _SIDES),
    ]
    part = F.floor(
        (F.coalesce("turn", "last_turn").cast("double") - F.col("first_turn"))
        / turns_per_part
    )
    pairs = (
        null_safe_join(messages, conversation_stats, ["conv_id"])
        .groupBy("conv_id", F.coalesce(part, F.lit(0)).alias("part"), "is_trainable")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "role", "text", *section_flags))
            ).alias("messages")
        )
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = None
        for batch in batches:
            encoders = encoders or (
                vocabulary.encoder(),
                vocabulary.encoder(match_special_tokens=False),
            )
            for start in range(0, len(batch), _PAIRS_PER_SLICE):
                yield _render_pairs(
                    batch.slice(start, _PAIRS_PER_SLICE), template, *encoders
                )

    return pairs.mapInArrow(render_batches, _PAIR_SCHEMA)


def _normalize_messages(turns: DataFrame, side: str) -> DataFrame:
    return turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.when(F.col("role").isNull(), "unknown")
        .otherwise(valid_text("role"))
        .alias("role"),
        valid_text(),
        F.lit(side).alias("side"),
    )


def _render_pairs(
    pairs: pa.RecordBatch,
    template: ChatTemplate,
    markup_encoder: Encoder,
    text_encoder: Encoder,
) -> pa.RecordBatch:
    """Render and tokenize a batch of preference pairs.

    Only template markup can produce special tokens, so message text cannot inject a new turn.
    """
    columns = {name: pairs[name] for name in ("conv_id", "part", "is_trainable")}
    messages = pairs["messages"].flatten()
    pair_idx = pairs["messages"].value_parent_indices().to_numpy()
    for section in ("prompt", *_SIDES):
        in_section = messages.field(section).to_numpy(zero_copy_only=False)
        roles, texts = messages.field("role").filter(
            in_section
        ).to_pylist(), messages.field("text").filter(in_section)
        headers = pa.array(
            [template.header.replace("{role}", role) for role in roles], texts.type
        )
        footers = pa.array([template.footer] * len(roles), texts.type)
        turn_bounds = np.searchsorted(pair_idx[in_section], np.arange(len(pairs) + 1))

        rendered = _interleave(
            [RaggedArray.of_binary(strings) for strings in (headers, texts, footers)]
        )
        ids = _interleave(
            [
                markup_encoder.encode(headers),
                text_encoder.encode(texts),
                markup_encoder.encode(footers),
            ]
        )
        columns[f"{section}_turns"] = np.diff(turn_bounds)
        columns[section] = (
            RaggedArray(rendered.values, rendered.bounds[3 * turn_bounds])
            .to_binary()
            .cast(pa.string())
        )
        columns[f"{section}_ids"] = RaggedArray(
            ids.values.astype(np.int32), ids.bounds[3 * turn_bounds]
        ).to_lists()
        if section in _SIDES:
            is_trained = np.outer(
                [role == template.trained_role for role in roles], [False, True, True]
            )
            loss_mask = np.repeat(is_trained.astype(bool).reshape(-1), ids.sizes)
            columns[f"{section}_mask"] = RaggedArray(
                loss_mask, ids.bounds[3 * turn_bounds]
            ).to_lists()
    return pa.record_batch(columns)


def _interleave(parts: list[RaggedArray]) -> RaggedArray:
    """Interleave ragged arrays: the first list of each, then the second of each, and so on."""
    order = (
        np.arange(len(parts) * len(parts[0].sizes))
        .reshape(len(parts), -1)
        .T.reshape(-1)
    )
    return RaggedArray.of_binary(
        pa.concat_arrays([part.to_binary() for part in parts]).take(order),
        parts[0].values.dtype,
    )
