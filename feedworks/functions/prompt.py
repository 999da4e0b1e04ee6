"""The labelling prompt and the model request body, built with column expressions.

The prompt asks for five ';'-separated labels in a fixed order and places the
post text, unchanged, between two fence lines. The instructions are a
constant, so the optimizer folds them once; only the text varies per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.schemas import (
    APPROPRIATENESS_LABELS,
    CATEGORY_LABELS,
    DEFAULT_MODEL,
    SARCASM_LABELS,
    SENTIMENT_LABELS,
)

FENCE = "---"


def instructions() -> str:
    """The labelling instructions that precede the post text."""
    facets = [
        ("sentiment", " | ".join(SENTIMENT_LABELS)),
        ("language", "the upper-case two- or three-letter code of the post's language, or UNKNOWN"),
        ("sarcasm", " | ".join(SARCASM_LABELS)),
        ("category", " | ".join(CATEGORY_LABELS)),
        ("appropriateness", "APPROPRIATE if a newspaper could print the post as it stands, INAPPROPRIATE if not"),
    ]
    lines = [
        "Label the social media post between the two fence lines on five facets.",
        "Answer with exactly five labels separated by ';' in this order, with no other text:",
    ]
    lines += [f"{i}. {name}: {vocab}" for i, (name, vocab) in enumerate(facets, 1)]
    lines += [
        "Write labels in upper case and add no spaces around the separators.",
        f"Example: \"Der Zug kommt heute um neun.\" -> NEUTRAL;DE;NO SARCASM;TRAVEL;{APPROPRIATENESS_LABELS[0]}",
        f"Example: \"Great, the update deleted my files again.\" -> NEGATIVE;EN;HAS SARCASM;TECHNOLOGY;{APPROPRIATENESS_LABELS[0]}",
    ]
    return "\n".join(lines)


def build_prompt(text: Column) -> Column:
    """Instructions, a fence line, the text exactly once, a closing fence line."""
    return F.concat(F.lit(instructions() + "\n" + FENCE + "\n"), text, F.lit("\n" + FENCE + "\n"))


def request_body(prompt: Column, model: str = DEFAULT_MODEL) -> Column:
    """The generate request ``{model, prompt, stream: false}`` as JSON text."""
    return F.to_json(F.struct(F.lit(model).alias("model"), prompt.alias("prompt"), F.lit(False).alias("stream")))


def fenced_text(prompt: str) -> str | None:
    """The text between the first opening fence and the last closing fence of a prompt."""
    opening = "\n" + FENCE + "\n"
    start = prompt.find(opening)
    end = prompt.rfind(opening)
    if start < 0 or end <= start:
        return None
    return prompt[start + len(opening):end]
