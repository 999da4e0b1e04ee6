"""Column functions that read the language model's reply and its five labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.json import json_string, parse_json_object
from feedworks.schemas import (
    APPROPRIATENESS_LABELS,
    CATEGORY_LABELS,
    LANGUAGE_LABEL_PATTERN,
    REASONING_END,
    SARCASM_ALIASES,
    SARCASM_LABELS,
    SENTIMENT_LABELS,
)

# Leading and trailing white space, by Unicode rules.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def clean_response(body: Column) -> Column:
    """The model's answer in a reply body, upper-cased; null when the body is unusable.

    The body must be a JSON object whose ``response`` is a string. The answer is
    what follows the last reasoning end marker (the whole response without one),
    upper-cased by full Unicode rules and not trimmed.
    """
    response = json_string(parse_json_object(body), "response")
    return F.upper(F.substring_index(response, REASONING_END, -1))


def trimmed(text: Column) -> Column:
    """The text without white space at its ends, by Unicode rules."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def answer_fields(answer: Column) -> Column:
    """The answer split on ';' into fields, each trimmed and upper-cased."""
    return F.transform(F.split(answer, ";", -1), lambda f: F.upper(trimmed(f)))


def _field(fields: Column, index: int) -> Column:
    return F.get(fields, index)


def sentiment_label(fields: Column) -> Column:
    f = _field(fields, 0)
    return F.when(f.isin(SENTIMENT_LABELS), f)


def language_label(fields: Column) -> Column:
    f = _field(fields, 1)
    return F.when(f.rlike(LANGUAGE_LABEL_PATTERN), f)


def sarcasm_label(fields: Column) -> Column:
    f = _field(fields, 2)
    canonical = F.coalesce(
        F.when(f.isin(SARCASM_LABELS), f),
        *[F.when(f == alias, F.lit(label)) for alias, label in SARCASM_ALIASES.items()],
    )
    return canonical


def category_label(fields: Column) -> Column:
    f = _field(fields, 3)
    return F.when(f.isin(CATEGORY_LABELS), f)


def appropriateness_label(fields: Column) -> Column:
    f = _field(fields, 4)
    return F.when(f.isin(APPROPRIATENESS_LABELS), f)


FACET_LABELS = {
    "label_sentiment": sentiment_label,
    "label_language": language_label,
    "label_sarcasm": sarcasm_label,
    "label_category": category_label,
    "label_appropriateness": appropriateness_label,
}


def parse_labels(answer: Column) -> Column:
    """A struct of the five validated labels and a ``well_formed`` flag.

    An invalid or absent label is null, which differs from the model answering
    UNKNOWN. ``well_formed`` holds only for exactly five fields, all valid.
    """
    fields = answer_fields(answer)
    labels = {name: fn(fields) for name, fn in FACET_LABELS.items()}
    all_valid = F.lit(True)
    for label in labels.values():
        all_valid = all_valid & label.isNotNull()
    well_formed = F.coalesce((F.size(fields) == 5) & all_valid, F.lit(False))
    return F.struct(*[c.alias(n) for n, c in labels.items()], well_formed.alias("well_formed"))


def is_well_formed(answer: Column) -> Column:
    return parse_labels(answer).getField("well_formed")
