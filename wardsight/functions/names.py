"""Column expressions for standardizing hospital names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    create_map,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

Replacements = tuple[tuple[str, str], ...]

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


@dataclass(frozen=True)
class NameRules:
    """Spelling rules, as (old, new) pairs applied in order to title-cased names."""

    # Substring replacements, applied anywhere in the name.
    terms: Replacements = (
        ("Hôpital", "Hospital"),
        ("Clinique", "Clinic"),
        ("Health Center", "Health Centre"),
    )
    # Exact-match replacements of the full name, applied after ``terms``.
    corrections: Replacements = (("St Pierre Hospital", "St. Pierre Hospital"),)


DEFAULT_RULES = NameRules()


def strip_whitespace(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` strips only ASCII spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters: ``O'Vel-Tarn``, not ``initcap``'s ``O'vel-tarn``."""
    segments = regexp_extract_all(
        text, lit(f"[{_CASED_CHARS}]++[^{_CASED_CHARS}]*+|[^{_CASED_CHARS}]++"), 0
    )
    return array_join(transform(segments, initcap), "")


def replace_terms(text: Column, terms: Replacements) -> Column:
    """Apply literal, case-sensitive substring replacements in order."""
    for old, new in terms:
        text = replace(text, lit(old), lit(new))
    return text


def correct_values(text: Column, corrections: Replacements) -> Column:
    """Replace exact matches and leave all other values unchanged."""
    if not corrections:
        return text
    correction_map = create_map(*(lit(name) for pair in corrections for name in pair))
    # Binding the text to a lambda variable evaluates it once instead of twice.
    return transform(array(text), lambda name: coalesce(correction_map[name], name))[0]


def clean_name(name: Column, rules: NameRules = DEFAULT_RULES) -> Column:
    """Trim, title-case and apply spelling rules. Null stays null and a blank name becomes empty."""
    title_cased = title_case(strip_whitespace(name))
    return correct_values(replace_terms(title_cased, rules.terms), rules.corrections)
