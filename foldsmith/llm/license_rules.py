"""Signature rules for license detection, loaded from `license_rules.txt`."""

from __future__ import annotations

import re
from importlib import resources
from typing import NamedTuple

# Maps each rule kind to its (priority, match confidence).
_RULE_KINDS = {
    "deny": (6, 0.0),
    "tag": (5, 1.0),
    "link": (4, 0.95),
    "text": (3, 0.95),
    "name": (2, 0.9),
    "hint": (1, 0.6),
}


class Rule(NamedTuple):
    """A regex rule matched against lowercase words separated by single spaces.

    It runs only on texts in which a word starts with one of its `keywords`. A rule without a label
    identifies no license and only suppresses overlapping detections.
    """

    label: str | None
    pattern: str
    keywords: tuple[str, ...]
    priority: int
    confidence: float


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse rules in the format documented in the header of `license_rules.txt`."""
    rules, phrases, keywords = [], {}, ()

    def expand_phrases(pattern: str) -> str:
        return re.sub(r"<(\w+)>", lambda match: f"(?:{phrases[match[1]]})", pattern)

    for line in map(str.strip, rules_text.splitlines()):
        if not line or line.startswith("#"):
            continue
        kind, rest = line.split(maxsplit=1)
        if kind == "keywords":
            keywords = tuple(keyword.replace("$", " ") for keyword in rest.split(", "))
        elif kind == "phrase":
            name, pattern = rest.split(maxsplit=1)
            phrases[name] = expand_phrases(pattern)
        else:
            label, pattern = rest.split(maxsplit=1)
            label = None if label == "-" else label
            rules.append(
                Rule(label, expand_phrases(pattern), keywords, *_RULE_KINDS[kind])
            )
    return rules


# The simplest and most common notices. They come first in `RULES` and are reported separately.
BASE_RULES = (
    Rule("mit", "under the mit license", ("mit licen",), *_RULE_KINDS["name"]),
    Rule("apache-2", "apache license version 2", ("apache",), *_RULE_KINDS["name"]),
    Rule("cc-by-nc", "cc by nc", ("cc by",), *_RULE_KINDS["name"]),
)
RULES = (
    *BASE_RULES,
    *parse_rules(
        (resources.files(__package__) / "license_rules.txt").read_text(encoding="utf-8")
    ),
)
