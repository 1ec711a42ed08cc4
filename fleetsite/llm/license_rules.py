"""Signature rules for the license scanner, loaded from a plain-text table that is easy to extend."""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources

# Macros that rule patterns can reference as <NAME>.
_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "LICENSED": "(?:licen[cs]ed|released|distributed|available|published|provided)",
    "VERSION": "(?:version |ver |v ?)?",
    "V": "(?: version | ver | v | ?v?)",
    "LATER": "or (?:at your option )?(?:any )?later(?: version)?",
    "BY_THE_FSF": "as published by the free software foundation (?:either )?",
    "CC": "(?:cc|creative commons)",
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
    "CC_VERSION": "(?: [1-4] [05])?",
    "WORD": r"\S+",
}


@dataclass(frozen=True)
class LicenseRule:
    """A regular expression that assigns a license ``label`` to lowercase, single-spaced text.

    The rule only runs on texts containing one of its ``keywords`` as a whole word, so every match must
    include a keyword. ``priority`` (0 to 100) is the confidence that a match identifies the license.
    """

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(rules_text: str) -> list[LicenseRule]:
    """Parse one rule per line: label, priority, comma-separated keywords and pattern. ``#`` starts a comment line."""
    rules = []
    for line in rules_text.splitlines():
        if line.strip() and not line.startswith("#"):
            label, priority, keywords, pattern = line.split(maxsplit=3)
            for name, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(f"<{name}>", expansion)
            rules.append(
                LicenseRule(label, int(priority), tuple(keywords.split(",")), pattern)
            )
    return rules


# The three most basic license statements. They come first so that callers can identify their matches by rule index.
BASE_RULES = [
    LicenseRule("cc-by", 60, ("cc",), "cc by"),
    LicenseRule("gpl", 60, ("general",), "general public license"),
    LicenseRule("reserved", 70, ("reserved",), "all rights reserved"),
]
RULES = BASE_RULES + parse_rules(
    resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
)
