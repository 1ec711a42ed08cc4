"""Scanning texts for licence statements with ordered signature rules, in SQL expressions only.

A text is split into words once. Only the rules whose keyword is among them are run, so most texts
meet no rule at all. Where detections overlap, one that lies inside another gives way to it, and
otherwise the rule with the higher priority wins. No row is shuffled.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    map_keys,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zeroifnull,
)

from fleetsite.llm.frames import with_struct_fields
from fleetsite.llm.license_rules import RULES, LicenseRule

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULES_BY_KEYWORD_SCHEMA = (
    "MAP<STRING, ARRAY<STRUCT<label STRING, priority INT, rule INT, pattern STRING>>>"
)
# Rules run on the words as " 0:first 1:second", so that a match carries its own position.
_NUMBERED = r"(?: \d+:)"


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES, text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words``, all ``matches``, the ``detections`` that prevail, ``licenses`` and ``score``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A match has the
    ``start`` and exclusive ``end`` of its words, and its rule's ``label``, ``priority`` and place
    (``rule``). Between matches on the same words the higher priority wins, then the earlier rule.
    ``licenses`` are the detections' distinct labels, sorted, and ``score`` is their highest priority
    over 100. A null or empty text has no words and scores 0. The work is linear in a text's length.
    """
    whole = coalesce(col(text), lit(""))
    lowered = translate(whole, string.ascii_uppercase, string.ascii_lowercase)

    def scan(words: Column) -> Column:
        return _let(
            _match_rules(words, rules), lambda matches: _build_report(words, matches)
        )

    return with_struct_fields(
        docs, _let(array_remove(split(lowered, _SEPARATORS), ""), scan)
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often lambdas inside ``use`` refer to it."""
    return transform(array(value), use)[0]


def _match_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    by_keyword: dict[str, list[dict]] = {}
    for place, rule in enumerate(rules):
        pattern = f"{_NUMBERED}(?:{rule.pattern.replace(' ', _NUMBERED)})(?![^ ])"
        entry = {
            "label": rule.label,
            "priority": rule.priority,
            "rule": place,
            "pattern": pattern,
        }
        for keyword in rule.keywords:
            by_keyword.setdefault(keyword, []).append(entry)
    table = from_json(lit(json.dumps(by_keyword)), _RULES_BY_KEYWORD_SCHEMA)

    def as_match(rule: Column, found: Column) -> Column:
        start = substring_index(found, ":", 1).cast("long")
        end = start + regexp_count(found, lit(" "))
        return struct(
            start.alias("start"),
            end.alias("end"),
            *[rule[name].alias(name) for name in ("label", "priority", "rule")],
        )

    def run(keywords: Column) -> Column:
        gated = array_distinct(
            flatten(transform(keywords, lambda keyword: table[keyword]))
        )
        numbered = transform(
            words, lambda word, place: concat(lit(" "), place, lit(":"), word)
        )

        def search(line: Column, rule: Column) -> Column:
            return transform(
                regexp_extract_all(line, rule["pattern"], 0),
                lambda found: as_match(rule, found),
            )

        return _let(
            when(size(keywords) > 0, array_join(numbered, "")),
            lambda line: flatten(transform(gated, lambda rule: search(line, rule))),
        )

    return _let(array_intersect(words, map_keys(table)), run)


def _build_report(words: Column, matches: Column) -> Column:
    def with_detections(detections: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            sort_array(matches).alias("matches"),
            detections.alias("detections"),
            sort_array(array_distinct(detections["label"])).alias("licenses"),
            (zeroifnull(array_max(detections["priority"])) / 100).alias("score"),
        )

    return _let(_let(_longest_per_start(matches), _resolve_overlaps), with_detections)


def _precedence(match: Column) -> Column:
    return struct(
        (-match["priority"]).alias("rank"),
        match["rule"].alias("rule"),
        match["start"].alias("start"),
    )


def _longest_per_start(matches: Column) -> Column:
    """In order of start, the one match at each start that contains all others there."""

    def keyed(match: Column) -> Column:
        return struct(
            match["start"], -match["end"], _precedence(match), match.alias("match")
        )

    def firsts(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda match, place: ~match["start"].eqNullSafe(
                get(ordered, place - 1)["start"]
            ),
        )

    return _let(sort_array(transform(matches, keyed))["match"], firsts)


def _resolve_overlaps(matches: Column) -> Column:
    """The matches that no other contains or overlaps with precedence.

    Starts are distinct and ordered, so a rival is no more places away than the longest match has words.
    """

    def inside(inner: Column, outer: Column) -> Column:
        return (outer["start"] < inner["start"]) & (inner["end"] <= outer["end"])

    def beats(rival: Column, match: Column) -> Column:
        overlap = (rival["start"] < match["end"]) & (match["start"] < rival["end"])
        return inside(match, rival) | (
            overlap & ~inside(rival, match) & (_precedence(rival) < _precedence(match))
        )

    def within(reach: Column) -> Column:
        def prevails(match: Column, place: Column) -> Column:
            rivals = F.slice(
                matches, greatest(place - reach, lit(0)) + 1, 2 * reach + 1
            )
            return ~exists(rivals, lambda rival: beats(rival, match))

        return F.filter(matches, prevails)

    return _let(
        array_max(transform(matches, lambda match: match["end"] - match["start"])).cast(
            "int"
        ),
        within,
    )
