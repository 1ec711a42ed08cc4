"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def text_duplicates(texts: dict[int, str | None], width: int) -> list[tuple]:
    sets = {key: shingles(text, width) for key, text in texts.items()}
    inverted_index = defaultdict(list)
    for key, shingle_set in sets.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(key)
    overlaps = Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)
    ]
    return [
        (key, len(sets[key]), root, key == root)
        for key, root in lowest_reachable(sets, edges).items()
    ]


def find_vector_duplicates(
    vectors: dict[int, list[float] | None], threshold: float = 0.95
) -> list[tuple]:
    keys_by_dimension, edges = defaultdict(list), []
    for key, vector in vectors.items():
        if (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        ):
            keys_by_dimension[len(vector)].append(key)
    for keys in keys_by_dimension.values():
        matrix = np.array([vectors[key] for key in keys])
        norms = np.linalg.norm(matrix, axis=1)
        adjacency = np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
        edges += [(keys[i], keys[j]) for i, j in np.argwhere(adjacency)]
    degrees = Counter(key for edge in edges for key in edge)
    return [
        (key, degrees[key], root, key == root)
        for key, root in lowest_reachable(vectors, edges).items()
    ]


def find_strict_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def luhn(values: list[int]) -> bool:
        return (
            sum(values[::-2])
            + sum(sum(divmod(2 * value, 10)) for value in values[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(digits(match)) <= 19 and luhn(digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def match_license_phrases(text: str | None) -> tuple:
    """Return the word count and the count, first offset, last offset and labels of base phrase matches."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )
    phrases = {
        "cc-by": ["cc", "by"],
        "gpl": ["general", "public", "license"],
        "reserved": ["all", "rights", "reserved"],
    }
    matches = [
        (start, label)
        for label, phrase in phrases.items()
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def match_url_rule(
    url: str | None, rules: Iterable[str]
) -> tuple[str, str, str | None]:
    """Return the URL's host, path and longest matching rule."""
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host = host.translate(_ASCII_LOWERCASE_TABLE)
    path = slash + rest
    labels = host.split(".")
    suffixes = [".".join(labels[start:]) + path for start in range(len(labels))]
    return (
        host,
        path,
        max(
            (rule for rule in rules for s in suffixes if s.startswith(rule)),
            key=len,
            default=None,
        ),
    )
