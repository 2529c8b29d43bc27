"""Brute-force reference implementations that share no code with the operators under test."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from xxhash import xxh64_intdigest

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))


def runs(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = runs(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    ]
    return int("".join(bits) or "0", 2)


def near_pairs(fingerprints: set[int], max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    """Map each ID to its component's minimum ID, linking fingerprints within Hamming distance 2."""
    min_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    pairs = near_pairs(set(min_ids), 2)
    while any(min_ids[a] != min_ids[b] for a, b in pairs):
        for a, b in pairs:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return {doc_id: min_ids[value] for doc_id, value in fingerprints.items()}


def find_high_confidence_secrets(text: str | None) -> list[tuple[str, int, int]]:
    detectors = [
        (
            "assign",
            re.compile(_SECRET_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
            2,
            8,
        ),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def measure_contamination(
    texts: list[str | None], benchmark_items: list[tuple]
) -> list[tuple[int, int, list]]:
    """Return each text's word count, contaminated word count and matching benchmark item IDs."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in runs(words, min(10, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start, ngram in enumerate(runs(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def find_duplicate_ngram_starts(
    texts: dict[int, str | None], size: int
) -> dict[int, list[int]]:
    """Return each document's start offsets of n-grams that also occur in a lower-ID document."""
    first_doc_ids = {}
    duplicate_starts = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        for start, ngram in enumerate(runs(split_words(text), size)):
            if first_doc_ids.setdefault(ngram, doc_id) != doc_id:
                duplicate_starts[doc_id].append(start)
    return duplicate_starts


def jaccard(left_words: list[str], right_words: list[str]) -> float:
    a = set(runs(left_words, 5))
    b = set(runs(right_words, 5))
    return len(a & b) / len(a | b)
