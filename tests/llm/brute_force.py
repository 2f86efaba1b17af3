"""Brute-force reference implementations of the operators, in plain Python without indexes."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import numpy as np

from tallyhouse.llm.support.words import WORD_PATTERN


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def sliding_windows(words: list[str], window_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def lower(text: str) -> str:
    return text.encode().lower().decode()


def find_connected_components(ids, edges) -> dict:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for root in sorted(ids):
        frontier = {root} - components.keys()
        while frontier:
            components |= dict.fromkeys(frontier, root)
            frontier = {
                n for node in frontier for n in neighbours[node] if n not in components
            }
    return components


def shingle_set(text: str | None, shingle_size: int) -> set:
    words = split_words(lower(text or ""))
    return (
        set(sliding_windows(words, min(shingle_size, len(words)))) if words else set()
    )


def expected_near_duplicate_rows(
    texts: dict, shingle_size: int, threshold: str
) -> list[tuple]:
    shingles = {
        id_: set(map(hash, shingle_set(text, shingle_size)))
        for id_, text in texts.items()
    }
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if 0 < numerator * max(len(a), len(b)) <= denominator * min(len(a), len(b))
        and denominator * (overlap := len(a & b))
        >= numerator * (len(a) + len(b) - overlap)
    ]
    components = find_connected_components(texts, edges)
    return [
        (id_, len(shingles[id_]), components[id_], components[id_] == id_)
        for id_ in texts
    ]


def find_repeated_positions(texts: dict, window_size: int) -> dict:
    """Map each ID to the word positions covered by an n-gram seen earlier in the corpus."""
    seen, repeated_positions = set(), {}
    for id_ in sorted(texts):
        repeated_positions[id_] = set()
        for start, ngram in enumerate(
            sliding_windows(split_words(texts[id_]), window_size)
        ):
            if ngram in seen:
                repeated_positions[id_].update(range(start, start + window_size))
            seen.add(ngram)
    return repeated_positions


def compute_quality_metrics(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = sliding_windows(words, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(bool(re.search(r"[A-Za-z]|[^\x00-\x7F]", word)) for word in words),
        len(re.findall("[A-Z]", text)),
    )


def expected_embedding_rows(rows: list[tuple], threshold: float) -> list[tuple]:
    groups, edges = defaultdict(dict), []
    for id_, vector, label in rows:
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            groups[label, len(values)][id_] = values / np.linalg.norm(values)
    for group in groups.values():
        ids = np.array(list(group))
        vectors = np.array(list(group.values()))
        edges.extend(
            ids[np.argwhere(np.triu(vectors @ vectors.T >= threshold, 1))].tolist()
        )
    degrees = Counter(id_ for edge in edges for id_ in edge)
    components = find_connected_components([row[0] for row in rows], edges)
    return [
        (id_, degrees[id_], components[id_], components[id_] == id_)
        for id_, _, _ in rows
    ]


def classify_url(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower(host), slash + path
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def compute_source_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (budget - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        targets = {
            source: weight * budget_per_weight for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def compute_conversation_digests(turns: list[tuple]) -> tuple:
    """Compute the digests of one conversation from its ordered (role, text) turns."""
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    return len(turns), digest(transcript), len(assistant_text), digest(assistant_text)
