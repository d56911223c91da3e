"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
from collections import Counter
from itertools import combinations
from math import log10

from tests.llm.support import Row

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
START, END = " start", " end"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def windows(words: list[str], width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def shingles(words: list[str], width: int) -> set[tuple]:
    return set(windows(words, min(width, len(words)))) if words else set()


def by_id(row: Row) -> tuple:
    return row[0] is None, row[0] or 0


def near_duplicate_groups(
    rows: list[Row], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = {row: shingles(WORD.findall(lower(row[1])), width) for row in rows}
    groups = {row: {row} for row in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (row[0], len(shingle_sets[row]), min(groups[row], key=by_id)[0]) for row in rows
    ]


def remove_repeated_windows(rows: list[Row], width: int = 20) -> list[tuple]:
    """Return each row's id, word count, and the words left after removing repeated windows."""
    seen, results = set(), {}
    for row in sorted(dict.fromkeys(rows), key=by_id):
        words, removed = WORD.findall(row[1] or ""), set()
        for i, window in enumerate(windows(words, width)):
            if window in seen:
                removed.update(range(i, i + width))
            seen.add(window)
        results[row] = len(words), [
            word for i, word in enumerate(words) if i not in removed
        ]
    return [(row[0], *results[row]) for row in rows]


def contamination(
    rows: list[Row], items: list[Row], width: int = 13, slop: int = 0
) -> list[tuple]:
    by_first_term = {}
    for item_id, text in items:
        for window in shingles(TERM.findall(lower(text)), width):
            by_first_term.setdefault(window[0], []).append((item_id, window))
    results = []
    for doc_id, text in rows:
        words = TERM.findall(lower(text))
        hit_positions = set()
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, window in by_first_term.get(word, []):
                if length := _match_length(
                    window, words[start : start + len(window) + slop]
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                0 < len(words) <= 20 * len(hit_positions),
            )
        )
    return results


def compute_base_metrics(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    window_counts = Counter(windows(words, 5))
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows(words, 5))
        if window_counts[window] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def trigrams(text: str | None) -> list[tuple]:
    return windows([START, START, *WORD.findall(lower(text)), END], 3)


def model_scores(
    training_rows: list[Row], rows: list[Row], discount: float
) -> list[tuple]:
    """Return each row's id, total and known token counts, unigram and Kneser-Ney trigram scores."""
    trigram_counts = Counter(
        ngram for _, text in training_rows for ngram in trigrams(text)
    )
    unigram_counts = Counter(ngram[2] for ngram in trigram_counts.elements())
    ngram_counts = trigram_counts + Counter(ngram[1:] for ngram in trigram_counts)
    context_totals = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    successor_counts = Counter(ngram[:-1] for ngram in ngram_counts)
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (unigram_counts[ngram[0]] + 0.5) / smoothed_total
        backoff_prob = probability(ngram[1:])
        total = context_totals[ngram[:-1]]
        discounted = max(ngram_counts[ngram] - discount, 0)
        return (
            (discounted + discount * successor_counts[ngram[:-1]] * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    return [
        (
            doc_id,
            len(doc_trigrams := trigrams(text)),
            sum(ngram[2] in unigram_counts for ngram in doc_trigrams),
            sum(log10(probability(ngram[2:])) for ngram in doc_trigrams),
            sum(log10(probability(ngram)) for ngram in doc_trigrams),
        )
        for doc_id, text in rows
    ]


def _match_length(window: tuple, words: list[str]) -> int:
    """Return the length of the shortest prefix containing the window's terms in order, or 0."""
    n_matched = 0
    for length, word in enumerate(words, 1):
        n_matched += word == window[n_matched]
        if n_matched == len(window):
            return length
    return 0
