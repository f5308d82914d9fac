"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def top_k(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return results


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_lines(
    rows: list[tuple], min_lines: int, min_bytes: int
) -> list[tuple]:
    """Remove repeated runs of lines, checking every length, not just the shortest that qualify."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        nonblank_indices, deleted = [
            n for n, line in enumerate(lines) if split_words(line)
        ], set()
        for start, end in combinations(range(len(nonblank_indices) + 1), 2):
            run = tuple(lines[n] for n in nonblank_indices[start:end])
            if run in seen and (
                len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
            ):
                deleted.update(
                    range(nonblank_indices[start], nonblank_indices[end - 1] + 1)
                )
            seen.add(run)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        )
        results.append((doc_id, text and deduped_text, sorted(deleted)))
    return results


def repeated_spans(rows: list[tuple], length: int) -> list[tuple]:
    """Return each document's repeated byte spans, both with and without first occurrences."""
    return _find_repeats(
        [(doc_id, (text or "").encode()) for doc_id, text in sorted(rows)], length
    )


def repeated_word_spans(rows: list[tuple], length: int) -> list[tuple]:
    return _find_repeats(
        [(doc_id, tuple(split_words(text))) for doc_id, text in sorted(rows)], length
    )


def _find_repeats(texts: list[tuple], length: int) -> list[tuple]:
    occurrences_by_ngram: dict[bytes | tuple, list] = {}
    for doc_id, text in texts:
        for start in range(len(text) - length + 1):
            occurrences_by_ngram.setdefault(text[start : start + length], []).append(
                (doc_id, start)
            )
    masks_by_doc = {
        doc_id: ([False] * len(text), [False] * len(text)) for doc_id, text in texts
    }
    for occurrences in occurrences_by_ngram.values():
        for index, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else ()
        ):
            for mask in masks_by_doc[doc_id][: 2 if index else 1]:
                mask[start : start + length] = [True] * length
    return [
        (doc_id, *map(_merge_into_spans, masks))
        for doc_id, masks in masks_by_doc.items()
    ]


def _merge_into_spans(marks: list[bool]) -> list[dict]:
    runs = [
        list(run)
        for marked, run in groupby(range(len(marks)), marks.__getitem__)
        if marked
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def get_shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - size + 1, 1))
    return {tuple(words[n : n + size]) for n in starts} if words else set()


def group_near_duplicates(rows: list[tuple], threshold: str) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2):
        intersection_size = len(shingles[a] & shingles[b])
        if Fraction(
            intersection_size, len(shingles[a]) + len(shingles[b]) - intersection_size
        ) >= Fraction(threshold):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    ]
