"""Brute-force reference implementations to test the operators against."""

import re
from collections import defaultdict
from itertools import combinations, pairwise


def tokenize_ascii(text):
    return [word.decode() for word in (text or "").encode().lower().split()]


def shingles(words, width=5):
    return {tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)}


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbors, roots = defaultdict(set), {}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbors[node]
    return roots


def near_duplicates(texts):
    """Compare all pairs in {doc_id: text} and return (doc_id, n_shingles, component_id, kept) rows."""
    words = {doc_id: tokenize_ascii(text) for doc_id, text in texts.items()}
    shingle_sets = {
        n: shingles(tokens, min(5, len(tokens))) if tokens else set()
        for n, tokens in words.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (common := shingle_sets[a] & shingle_sets[b])
        and 4 * len(common) >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in components(shingle_sets, edges).items()
    ]


def remove_repeated_lines(texts, min_lines, min_chars):
    """Return {doc_id: text} without repeats of line runs that reach `min_lines` or `min_chars`."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, deleted = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                run = tuple(line for _, line in non_blank[start:end])
                if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                    if run in seen:
                        deleted.update(line_no for line_no, _ in non_blank[start:end])
                    seen.add(run)
        for (prev_line_no, _), (next_line_no, _) in pairwise(non_blank):
            if {prev_line_no, next_line_no} <= deleted:
                deleted.update(range(prev_line_no, next_line_no))
        result[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        )
    return result


def remove_repeated_passages(texts, width):
    """Return {doc_id: text} without the `width`-word n-grams that occur in an earlier document."""
    first_doc_ids, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        data, deleted = text.encode(), set()
        matches = list(re.finditer(rb"(\S+) ?", data.lower()))
        words = [match[1] for match in matches]
        for pos in range(len(words) - width + 1):
            ngram = tuple(words[pos : pos + width])
            if first_doc_ids.setdefault(ngram, doc_id) != doc_id:
                deleted.update(range(pos, pos + width))
        for pos in sorted(deleted, reverse=True):
            end = matches[pos + 1].start() if pos + 1 in deleted else matches[pos].end()
            data = data[: matches[pos].start()] + data[end:]
        result[doc_id] = data.decode()
    return result


def leaks(texts, items):
    """Return (doc_id, item_id, shared shingle count, item shingle count) rows with containment >= 75%."""
    words = {
        doc_id: re.findall(r"[^\W_]+", text.lower()) for doc_id, text in texts.items()
    }
    shingles_by_width = {
        width: {n: shingles(tokens, width) for n, tokens in words.items()}
        for width in range(1, 6)
    }
    matches = []
    for item_id, item in items.items():
        item = re.findall(r"[^\W_]+", item.lower())
        item_shingles = shingles(item, width := min(5, len(item)))
        for doc_id, doc_shingles in shingles_by_width.get(width, {}).items():
            if 4 * len(item_shingles & doc_shingles) >= 3 * len(item_shingles):
                matches.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles & doc_shingles),
                        len(item_shingles),
                    )
                )
    return matches


def find_periodic_runs(words, min_words=6, min_repeats=4):
    """Return each run's (start, length, period) and the space-joined words with repeats removed."""
    runs, dropped = [], set()
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(a == b for a, b in zip(words, words[period:]))
        for match in re.finditer(b"\x01+", match_mask):
            run = words[match.start() : match.end() + period]
            if len(run) >= max(min_words, min_repeats * period):
                if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                    runs.append((match.start(), len(run), period))
                    dropped.update(range(match.start() + period, match.end() + period))
    remaining_words = (word for pos, word in enumerate(words) if pos not in dropped)
    return sorted(runs, key=lambda run: run[::2]), " ".join(remaining_words)
