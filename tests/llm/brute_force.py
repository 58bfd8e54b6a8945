"""Brute-force reference implementations of the operators, written for clarity and small inputs only."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import xxhash

BASE_LICENSE_PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}


def encoded(text):
    return (text or "").encode()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def words_of(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encoded(text).lower())


def windows(items, size):
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, roots = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def repeated_spans(texts, min_length):
    """Return each text's repeated spans and remaining bytes."""
    texts = [encoded(text) for text in texts]
    counts = Counter(window for text in texts for window in windows(text, min_length))
    results = []
    for text in texts:
        mask = bytearray(len(text))
        for start, window in enumerate(windows(text, min_length)):
            if counts[window] > 1:
                mask[start : start + min_length] = b"\1" * min_length
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated),
            )
        )
    return results


def duplicate_passage_spans(texts, size):
    """Return each text's byte ranges covered by an n-gram of ``size`` words that has already occurred."""
    seen, results = set(), []
    for text in map(encoded, texts):
        words = list(
            re.finditer(
                rb"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)[!-/:-@\[-`{-~]*", text.lower()
            )
        )
        mask = bytearray(len(text))
        for word_idx, window in enumerate(windows([word[1] for word in words], size)):
            if (key := b" ".join(window)) in seen:
                start = words[word_idx].start()
                end = words[word_idx + size - 1].end()
                mask[start:end] = b"\1" * (end - start)
            seen.add(key)
        results.append([run.span() for run in re.finditer(b"\1+", mask)])
    return results


def paragraph_spans(text, min_words, passage_words):
    """Return the byte ranges of a text's lines and runs of short lines, and of the whole text if it is short."""
    lines = [
        (*line.span(), len(words_of(line[0].decode())))
        for line in re.finditer(rb"[^\n]+\n?", encoded(text))
    ]
    lines = tuple(line for line in lines if line[2])
    groups = [(line,) for line in lines]
    for limit in (min_words, 25):
        groups += [
            tuple(run)
            for is_short, run in groupby(
                lines, lambda line, limit=limit: line[2] < limit
            )
            if is_short
        ]
    spans = {
        group: (group[0][0], group[-1][1])
        for group in groups
        if sum(line[2] for line in group) >= min_words
    }
    if 0 < len(words_of(text)) < passage_words:
        spans[lines] = (0, len(encoded(text)))
    return spans.values()


def duplicate_spans(texts, min_words=5, passage_words=50):
    """Return each text's byte ranges covered by a duplicate passage or a later near-duplicate paragraph."""
    shingles, inverted_index, edges = {}, defaultdict(list), []
    for doc_idx, text in enumerate(texts):
        for start, end in paragraph_spans(text, min_words, passage_words):
            words, span_key = tuple(words_of(encoded(text)[start:end].decode())), (
                doc_idx,
                end,
                start,
            )
            span_shingles = shingles[span_key] = set(windows(words, min(5, len(words))))
            overlaps = Counter(
                other for shingle in span_shingles for other in inverted_index[shingle]
            )
            edges += [
                (span_key, other)
                for other, k in overlaps.items()
                if k / (len(span_shingles) + len(shingles[other]) - k) >= 0.8
            ]
            for shingle in span_shingles:
                inverted_index[shingle].append(span_key)
    duplicates = [
        (doc_idx, end, start)
        for doc_idx, spans in enumerate(duplicate_passage_spans(texts, passage_words))
        for start, end in spans
    ]
    duplicates += [
        (doc_idx, end, start)
        for (doc_idx, end, start), root in components(shingles, edges).items()
        if (doc_idx, start) >= root[:2]
    ]
    masks = [bytearray(len(encoded(text))) for text in texts]
    for doc_idx, end, start in duplicates:
        masks[doc_idx][start:end] = b"\1" * (end - start)
    return [[run.span() for run in re.finditer(b"\1+", mask)] for mask in masks]


def contamination(texts, items, size):
    """Return each text's word count, contaminated word count and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tuple(words_of(text))
        for window in windows(words, min(size, len(words))) if words else ():
            item_ids_by_ngram[window].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for words in (tuple(words_of(text)) for text in texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start, window in enumerate(windows(words, length)):
                if window in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[window]
        results.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def base_licenses(text):
    """Return the word count, license phrase match count, first and last match positions, and license labels."""
    words = words_of(text)
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start, window in enumerate(windows(words, phrase.count(b" ") + 1))
        if b" ".join(window) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", encoded(text).lower())
    shingles = windows(words, min(4, len(words))) if words else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def simhash_components(fingerprints, radius):
    """Map each ID to the smallest ID in its component, linking fingerprints within Hamming distance ``radius``."""
    edges = (
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints.items(), 2)
        if (x ^ y).bit_count() <= radius
    )
    return components(fingerprints, edges)


def jaccard(left, right):
    left, right = (set(windows(tuple(words_of(text)), 5)) for text in (left, right))
    return len(left & right) / len(left | right)


def min_bin_count(sizes, capacity):
    """Return the minimum number of bins needed, using dynamic programming over subsets of the items."""
    best = {0: (0, capacity)}
    for subset in range(1, 1 << len(sizes)):
        prev_states = (
            (best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        )
        best[subset] = min(
            (n, fill + size) if fill + size <= capacity else (n + 1, size)
            for (n, fill), size in prev_states
        )
    return best[(1 << len(sizes)) - 1][0]


def collocations(rows, min_count=30, max_words=4, subsumption_percent=80, top=2000):
    """Return (lang, rank, phrase, count, left count, right count, total words, score) for the top phrases.

    The left and right counts belong to the two parts of the phrase's lowest-scoring split.
    """
    counts = defaultdict(Counter)
    total_words = Counter()
    results = []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", encoded(text).lower()):
            words = tuple(re.findall(rb"[^\x20\x09]+", segment))
            total_words[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(windows(words, size))
    for lang, freq in counts.items():
        candidates = [
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        ]
        subphrase_pairs = (
            (part, candidate)
            for candidate in candidates
            for size in range(2, len(candidate))
            for part in windows(candidate, size)
        )
        subsumed = {
            part
            for part, longer in subphrase_pairs
            if 100 * freq[longer] >= subsumption_percent * freq[part]
        }
        scored = []
        for phrase in set(candidates) - subsumed:
            splits = (
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            )
            score, _, left, right = min(
                (2_000_000 * freq[phrase] // (a + b), k, a, b) for k, a, b in splits
            )
            scored.append((-score, -freq[phrase], b" ".join(phrase), left, right))
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored)[:top], start=1
        ):
            results.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -count,
                    left,
                    right,
                    total_words[lang],
                    -score,
                )
            )
    return sorted(results)


def periodic_runs(words, min_length=12):
    """Return (start, length, period) for each periodic run, and the words left after removing the repetitions."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(min_length, 2 * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            min_periods.setdefault(span, period)
    runs = sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, [word for pos, word in enumerate(words) if pos not in dropped]


def url_verdict(url, rules):
    """Return the host, path, longest matching rule and its verdict. Ties prefer the longer host, then blocking."""
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len((rule_host + rule_path).encode()),
            len(rule_host),
            verdict,
            rule_host + rule_path,
        )
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def label_marginals(scores, transitions):
    """Return the marginal label probabilities of one sequence, using token-by-token forward-backward in log space."""
    forward = np.array(scores, float)
    backward = np.zeros(np.shape(scores))
    for token in range(1, len(scores)):
        forward[token] += np.logaddexp.reduce(
            forward[token - 1][:, None] + transitions, axis=0
        )
        backward[-token - 1] = np.logaddexp.reduce(
            transitions + scores[-token] + backward[-token], axis=1
        )
    return np.exp(forward + backward - np.logaddexp.reduce(forward[-1]))
