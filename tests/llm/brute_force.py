"""Single-machine, brute-force reference implementations of the operators."""

import base64
import re
from collections import Counter
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

from sightlake.llm.pieces import SPLIT_PATTERN


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def remove_repeated_windows(texts, window_size):
    """Return each text's words, excluding those in any window that occurs more than once."""
    documents = [split_words(text) for text in texts]
    windows = [
        list(zip(*(words[offset:] for offset in range(window_size))))
        for words in documents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    deduplicated = []
    for words, doc_windows in zip(documents, windows):
        covered = {
            i + j
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for j in range(window_size)
        }
        deduplicated.append([word for i, word in enumerate(words) if i not in covered])
    return deduplicated


def simhash(text, width=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(values, max_distance):
    """Label each unsigned value with the lowest index in its component, linking by Hamming distance."""
    values = np.array(values, dtype=np.uint64)
    roots = np.full(len(values), -1)
    for start in range(len(values)):
        frontier = [start] if roots[start] < 0 else []
        while frontier:
            neighbor_mask = (
                np.bitwise_count(values ^ values[frontier.pop()]) <= max_distance
            ) & (roots < 0)
            roots[neighbor_mask] = start
            frontier.extend(np.flatnonzero(neighbor_mask))
    return roots.tolist()


def find_contained_items(docs, items, width=5, min_percent=80):
    """Return (doc_id, item_id, n_shared, n_shingles) for each item contained in a document."""

    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def make_shingles(tokens, size):
        return {tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)}

    targets = [
        (item_id, min(width, len(tokenize(text))), tokenize(text))
        for item_id, text in items
        if tokenize(text)
    ]
    targets = [
        (item_id, size, make_shingles(tokens, size))
        for item_id, size, tokens in targets
    ]
    matches = set()
    for doc_id, text in docs:
        doc_shingles = {
            size: make_shingles(tokenize(text), size)
            for size in {size for _, size, _ in targets}
        }
        for item_id, size, item_shingles in targets:
            if 100 * len(item_shingles & doc_shingles[size]) >= min_percent * len(
                item_shingles
            ):
                matches.add(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles & doc_shingles[size]),
                        len(item_shingles),
                    )
                )
    return matches


def tiktoken_encoding(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
