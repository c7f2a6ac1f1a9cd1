"""Brute-force reference implementations of the operators, with no regard for performance."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpora import lowercase_words, words

START, END = "<start of text>", "<end of text>"


def sorted_distinct_documents(rows):
    return sorted(
        {(row[0], row[1] or "") for row in rows},
        key=lambda document: (document[0] is None, document[0]),
    )


def removed_byte_flags(rows, window):
    """Map each (id, text) to a per-byte mask marking the duplicate substrings to remove."""
    seen, masks = set(), {}
    for document in sorted_distinct_documents(rows):
        content = document[1].encode()
        mask = masks[document] = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                mask[start : start + window] = b"\x01" * window
            seen.add(content[start : start + window])
    return masks


def shingles(text, length):
    tokens = lowercase_words(text)
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, 1))
        if tokens
    }


def near_duplicate_groups(rows, shingle_size, threshold_percent=80):
    """Map each (id, text) to the first document in its connected component of near-duplicates."""
    documents = sorted_distinct_documents(rows)
    shingle_sets = [
        set(map(hash, shingles(text, shingle_size))) for _, text in documents
    ]
    roots = list(range(len(documents)))
    for i, j in combinations(range(len(documents)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and roots[i] != roots[j]
        ):
            intersection_size = len(shingle_sets[i] & shingle_sets[j])
            if 100 * intersection_size >= threshold_percent * (
                min_size + max_size - intersection_size
            ):
                new_root, old_root = sorted((roots[i], roots[j]))
                roots = [new_root if root == old_root else root for root in roots]
    return {document: documents[root] for document, root in zip(documents, roots)}


def substring_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_symbol in text:
        previous, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_symbol != text_symbol),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def greedy_tokenise(word, vocabulary):
    remaining, num_tokens = vocabulary.word_mark + word, 0
    while remaining:
        allowed = vocabulary.continuing if num_tokens else vocabulary.initial
        size = next(
            (
                size
                for size in range(min(len(remaining), 200), 0, -1)
                if remaining[:size] in allowed
            ),
            0,
        )
        if not size:
            return 0
        remaining, num_tokens = remaining[size:], num_tokens + 1
    return num_tokens


def frequent_lines(rows, limits):
    """Map each (host, text) to the indices of the removed lines and whether too few words remain."""
    lines_by_doc = {
        (host, text or ""): [
            tuple(words(re.sub("[0-9]+", "0", line.lower())))
            for line in (text or "").split("\n")
        ]
        for _, text, _, host in rows
    }
    docs_per_host = Counter(host for host, _ in lines_by_doc)
    result = {}
    doc_frequency = Counter(
        (host, line)
        for (host, _), lines in lines_by_doc.items()
        for line in set(lines)
        if line
    )
    for (host, text), lines in lines_by_doc.items():
        threshold = max(
            limits.max_documents,
            min(limits.max_share * docs_per_host[host], limits.share_ceiling),
        )
        removed = [
            i for i, line in enumerate(lines) if doc_frequency[host, line] > threshold
        ]
        total_words = sum(map(len, lines))
        removed_words = sum(len(lines[i]) for i in removed)
        result[host, text] = removed, bool(
            removed
        ) and total_words - removed_words < max(
            limits.min_words, limits.min_share * total_words
        )
    return result


def collocations(rows, min_count, max_words=5, subsumed_percent=100):
    """Return rows of (language, phrase, count, score, words before the split, left count, right count, total words)."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            tokens, language = re.findall(r"[^\x20\x09]+", segment), (
                "und" if lang is None else lang
            )
            counts[language, ()] += len(tokens)
            for size in range(1, max_words + 1):
                counts.update(
                    (language, tuple(tokens[i : i + size]))
                    for i in range(len(tokens) - size + 1)
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, phrase[start:stop])
        for (lang, phrase), count in candidates.items()
        for start, stop in combinations(range(len(phrase) + 1), 2)
        if stop - start < len(phrase)
        and 100 * count >= subsumed_percent * counts[lang, phrase[start:stop]]
    }
    result = []
    for lang, phrase in candidates.keys() - subsumed:
        count, total = counts[lang, phrase], counts[lang, ()]
        splits = [
            (i, counts[lang, phrase[:i]], counts[lang, phrase[i:]])
            for i in range(1, len(phrase))
        ]
        weakest_split = min(
            (1000 * count * total // (left * right), i, left, right)
            for i, left, right in splits
        )
        result.append((lang, " ".join(phrase), count, *weakest_split, total))
    return sorted(result)


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(values):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, fan_out):
    """Return the Merkle root and each node's inclusion proof: its left and right siblings at every level."""
    if len(nodes) <= 1:
        return (nodes or [None])[0], [[] for _ in nodes]
    groups = [nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)]
    root, parent_proofs = build_merkle_tree(
        [sha256(*group) for group in groups], fan_out
    )
    members = [
        (group, i, proof)
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *proof]
        for group, i, proof in members
    ]


def manifest(rows, fan_out=16):
    """Return the Merkle root and ordered (id, leaf, subroot, proof) entries for rows starting with (id, source)."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        by_source[row[1]].append(row)
    groups = [
        by_source[name]
        for name in sorted(
            by_source, key=lambda name: (name is not None, (name or "").encode())
        )
    ]
    trees = [build_merkle_tree(list(map(leaf_of, group)), fan_out) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return root, [
        (row[0], leaf_of(row), subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_root_from_proof(leaf, proof):
    for left_siblings, right_siblings in proof:
        leaf = sha256(left_siblings, leaf, right_siblings)
    return leaf


class KneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(order)
        )
        continuation_counts = Counter(ngram[1:] for ngram in self.counts)
        self.adjusted = {
            ngram: (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            for ngram, count in self.counts.items()
        }
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.discounts = {
            length: self._estimate_discounts(length) for length in range(1, order + 1)
        }
        self.totals = Counter()
        self.set_aside = defaultdict(float)
        for ngram, count in self.adjusted.items():
            self.totals[ngram[:-1]] += count
            self.set_aside[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + lowercase_words(text) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        count = self.adjusted.get(ngram, 0)
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.set_aside[ngram[:-1]] * lower_order_prob
        ) / self.totals[ngram[:-1]]

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(ngram)) for ngram in self.ngrams(text)
        )

    def _estimate_discounts(self, length):
        n = Counter(
            count for ngram, count in self.adjusted.items() if len(ngram) == length
        )
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]
