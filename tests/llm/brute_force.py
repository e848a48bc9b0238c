"""Brute-force reference implementations of the corpus operators, in plain Python."""

import hashlib
import math
import os
import re
import string
from collections import Counter
from itertools import combinations
from operator import mul

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BENCHMARK_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tokenize_lowercase(text, pattern=WORD_PATTERN):
    return re.findall(pattern, (text or "").translate(_LOWER))


def windows(words, width):
    """Return all n-grams of `width` words. A shorter, non-empty input gives a single n-gram."""
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return [tuple(words[start : start + width]) for start in starts]


def build_archive_records(pages):
    """Yield (page_id, payload size, digest, record type, original page ID) per (page_id, html)."""
    payloads = [(page_id, html or "") for page_id, html in pages]
    first_ids = {html: page_id for page_id, html in sorted(payloads, reverse=True)}
    for page_id, html in payloads:
        size = len(html.encode())
        original_id = (
            first_ids[html] if size >= 100 and first_ids[html] != page_id else None
        )
        yield page_id, size, sha256(html), (
            "response" if original_id is None else "revisit"
        ), original_id


def compute_text_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def build_shingle_sets(docs, width=5):
    return {
        doc_id: frozenset(windows(tokenize_lowercase(text), width))
        for doc_id, text in docs
    }


def find_similar_pairs(shingle_sets, threshold_pct=75):
    for (a, set_a), (b, set_b) in combinations(sorted(shingle_sets.items()), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ):
            overlap = len(set_a & set_b)
            if 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap):
                yield a, b


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_duplicate_groups(docs, width=5, threshold_pct=75):
    shingle_sets = build_shingle_sets(docs, width)
    component_ids = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, threshold_pct)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id, _ in docs
    ]


def compute_document_log_probs(docs, is_held_out):
    """Yield (doc_id, held out, tokens, in-vocabulary tokens, training tokens, log10 probability)."""
    tokenized_docs = [
        (doc_id, [*tokenize_lowercase(text), None]) for doc_id, text in docs
    ]
    counts = Counter(
        t
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for t in tokens
    )
    n = sum(counts.values())
    for doc_id, tokens in tokenized_docs:
        log_prob = sum(
            math.log10((counts[t] + 0.5) / (n + 0.5 * (len(counts) + 1)))
            for t in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            t in counts for t in tokens
        ), n, log_prob


def is_luhn_valid(digits):
    doubled = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


def find_core_pii_spans(text):
    """Return (PII type, start, end) spans, using the unoptimized form of each regex."""

    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def contamination(texts, benchmark_items, width=13):
    """Yield (word count, contaminated word count, matched benchmark item IDs) for each text."""
    ngram_index = {}
    for item_id, text in benchmark_items:
        for ngram in windows(tokenize_lowercase(text, BENCHMARK_WORD_PATTERN), width):
            ngram_index.setdefault(ngram, set()).add(item_id)
    for text in texts:
        words = tokenize_lowercase(text, BENCHMARK_WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield len(words), len(matched_positions), sorted(matched_ids - {None})


def compute_min_bin_count(lengths, capacity):
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in states
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, states))


def tokenize_alphabetic(text):
    return tokenize_lowercase(text, "[a-zÀ-ÿ]+")


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    prefix_len = len(os.path.commonprefix([a, b]))
    return longer[:prefix_len] + longer[prefix_len + 1 :] == shorter


def find_spelling_variants(tokens, min_letters=5, min_count=3):
    """Yield (word, form, root, n, n_near, form_n) by comparing all words of similar length."""
    counts = Counter(tokens)
    words = [
        word
        for word, n in counts.items()
        if len(word) >= min_letters and n >= min_count
    ]
    neighbors = {word: [] for word in words}
    for a, b in combinations(words, 2):
        if abs(len(a) - len(b)) <= 1 and is_one_edit_apart(a, b):
            neighbors[a].append(b)
            neighbors[b].append(a)
    forms = {}
    for word in words:
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        forms[word] = best if counts[best] >= 2 * counts[word] else None
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, counts[word], len(neighbors[word]), counts.get(
            forms[word]
        )


def find_top_k_inner_products(rows, queries, k):
    """Yield the top `k` (query ID, rank, ID, score) per query, given (ID, integer vector) pairs."""
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), i) for i, vector in rows if i != query_id
        ]
        for rank, (score, i) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, i, -score


def compute_source_divergence(docs, min_doc_freq=3, top_terms=200):
    """Yield (lang, source, part, item, value, rank) from (lang, source, text) rows, term by term."""
    docs = [
        (lang or "", source or "", tokenize_lowercase(text, TERM_PATTERN))
        for lang, source, text in docs
    ]

    def compute_distribution(tokenized_docs, vocab):
        counts = Counter(
            term for terms in tokenized_docs for term in terms if term in vocab
        )
        total = counts.total() + len(vocab)
        return counts, {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    def chi_square(p, q):
        return (p - q) ** 2 // q

    for lang in {lang for lang, _, _ in docs}:
        lang_docs = [
            (source, terms) for doc_lang, source, terms in docs if doc_lang == lang
        ]
        doc_freqs = Counter(term for _, terms in lang_docs for term in set(terms))
        vocab = {term for term, n in doc_freqs.items() if n >= min_doc_freq}
        _, overall = compute_distribution([terms for _, terms in lang_docs], vocab)
        sources = {
            s: compute_distribution([terms for t, terms in lang_docs if t == s], vocab)
            for s in dict(lang_docs)
        }
        for source, (counts, p) in sources.items():
            others = {other: q for other, (_, q) in sources.items() if other != source}
            pair_scores = {
                other: sum(chi_square(p[t], q[t]) for t in vocab)
                for other, q in others.items()
            }
            term_scores = {
                t: chi_square(p[t], overall[t]) for t in counts if p[t] > overall[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                for rank, item in enumerate(ranked, start=1):
                    yield lang, source, part, item, scores[item], rank
