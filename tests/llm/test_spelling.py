import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from tabseries.llm.spelling import (
    PartEnumConfig,
    find_candidate_pairs,
    count_words,
    group_variants,
    extract_words,
)
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.support import assert_rows

WORD_COUNTS_SCHEMA = "word string, n long"
SCHEMES = [
    PartEnumConfig(),
    PartEnumConfig(1, 6, 2),
    PartEnumConfig(2, 3, 10_000),
    PartEnumConfig(3, 1, 5),
]


def reference_spelling_variants(counts):
    return brute_force.find_spelling_variants(
        Counter(counts).elements(), min_letters=1, min_count=1
    )


@pytest.mark.parametrize("scheme", SCHEMES, ids=str)
def test_every_cell_pair_is_excluded_by_some_projection(scheme):
    cells = range(scheme.parts * scheme.cells)
    for cell_pair in combinations(cells, 2):
        assert any(
            {*projection}.isdisjoint(cell_pair) for projection in scheme.projections()
        )
    for cell in cells:
        assert any(
            cell not in projection for projection in scheme.projections_for_one_bit()
        )


@pytest.mark.parametrize("scheme", SCHEMES, ids=str)
def test_dense_vocabulary_variants_match_brute_force(table, scheme):
    rng = random.Random(1)
    words = ("".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(900))
    counts = {word: rng.choice([1, 2, 3, 6, 13, 30]) for word in words}
    assert_rows(
        group_variants(table(WORD_COUNTS_SCHEMA, counts.items()), scheme=scheme),
        reference_spelling_variants(counts),
    )


def test_resolves_chains_breaks_ties_and_applies_min_ratio(table, at_both_sizes):
    chain = {"a" * (9 - step) + "b" * step: 2**step for step in range(10)}
    counts = chain | {"house": 3, "mouse": 6, "louse": 6, "table": 4, "cable": 7}
    rows_by_word = {
        row.word: row
        for row in group_variants(table(WORD_COUNTS_SCHEMA, counts.items())).collect()
    }
    assert {rows_by_word[word].root for word in chain} == {"b" * 9}
    assert tuple(rows_by_word["house"]) == ("house", "louse", "louse", 3, 2, 6)
    assert tuple(rows_by_word["table"]) == ("table", None, "table", 4, 1, None)


def test_anagrams_avoid_all_pairs_comparison(table):
    words = table(
        WORD_COUNTS_SCHEMA,
        [("stem" + "".join(letters), 1) for letters in permutations("abcdefg")],
    )
    assert find_candidate_pairs(words).count() < 0.05 * 5040 * 5039 / 2
    assert group_variants(words).filter("n_near > 0").isEmpty()


def test_long_words_are_compared_without_truncation(table):
    stem = "ab" * 100_000
    counts = {
        stem + "xy": 9,
        stem + "xz": 1,
        stem + "yx": 1,
        "c" + stem + "xy": 2,
        stem + "x": 4,
    }
    assert_rows(
        group_variants(table(WORD_COUNTS_SCHEMA, counts.items())),
        reference_spelling_variants(counts),
    )


def test_handles_duplicate_invalid_and_empty_vocabulary_input(table):
    rows = [("word", 2, 0), ("word", 2, 0), ("ward", 2, 0), (None, 9, 0), ("", 9, 0)]
    rows += [("cord", None, 0), ("lord", 0, 0)]
    variants_df = group_variants(table(f"{WORD_COUNTS_SCHEMA}, form int", rows))
    assert_rows(variants_df, reference_spelling_variants({"word": 4, "ward": 2}))
    assert group_variants(table(WORD_COUNTS_SCHEMA, [])).isEmpty()


def test_counts_words_in_edge_case_and_duplicate_documents(table):
    texts = [*EDGE_CASE_TEXTS, "ÉCOLE École×école écoleĀécole it's"] * 3
    docs = table(
        "doc_id long, text string, word int, run int", [(None, t, 1, 1) for t in texts]
    )
    expected = Counter(
        token for text in texts for token in brute_force.tokenize_alphabetic(text)
    )
    assert_rows(count_words(extract_words(docs), 1, 1), expected.items())
    expected_filtered = [
        (word, n) for word, n in expected.items() if len(word) >= 5 and n >= 6
    ]
    assert_rows(count_words(extract_words(docs, 5), 5, 6), expected_filtered)


def test_rejects_configs_that_could_miss_pairs_or_create_cycles(table):
    with pytest.raises(ValueError, match="more cells"):
        PartEnumConfig(parts=1, cells=2)
    with pytest.raises(ValueError, match="min_ratio"):
        group_variants(table(WORD_COUNTS_SCHEMA, []), min_ratio=1)
