import math
import random
import struct

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tabseries.llm import bin_completion, jobs
from tabseries.llm.packing import assemble_sequences, pack_pieces
from tabseries.llm.tokens import tokenize_documents
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, assert_valid_packing, prose
from tests.support import collect_sorted_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


def unpack_token_ids(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


@settings(max_examples=400)
@given(lengths=st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=9))
@example(lengths=[13, 13, 9, 9, 8, 8])
def test_bin_completion_is_optimal(lengths):
    bins = bin_completion.pack_lengths(lengths, 30, patience=None)
    assert sorted(length for bin_lengths in bins for length in bin_lengths) == sorted(
        lengths
    )
    assert all(sum(bin_lengths) <= 30 for bin_lengths in bins)
    assert bin_completion.lower_bound(lengths, 30) <= len(bins)
    assert len(bins) == brute_force.compute_min_bin_count(lengths, 30)


@pytest.mark.parametrize("seed", range(5))
def test_bin_completion_beats_best_fit_on_exact_fit_triples(seed):
    rng, lengths = random.Random(seed), []
    for _ in range(15):
        first = rng.randint(380, 490)
        second = rng.randint(251, 258)
        lengths += [first, second, 1000 - first - second]
    best_fit_bins = bin_completion.best_fit_decreasing(lengths, 1000)
    assert (
        len(bin_completion.pack_lengths(lengths, 1000, patience=None))
        == 15
        < len(best_fit_bins)
    )
    assert len(bin_completion.pack_lengths(lengths, 1000, patience=0)) <= len(
        best_fit_bins
    )


def make_tight_packing_lengths(kind):
    rng, lengths = random.Random(1), []
    if kind == "uniform":
        return [rng.randint(1000, 1700) for _ in range(20_000)]
    for _ in range(6000):
        first = rng.randint(1557, 2007)
        second = rng.randint(1025, (4096 - first) // 2 if kind == "triples" else 1057)
        lengths += [first, second, 4096 - first - second]
    return lengths


@pytest.mark.parametrize("kind", ["uniform", "triples", "narrow triples"])
def test_large_tight_packings_are_near_lower_bound(table, kind):
    lengths = make_tight_packing_lengths(kind)
    packed_rows = pack_pieces(
        table(PIECES_SCHEMA, [(i, 0, n) for i, n in enumerate(lengths)]), 4096
    ).collect()
    lower_bound = bin_completion.lower_bound(lengths, 4096)
    assert len(bin_completion.best_fit_decreasing(lengths, 4096)) > 1.1 * lower_bound
    assert (
        len(packed_rows) == len(lengths)
        and assert_valid_packing(packed_rows, 4096) <= 1.02 * lower_bound
    )


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_match_full_text_tokenization(table, name):
    path = jobs.get_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 300),
        "ΟΔΟΣ it 's e \u0301 <|endoftext|>x\u2003y",
        "z" * 500,
    ]
    texts += ["It's McIntyre, NOT them. Twice.. a,b Ends,"]
    pieces_df = tokenize_documents(
        table(DOCS_SCHEMA, enumerate(texts)), path, end_id=1, max_tokens=64
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: unpack_token_ids(row.token_ids) for row in sequence_rows
    }
    tokens_by_doc = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        assert row.start == len(tokens_by_doc[row.doc_id]) == 64 * row.piece
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    encode = Tokenizer.from_file(path).encode
    assert tokens_by_doc == [
        [*encode(text or "", add_special_tokens=False).ids, 1] for text in texts
    ]


def test_grouped_packing_is_near_optimal_and_independent_of_partitioning(table):
    rng = random.Random(4)
    rows = [(i, 0, rng.randint(1, 70), "x") for i in range(900)] + [
        (None, 0, 9, None)
    ] * 450
    pieces_df = table(f"{PIECES_SCHEMA}, offset string", rows)
    first_df, second_df = (
        pack_pieces(pieces_df.repartition(n), 100, group_pieces=300) for n in (1, 4)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    packed_rows = first_df.collect()
    assert len(packed_rows) == len(rows)
    assert (
        assert_valid_packing(packed_rows, 100)
        <= math.ceil(sum(row[2] for row in rows) / 100) + 5
    )


def test_oversized_piece_raises_error(table):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack_pieces(table(PIECES_SCHEMA, [(1, 0, 11)]), 10).collect()
