"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünïcode İS Kept \u00a0 😀😀 and\u2003joined\x1cwords\x85here",
    "\ufeffmark first\n\nblank line\r\nand a return\r\nand a return\r\n",
    "a a a a a a a a",
    "null \x00 byte END end",
]


def prose(seed, n_words, line_words=12):
    """Generate random sentences, one per line. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(n_words)]
    lines = (
        words[start : start + line_words] for start in range(0, n_words, line_words)
    )
    return "\n".join(" ".join(line) + "." for line in lines)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def read_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def assert_valid_packing(rows, capacity):
    """Assert that sequences are contiguous from 0 and within `capacity`, and return their count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)
