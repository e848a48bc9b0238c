"""Jobs that run each operator with production settings on a full table in a data directory.

The jobs return one row of metrics and digests per document, so that a run can be audited.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tabseries.llm import warc
from tabseries.llm.chat import audit_conversations, format_conversations
from tabseries.llm.decontamination import measure_contamination
from tabseries.llm.divergence import audit_sources
from tabseries.llm.expressions import or_empty
from tabseries.llm.jaccard import near_duplicate_groups
from tabseries.llm.language import identify_languages, train_language_model
from tabseries.llm.lattice import Vocabulary
from tabseries.llm.likelihood import score_documents
from tabseries.llm.packing import pack_pieces
from tabseries.llm.pii import CORE_RECOGNIZERS, detect_pii
from tabseries.llm.quality import assess_quality
from tabseries.llm.runtime import materialize_and_cleanup, spread
from tabseries.llm.search import MetricIndex, quantize
from tabseries.llm.sharding import write_shuffled_shards
from tabseries.llm.spelling import (
    MIN_LETTERS,
    count_words,
    group_variants,
    extract_words,
)
from tabseries.llm.tokens import tokenize_documents
from tabseries.sources.tables import table_path
from tabseries.workspace import RunFolder

TEXT_COLUMNS = {"text", "lang", "source", "url", "html", "role"}
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table and cast text columns to string, as some writers mistype all-null columns."""
    df = spark.read.parquet(table_path(sf_dir, name))
    return df.withColumns(
        {c: df[c].cast("string") for c in TEXT_COLUMNS & {*df.columns}}
    )


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read `documents` with enough partitions for operators that process text without a shuffle."""
    return spread(read_corpus_table(spark, sf_dir, "documents"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("give tokenizer_dir or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def archive_round_trip(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write `pages` as WARC archives, read them back and return each page's record metadata."""
    archive_dir = RunFolder(spark, "archives", output_dir).path("warc")
    warc.write_archives(read_corpus_table(spark, sf_dir, "pages"), archive_dir)
    metadata = warc.read_archives(spark, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to_record",
    )
    records = materialize_and_cleanup(metadata, "records")
    resolved = warc.resolve_revisits(records, "payload_bytes", "payload_digest")
    return resolved.drop("record_id", "refers_to_record")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed lines and whether it passes the filter."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return assess_quality(docs).drop("text", "clean_text")


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, sf_dir).withColumn("held_out", _in_fold(2, of=4))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def likelihood_scores(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's log probability, holding out a fifth of the documents from training."""
    vocabulary = Vocabulary.load(get_tokenizer_path(SUBWORD_VOCABULARY, tokenizer_dir))
    docs = read_corpus_table(spark, sf_dir, "documents")
    return score_documents(docs, vocabulary, learn_from=~_in_fold(1, of=5))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return detect_pii(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(serialize_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def shard_assignment(
    spark: SparkSession,
    sf_dir: str,
    *,
    shards: int = 8,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `documents` as shuffled shards and return each one's shard and slot as read back."""
    shard_dir = RunFolder(spark, "shards", output_dir).path("documents")
    docs = read_corpus_table(spark, sf_dir, "documents")
    sharded_docs = write_shuffled_shards(docs, shard_dir, shards, seed)
    text_bytes = or_empty("text").cast("binary")
    return sharded_docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with `benchmark` and the benchmark items it matches."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def chat_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format `conversations` and summarize the content parsed back from each formatted text."""
    turns = read_corpus_table(spark, sf_dir, "conversations")
    return audit_conversations(format_conversations(turns))


def packing_plan(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document piece to a packed sequence and an offset within it."""
    pieces = build_training_pieces(read_documents(spark, sf_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each frequent word in `documents` to the more frequent spelling it is a variant of."""
    return group_variants(
        count_words(extract_words(read_documents(spark, sf_dir), MIN_LETTERS))
    )


def nearest_embeddings(
    spark: SparkSession, sf_dir: str, *, k: int = 10, query_stride: int = 100
) -> DataFrame:
    """Find the top `k` matches in `embeddings` for rows with an id divisible by `query_stride`."""
    vectors = quantize(read_corpus_table(spark, sf_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % query_stride == 0)
    return MetricIndex.build(vectors).search(queries, k)


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise vocabulary divergence between sources, and each one's distinctive terms."""
    return audit_sources(read_documents(spark, sf_dir))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of at most `SEQUENCE_TOKENS` ids, each with a checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_documents(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership with CRC32, so any engine can reproduce it. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


JOBS = (
    archive_round_trip,
    quality_report,
    duplicate_groups,
    language_predictions,
    likelihood_scores,
    personal_data_report,
    shard_assignment,
    contamination_report,
    chat_digests,
    packing_plan,
    spelling_variants,
    nearest_embeddings,
    source_divergence,
)
