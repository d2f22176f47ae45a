"""Reports that run each corpus operator on its full input table in a data directory, with production parameters.

When an operator outputs texts, spans or files, the report contains their counts and digests, so that two runs or
two implementations can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chat import expand_conversations, parse_turns, extract_trainable_text
from tidemark.llm.corpus import read_corpus
from tidemark.llm.decontamination import find_leaks
from tidemark.llm.language import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
    train_language_model,
)
from tidemark.llm.packing import pack_documents
from tidemark.llm.pii import RECOGNIZERS, detect_pii
from tidemark.llm.quality import evaluate_quality
from tidemark.llm.repeats import remove_duplicate_substrings
from tidemark.llm.simhash import find_near_duplicates
from tidemark.llm.toxicity import (
    score_toxicity,
    train_classifier_chain,
    build_training_sample,
)
from tidemark.llm.warc import read_warc, resolve_revisits, write_warc
from tidemark.scratch import new_scratch_path


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ bytes of an earlier one, with a digest of the remaining text."""
    return remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``."""
    docs = read_corpus(spark, data_dir, "documents")
    pages = read_corpus(spark, data_dir, "pages")
    evidence = extract_document_evidence(docs).unionByName(
        extract_page_evidence(pages), allowMissingColumns=True
    )
    return identify_languages(
        evidence, ["doc_id", "page_id"], train_language_model(docs)
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    clusters = find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a scratch directory, then read them back and list the records."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), warc_dir)
    index = resolve_revisits(read_warc(spark, warc_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's span count per base PII kind, a digest of those spans, and all detected spans."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.is_base
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span.is_base)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier chain trained on up to 30,000 labelled documents."""
    docs = read_corpus(spark, data_dir, "documents")
    return score_toxicity(
        docs,
        train_classifier_chain(
            build_training_sample(docs, read_corpus(spark, data_dir, "labels"))
        ),
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return pack_documents(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, parse them back, and compute digests per conversation.

    The turn columns and ``formatted_chars`` describe the last example. The loss columns cover all examples in order.
    """
    return expand_conversations(
        turns, keep_unanswered=True, per_conversation=_compute_conversation_digests
    )


def _compute_conversation_digests(examples: DataFrame) -> DataFrame:
    last_example_text = F.when(F.col("is_last"), F.col("text"))
    parsed = examples.select(
        "conv_id",
        F.struct("n_turns", extract_trainable_text().alias("text")).alias("loss"),
        parse_turns(last_example_text).alias("turns"),
        F.length("text").cast("long").alias("n_chars"),
    )
    turn_lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(turn_lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("loss"))["text"], "").alias("loss"),
        F.max("n_chars").alias("formatted_chars"),
    )
    loss_cols = (
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
    )
    return conversations.select(
        "conv_id", "n_turns", "turns_sha256", *loss_cols, "formatted_chars"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the best match with its similarity."""
    docs = read_corpus(spark, data_dir, "documents")
    leaks_by_doc = find_leaks(docs, read_corpus(spark, data_dir, "benchmark")).groupBy(
        "doc_id"
    )
    best_match = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id"))
    leak_stats = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        best_match.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    report = (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return report.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, whether it is kept, and the rules it fails."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality(read_corpus(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("reasons"),
    )
