"""Corpus jobs: each reads the tables of a folder and returns its full result."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from khohang.llm import byte_bpe, exact_duplicates, hidden_markov, infilling, near_duplicates, packing, personal_data, quality_classifier, repeated_passages, token_alignment, token_counts, web_archives
from khohang.llm.word_tokens import tokenizer_path
from khohang.session import ensure_checkpoint_dir

#: Session setting with the secret key of the pseudonyms.
#: Spark blanks settings with "secret" in their name in its event logs.
KEY_SETTING = "khohang.pseudonym.secret"
WORD_TOKENIZER, BYTE_RANKS, PIECE_MODEL = "word_bpe_49k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
TOKEN_LIMIT, SEQUENCE_TOKENS = 2048, 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run, in the folder that all executors share."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def pseudonym_key(spark: SparkSession) -> str:
    """The configured key, or a random one whose pseudonyms hold for this run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def _share(column: str, parts: int) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped where their three-word shingles overlap by 85 hundredths or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair encoding of every text and its exact decoding, as counts and digests."""
    path = tokenizer_path(None, BYTE_RANKS)
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every text."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every text under a model trained on nine tenths of the documents."""
    scored = hidden_markov.text_scores(_table(spark, folder, "documents"), _share("doc_id", 10) != 0)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives, read these back, and list their records."""
    target = shared_folder(spark, "archives")
    paths = web_archives.write_archives(_table(spark, folder, "pages"), target).checkpoint()
    return web_archives.read_archives(spark, paths, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the limit of a context."""
    path = tokenizer_path(None, WORD_TOKENIZER)
    counts = token_counts.token_counts(_table(spark, folder, "documents"), path, shared_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_share("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("good"))
    scores = quality_classifier.quality_scores(docs, quality_classifier.fit(docs, labels))
    return scores.select("doc_id", (_share("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of one context length."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path(None, WORD_TOKENIZER), capacity=SEQUENCE_TOKENS)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return personal_data.with_pseudonyms(_table(spark, folder, "documents"), pseudonym_key(spark))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents rearranged for learning to fill gaps, each restored again, as digests."""
    pieces = infilling.infilled_pieces(_table(spark, folder, "documents"), seed=42)
    return infilling.restored(infilling.with_output_digest(pieces)).select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common their links are."""
    found = token_alignment.aligned_texts(_table(spark, folder, "documents"), tokenizer_path(None, BYTE_RANKS), tokenizer_path(None, PIECE_MODEL))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    found = repeated_passages.repeated_passages(_table(spark, folder, "documents"), width=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))
