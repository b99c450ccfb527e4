"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder of tables) and works on all that its
predecessor kept. ``run`` writes each result as Parquet in the shared folder and
reads it back, so a lost executor never repeats earlier stages. Documents are
told apart by id and text, so ids may repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khohang.llm.exact_duplicates import exact_duplicates
from khohang.llm.near_duplicates import near_duplicates
from khohang.llm.packing import pack_documents
from khohang.llm.personal_data import with_pseudonyms
from khohang.llm.quality_rules import judged
from khohang.llm.queries import SEQUENCE_TOKENS, WORD_TOKENIZER, pseudonym_key, shared_folder
from khohang.llm.word_tokens import tokenizer_path
from khohang.session import ensure_checkpoint_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Every document whole in ``doc``, with its text and a key of id and text, which only repeated rows share."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(F.struct(*columns).alias("doc"), F.xxhash64("doc_id", "text").alias("key"), "text")


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    return keyed.join(dropped.select("key").distinct().hint("shuffle_hash"), "key", "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judged(docs).where("kept").select("doc.*")


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all but one of equal texts, repeated rows included."""
    ensure_checkpoint_dir(spark)
    keyed = _keyed(docs)
    groups = exact_duplicates(keyed, id_col="key").checkpoint()
    rest = _without(keyed, groups.where("NOT kept"))
    again = groups.where("kept AND group_size > 1").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    if not again.isEmpty():
        rest = _without(rest, again).unionByName(rest.join(again.select("key"), "key", "left_semi").dropDuplicates(["key"]).select(rest.columns))
    return rest.select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all but one document of each group of near duplicates."""
    ensure_checkpoint_dir(spark)
    keyed = _keyed(docs)
    return _without(keyed, near_duplicates(keyed, id_col="key").where("NOT kept")).select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return with_pseudonyms(docs, pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    ensure_checkpoint_dir(spark)
    return pack_documents(docs, tokenizer_path(None, WORD_TOKENIZER), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
