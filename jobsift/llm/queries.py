"""Jobs over a folder of corpus tables: each takes (spark, data_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.chunk_reuse import encode_documents
from jobsift.llm.exact_dedup import deduplicate
from jobsift.llm.languages import label_languages, train_languages
from jobsift.llm.line_dedup import drop_repeated_lines
from jobsift.llm.mixing import mix_sources
from jobsift.llm.phrases import collocations
from jobsift.llm.simhash_groups import near_duplicate_groups
from jobsift.llm.text_quality import quality_report
from jobsift.llm.token_counts import document_token_counts
from jobsift.llm.token_files import read_token_files, write_token_files
from jobsift.llm.tokenizing import tokenizer_json
from jobsift.llm.toxicity import ChainField, tag_documents, train_field
from jobsift.llm.vector_search import nearest_vectors
from jobsift.session import checkpoint_dir

#: Context length that documents are held against.
CONTEXT_TOKENS = 2048
#: The id that closes each document in token files.
END_ID = 2


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    return document_token_counts(_documents(spark, data_dir), tokenizer_json("word_bpe_49k.json"), CONTEXT_TOKENS)


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files and list what the files hold."""
    folder = f"{checkpoint_dir(spark)}/token_files-{uuid.uuid4().hex}"
    write_token_files(_documents(spark, data_dir), tokenizer_json("byte_bpe_50k.json"), END_ID, folder)
    return read_token_files(spark, folder)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are near copies of each other."""
    return near_duplicate_groups(_documents(spark, data_dir))


def encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with checksums of its ids and decoded text."""
    return token_digests(encode_documents(_documents(spark, data_dir), tokenizer_json("word_bpe_49k.json")))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Replace ids and decoded texts by their size and checksums."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of all sources at target weights takes each document."""
    return mix_sources(_documents(spark, data_dir))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def _held_out() -> Column:
    """A fifth of all ids, which models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ChainField:
    """A model of the labels of documents that are not held out."""
    return train_field(documents.where(~_held_out()), labels)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with its toxic spans."""
    documents = _documents(spark, data_dir)
    model = toxicity_model(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return tag_documents(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; documents labelled good
    are the trusted ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_report(_documents(spark, data_dir), labels.where("quality = 1"))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with the spans of mixed ones."""
    documents = _documents(spark, data_dir)
    return label_languages(documents, train_languages(documents.where(~_held_out()))).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "spans")


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that exactly or nearly repeat another."""
    return drop_repeated_lines(_documents(spark, data_dir)).select("doc_id", "text")


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return deduplicate(_documents(spark, data_dir), f"{checkpoint_dir(spark)}/text_snapshots-{uuid.uuid4().hex}")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_documents(spark, data_dir))
