"""Each text operator applied to a folder of tables, as functions of (session, folder).

The tables are Parquet: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.llm import (
    article_text,
    byte_pairs,
    fill_in_middle,
    hamming_search,
    language_model,
    license_rules,
    merkle,
    mixing,
    packing,
    quality,
    repeated_lines,
    vector_search,
)
from pricehouse.llm import near_duplicates as near_duplicates_


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> bytes:
    """The byte-level BPE tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def id_remainder(column: str, divisor: int):
    """CRC-32 of the id's text modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(id_remainder("doc_id", 5) != 0)
    score = quality.quality_score("text", quality.train_quality(docs, labels))
    scored = docs.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mixing.repetitions(table(spark, folder, "documents").select("doc_id", "source", "text"))
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken, "source", "mix.copies")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and the near-duplicate class it belongs to."""
    return near_duplicates_.duplicate_classes(table(spark, folder, "documents"))


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document, or the document itself, already has."""
    return repeated_lines.drop_repeated_runs(table(spark, folder, "documents").select("doc_id", "text"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document mentions."""
    return license_rules.scan_licenses(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", article_text.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner products."""
    return vector_search.search_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the 10 others whose component signs differ least."""
    codes = table(spark, folder, "embeddings").select("vec_id", hamming_search.sign_code("embedding").alias("code"))
    return hamming_search.search_codes(codes, F.col("vec_id") % 50 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of the ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 7) == 2
    trie = language_model.train(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), language_model.text_scores("text", trie).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(trie.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number and a digest of every document's token ids, and a digest of the text they decode to."""
    file = tokenizer_file()
    encoded = table(spark, folder, "documents").select("doc_id", byte_pairs.encode_text("text", file).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_pairs.decode_ids("ids", file))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut at line ends for fill-in-the-middle training, and digests of the result and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore_text(F.col("fim.output"), F.col("fim.form"))
    return made.select(
        "doc_id", F.col("fim.units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place under the dataset's root digest, checked with the text of every third document changed."""
    docs = table(spark, folder, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(id_remainder("doc_id", 3) == 0, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("key"),
        merkle.row_digest([*head, F.col("text")]).alias("leaf"), merkle.row_digest([*head, altered]).alias("claimed"),
    )
    return merkle.verify(leaves).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"), "verified"
    )
