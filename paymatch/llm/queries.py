"""Jobs over a folder of input tables (documents, labels, pages, benchmark, embeddings)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paymatch.llm import toxicity
from paymatch.llm.alignment import align_tokenizers
from paymatch.llm.decontamination import find_leaks
from paymatch.llm.lexical_search import rank_documents
from paymatch.llm.neighbours import nearest_neighbours
from paymatch.llm.packing import pack_sequences
from paymatch.llm.page_text import extract_text
from paymatch.llm.personal_data import find_personal_data
from paymatch.llm.records import read_records, write_records
from paymatch.llm.repeated_strings import remove_repeats
from paymatch.llm.similar_sets import near_duplicates
from paymatch.llm.storage import shared_folder
from paymatch.llm.token_counts import count_tokens
from paymatch.llm.url_filter import judge_urls
from paymatch.plans.tables import checkpoint_root, read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    sequences = pack_sequences(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    piece = F.col("piece")
    ids = F.expr("substring(ids, cast(4 * piece.offset + 1 as int), cast(4 * piece.length as int))")
    return (sequences.select("sequence_id", "ids", F.explode("pieces").alias("piece"))
            .select(piece.doc_id.alias("doc_id"), piece.start.alias("start"), piece.length.alias("length"),
                    F.crc32(ids).alias("ids_crc32"), piece.doc_tokens.alias("doc_tokens"),
                    "sequence_id", piece.offset.alias("offset")))


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary records of token ids and check them by reading back."""
    folder = shared_folder(spark, "token-records")
    docs = read_table(spark, tables_dir, "documents")
    index = write_records(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    records = read_records(index.sortWithinPartitions("file_no", "position"), folder)
    return records.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a training sequence.

    All runs share one cache, so texts that an earlier run counted are not encoded again.
    """
    docs = read_table(spark, tables_dir, "documents")
    cache = f"{checkpoint_root(spark)}/paymatch/token-counts"
    counted = count_tokens(docs, cache, tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def scored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url may be crawled, and the rule that says so."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the place of each passage."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), column="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts for each kind, places and their digest."""
    docs = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id", *map(count, base),
        F.sha2(joined(F.filter("personal_data", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
        joined(F.col("personal_data")).alias("spans"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best documents for the terms of each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece-based tokenizer align on every document."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                            tokenizer_file("piece_bpe_32k.model"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats a hundred bytes from before, and a digest of the rest."""
    docs = remove_repeats(read_table(spark, tables_dir, "documents"), length=100)
    return docs.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
