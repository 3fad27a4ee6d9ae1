"""The text operators applied to the standard tables of an input folder.

Every query takes the session and the folder that holds the tables, reads its
whole tables and returns one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.chunk_dedup import chunk_dedup
from plantpulse.llm.curriculum import curriculum_mix, training_places
from plantpulse.llm.fill_in_middle import fill_in_middle, restored
from plantpulse.llm.fm_index import hit_words, test_passages
from plantpulse.llm.language_id import identify_language
from plantpulse.llm.maxent_lm import score_texts
from plantpulse.llm.simhash import simhash_groups
from plantpulse.llm.token_blocks import REMEMBERED, read_token_files, unpacked_facts, write_token_files
from plantpulse.llm.toxicity import fit_toxicity, toxicity
from plantpulse.llm.url_filter import url_filter
from plantpulse.llm.whitening import whiten
from plantpulse.session import work_folder

#: Rules of the crawl, longest first to win: host, then the start of the path.
CRAWL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text; the largest id of each stays."""
    return chunk_dedup(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's address, by rule or vocabulary."""
    pages = url_filter(read(spark, folder, "pages").select("page_id", "url"), CRAWL_RULES)
    return pages.select("page_id", *[f"url_verdict.{c}" for c in ("host", "path", "rule", "verdict", "strict", "soft")])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training run takes from each document, by the source's share, and where in the run they come."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return training_places(curriculum_mix(docs).select(
        "doc_id", "source", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.col("mix.positions").alias("positions"),
    ))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints are connected by steps of at most 4 bits."""
    return simhash_groups(read(spark, folder, "documents")).drop("text_key", "root")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, read back from the token files."""
    return tokenized(spark, read(spark, folder, "documents"))


def tokenized(spark: SparkSession, docs: DataFrame, order: str | None = None, remembered: int = REMEMBERED) -> DataFrame:
    """Writes ``docs`` as token files, by ``order`` or else by id, and returns what a reader finds in them."""
    path = f"{work_folder(spark, 'tokens')}/files"
    write_token_files(docs, path, order=order, remembered=remembered)
    rows = read_token_files(spark, path).withColumn("found", unpacked_facts()("blocks"))
    return rows.select("doc_id", "start", "found.n_tokens", "found.ids_crc32")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them."""
    found = test_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    items = F.col("leak.items")
    return found.select(
        "doc_id", "leak.n_words", hit_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.size("leak.spans") > 0).alias("contaminated"),
    )


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of fold 1 of 3 are held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", (fold(3) == 1).alias("held_out"))
    labels = read(spark, folder, "labels").select("doc_id", "toxic").distinct()
    model = fit_toxicity(docs.where("not held_out").join(labels, "doc_id"))
    scored = docs.withColumn("score", toxicity(model)("text"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; its source stands for the host."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return identify_language(docs, declared=F.col("lang"), host=F.col("source")).select("doc_id", "lang", "language_id.*")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; fold 2 of 7 is held out of the training."""
    return score_texts(read(spark, folder, "documents"), fold(7) == 2)


def digest(text: Column) -> Column:
    """SHA-256 of ``text`` in UTF-8, as lowercase hex."""
    return F.sha2(text.cast("binary"), 256)


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-middle training, with checksums of the outcome and of the text rebuilt from it."""
    docs = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        digest(F.col("fim.output")).alias("output_sha256"), digest(restored(F.col("fim.output"), F.col("fim.form"))).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each."""
    rows = whiten(read(spark, folder, "embeddings")).select("*", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"), "identity_error",
    )
