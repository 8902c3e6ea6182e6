"""One job per corpus task, taking ``(spark, data_dir)`` and returning a DataFrame.

A data folder holds ``documents.parquet``, ``embeddings.parquet``, ``pages.parquet``,
``labels.parquet`` and ``benchmark.parquet``. The jobs read whole tables; digests stand for long texts in their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlift.llm import (
    byte_bpe,
    collocations,
    lexical_search,
    ngram_join,
    packing,
    secret_scan,
    substring_dedup,
    toxicity,
    url_filter,
    vector_dedup,
    vector_search,
)

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
TOXIC_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-identical vectors within each label, by cosine 0.98."""
    return vector_dedup.near_vector_groups(read_table(spark, data_dir, "embeddings"))


def ngram_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return ngram_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document once passages of 50 words seen under a smaller id are cut."""
    cut = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page, by rules and by how often its host's pages have poor text."""
    pages = url_filter.with_poor_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    judged = url_filter.judge_urls(pages, URL_RULES, bad=F.col("poor_text"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into tokens and decode the tokens again, with a digest of each."""
    ranks = byte_bpe.default_rank_file()
    encoded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode_ids(encoded, ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, by fixed patterns and by formats learned from their finds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, secret_scan.learn_formats(docs))
    base = F.filter("secrets", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a third of them."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512, 1,024 or 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors, by inner product, of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to find leaked test texts."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
