"""The operators of this package applied to a folder of source tables.

Each job takes (spark, source_dir), where source_dir holds one Parquet table
``<name>.parquet`` for each name, and returns one DataFrame over the whole
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm import bpe_tables, language_id, lexical_search, license_scan, ngram_model, quality_outliers, sequence_packing
from firmlens.llm import simhash_dedup, token_files, topk_search, toxicity, url_filter, whitening
from firmlens.llm.storage import new_folder, staged
from firmlens.llm.tokenization import TOKENIZER_FILE, tokenizer_path

# (host, path, verdict): top-level domains and language sections decided by hand.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def learned_toxicity(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of the source folder's labels; fold 0 of 5 is held out."""
    labels = read_table(spark, source_dir, "labels").where(fold("doc_id", 5) != 0)
    return toxicity.fit_toxicity(read_table(spark, source_dir, "documents"), labels)


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings of highest integer inner product for every
    embedding whose id is divisible by 50."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", topk_search.quantized(F.col("embedding")).alias("embedding"))
    return topk_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    coded = bpe_tables.encode_and_decode(docs, tokenizer_path(bpe_tables.RANK_FILE))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token files and read back where each document's
    ids begin, how many there are, and their checksum."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer_path(TOKENIZER_FILE))
    return token_files.token_checksums(spark, path)


def packed_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return sequence_packing.pack_documents(read_table(spark, source_dir, "documents"), tokenizer_path(TOKENIZER_FILE), capacity=2048)


def near_duplicate_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by 3-word SimHash, at most 2 bits apart."""
    return simhash_dedup.simhash_groups(read_table(spark, source_dir, "documents"), words=3, max_distance=2)


def quality_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "lang", "source", "text")
    stats = staged(quality_outliers.with_statistics(docs).drop("text"), "text-statistics")
    return quality_outliers.judge(stats).drop("lang", "source")


def license_notices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices and terms inside documents."""
    return license_scan.license_notices(read_table(spark, source_dir, "documents"))


def url_verdicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL; where no rule fits, URLs
    are judged by what the texts of pages with similar URLs are like.

    No table labels URLs, and where a page's text has little to do with its
    URL, as in generated pages, such verdicts say next to nothing: pass real
    labels to ``filter_urls`` to filter by them."""
    pages = read_table(spark, source_dir, "pages")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.page_verdicts(pages))


def toxicity_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; those of fold 0 of 5 are not learned from."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, learned_toxicity(spark, source_dir))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; those of fold 2 of 4 are not learned from."""
    docs = read_table(spark, source_dir, "documents")
    model = language_id.fit_languages(docs.where(fold("doc_id", 4) != 2))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def text_probabilities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document by an n-gram model and by single
    tokens; those of fold 2 of 7 are not learned from."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    model = ngram_model.fit_ngrams(docs.where(~held_out))
    scored = ngram_model.with_log_probability(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def whitened_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the 16 main directions in which embeddings vary,
    each scaled to variance 1."""
    whole = F.transform(topk_search.quantized(F.col("embedding"), 64), lambda x: x + 1_000_000)
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", whole.alias("embedding"))
    model = whitening.fit_whitening(vectors, components=16)
    rows = whitening.with_whitened(vectors, model)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    rows = rows.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("place", "c"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        F.col("c.whitened").alias("whitened"),
        F.col("c.explained").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def ranked_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), k=50)
