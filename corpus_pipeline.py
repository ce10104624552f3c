"""Prepare a corpus for training: drop toxic and low-quality documents, keep
one of each group of near-duplicates, and pack the rest into sequences.

Each stage takes (spark, docs, source_dir), where docs is what the stage before
it kept, and returns a DataFrame; all but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm import jobs, quality_outliers, sequence_packing, simhash_dedup, toxicity
from firmlens.llm.storage import staged
from firmlens.llm.tokenization import TOKENIZER_FILE, tokenizer_path


def _plainly_named(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The same rows with columns called given_0 and so on, which no operator
    uses, and the new name of each column: documents may have columns of any
    name beside their own."""
    names = {c: f"given_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _renamed_back(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    return rows.select(*[F.col(given).alias(c) for c, given in names.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    rows, names = _plainly_named(docs)
    scored = toxicity.with_toxicity(rows, jobs.learned_toxicity(spark, source_dir), text=names["text"], keep_text=True)
    return _renamed_back(scored.where("score < 0.5"), names)


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the base rules and aren't outliers of their
    language and source."""
    rows, names = _plainly_named(docs)
    stats = staged(quality_outliers.with_statistics(rows, text=names["text"]), "described-documents")
    return _renamed_back(quality_outliers.judge(stats, lang=names["lang"], source=names["source"]).where("kept"), names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, that of the smallest id; rows
    are told apart by a key of their own, as ids may be repeated or null."""
    rows, names = _plainly_named(docs)
    keyed = staged(rows.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash_dedup.simhash_groups(keyed, doc_id="row_key", text=names["text"], words=3, max_distance=2).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key"))
    ids = keyed.select("row_key", F.col(names["doc_id"]).alias("id"))
    kept = groups.join(ids, "row_key").groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return _renamed_back(keyed.join(kept, "row_key", "left_semi"), names)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return sequence_packing.pack_documents(docs, tokenizer_path(TOKENIZER_FILE), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder.  What a stage keeps
    is written to the shared folder and read back by the next."""
    docs = jobs.read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
