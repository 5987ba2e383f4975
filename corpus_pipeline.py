"""From raw documents to training batches, as a chain of stages.

Each stage takes (spark, docs, root) and returns a DataFrame. ``docs`` is what the
stage before returned, stored and read again; ``root`` is the folder of the input
tables. All stages but the last return the columns of ``documents``, any further ones
included. An empty table gives an empty one. A NULL text counts as an empty one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.llm import mixing, near_duplicates, packing, repeats, tokens, toxicity
from hypewatch.session import materialize
from hypewatch.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that are not toxic by the model learned from the labels."""
    model = toxicity.train(docs, spark.read.parquet(table_path(root, "labels")))
    judged = toxicity.score(docs.select(F.struct("*").alias("document"), "text"), model)
    return judged.where("predicted = 0").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents without words or without an id stay, and so do rows that share the smallest id.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    others = (groups.where("doc_id != component_id").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct())
    return docs.join(others, (F.col("doc_id") == F.col("_id")) & (F.hash("text") == F.col("_version")), "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of more than 50 words that occur again out of the texts.

    Documents of which nothing is left go.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    cut = repeats.remove_repeats(docs.select("doc_id", "text", others), 51, words=True)
    return (cut.withColumn("text", F.col("kept").cast("string")).where("n_removed = 0 or length(text) > 0").select("document.*", "text")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the target weight of its source asks for."""
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixing.mix(sized).where("copies > 0").select("document", copies).select("document.*")


def pack_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents into batches of about the same number of tokens.

    Each row is a sequence to train on: the document with its text, its number of tokens,
    and the bucket, shard and batch it belongs to. Columns of these names are replaced.
    """
    added = ["n_tokens", "bucket", "shard", "batch", "padding"]
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("document")
    counted = tokens.with_token_count(docs.select("doc_id", document, "text"), tokens.share_vocabulary(spark))
    return packing.pack(materialize(counted)).select("document.*", *added)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
