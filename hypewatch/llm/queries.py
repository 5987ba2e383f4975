"""The operators applied to the tables of one folder; each takes (spark, root)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypewatch.llm import (codes, fingerprints, language, manifest, minhash, mixing, near_duplicates, nearest, neighbours, packing, repeats, tokens, toxicity,
                           url_filter)
from hypewatch.session import materialize
from hypewatch.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    In the edited copy the last quarter is replaced by the start of the next
    document, so ``near_edited`` shows how the likeness reacts to an edit and
    ``near_next`` what it is between neighbours.
    """
    docs = (_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("runs", fingerprints.run_hashes(F.col("text")))
            .select("doc_id", "text", fingerprints.fingerprint(F.col("text"), F.col("runs")).alias("print")))
    pairs = neighbours.with_next(docs, "doc_id", {"text": "next_text", "print": "next_print"})
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = (pairs.withColumn("n_chars", n.cast("bigint"))
              .withColumn("edited", F.concat(F.substr("text", F.lit(1), n - cut), F.substr("next_text", F.lit(1), cut)))
              .drop("text", "next_text")
              .withColumn("runs", fingerprints.run_hashes(F.col("edited")))
              .withColumn("edited_print", fingerprints.fingerprint(F.col("edited"), F.col("runs"))))
    return edited.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur again."""
    cut = repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents")).drop("version")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken when the sources are mixed to their target weights."""
    docs = _table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).cast("bigint").alias("taken"), "source", "copies")


#: (verdict, host, path)
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rule or host reputation.

    Nobody has labelled the pages, so their outcomes come from signs of their prose.
    """
    pages = _table(spark, root, "pages").select("page_id", "url", url_filter.page_outcome(F.col("html")).alias("bad"))
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def length_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of documents of about the same number of tokens."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return packing.pack(materialize(tokens.with_token_count(docs, tokens.share_vocabulary(spark))))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, root, "embeddings").select("vec_id", nearest.scaled(F.col("embedding")).alias("v"))
    return nearest.top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labels; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = _table(spark, root, "labels").where(~held_out)
    return toxicity.score(docs, toxicity.train(docs, labels))


def section_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return tokens.section_tokens(_table(spark, root, "documents"), tokens.share_vocabulary(spark))


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """The proof of every document in the manifest of all, and whether a copy passes it.

    In the copies to be judged, every seventh document (by a hash of its id) has a wrong n_chars.
    """
    docs = _table(spark, root, "documents")

    def leaf(n_chars):
        return manifest.sha256(*map(manifest.field, (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))))

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                         F.when(changed, leaf(F.col("n_chars").cast("decimal(20,0)") + 1)).alias("copy"))
    proven = manifest.prove(leaves, "lang", "doc_id", "leaf")
    folded = manifest.fold(F.coalesce("row.copy", "row.leaf"), F.col("proof"))
    return (proven.select("row.doc_id", "row.leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as a code of four bytes, and what is lost by it for itself and for all vectors of its label."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "label", nearest.scaled(F.col("embedding")).alias("v"))
    coded, books = codes.encode(vectors)
    coded = coded.select("row.vec_id", "row.label", "code", "error")
    lost = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return (coded.join(lost, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codes.digest(books)).alias("codebooks_sha256")))


def verified_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document by signatures, and which one of each group is kept."""
    groups = minhash.near_duplicates(_table(spark, root, "documents")).drop("version")
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
