"""Jobs over a table folder, each applying one corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm import (
    byte_bpe, class_lm, exact_dedup, packing, pii, quality, shingle_join, simhash, source_divergence, syncmers, toxicity, warc_zip,
)
from shiftwise.session import run_dir

#: Vocabulary of the packed sequences, and the one for many languages.
ENGLISH, MULTILINGUAL = "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """Fold of a document: the checksum of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    return exact_dedup.duplicate_groups(table(spark, sf_dir, "documents"), keep="largest")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens for training."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), byte_bpe.vocabulary_file(ENGLISH))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and checksums of all encoded documents and of their decoded text."""
    ranks = byte_bpe.vocabulary_file(MULTILINGUAL)
    coded = byte_bpe.encode_documents(table(spark, sf_dir, "documents"), ranks)
    return byte_bpe.decode_documents(coded, ranks, keep_ids=True).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return simhash.near_duplicate_groups(table(spark, sf_dir, "documents"), width=3, most=3)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    held_out = fold(5) == 0
    labels = table(spark, sf_dir, "labels").where(~held_out)
    scores = toxicity.score_toxicity(table(spark, sf_dir, "documents"), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "abusive", "quoted", "misspelt"
    )


def usefulness(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 poor text, 1 sound but toxic text, 2 sound text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document and the chance that its text is sound."""
    ratings = usefulness(table(spark, sf_dir, "labels"))
    return quality.grade_documents(table(spark, sf_dir, "documents"), ratings)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how like each is to an edited copy and to its neighbour."""
    return syncmers.compare_with_edits(table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: counts of the fixed kinds and the places of all spans."""
    found = pii.find_personal_data(table(spark, sf_dir, "documents"))
    base = F.filter("found", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)).alias(k) for k in pii.BASE_KINDS]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{k}") for n, k in zip(counts, pii.BASE_KINDS, strict=True)]
    return found.select("doc_id", *counts, F.sha2(pii.printed(base), 256).alias("base_sha256"), pii.printed(F.col("found")).alias("spans"))


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a class model of those outside fold 2 of 7."""
    docs, held_out = table(spark, sf_dir, "documents"), fold(7) == 2
    scores = class_lm.score_texts(docs, class_lm.fit_class_model(docs.where(~held_out)))
    return scores.withColumn("held_out", held_out)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written as WARC records into ZIP packages in the run folder, and read back from them."""
    packages = warc_zip.write_packages(table(spark, sf_dir, "pages"), run_dir(spark, "page-packages"))
    records = warc_zip.read_packages(packages, with_payload=False).withColumnRenamed("id", "page_id")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the word use of each source differs from the other sources of its language and from the language."""
    return source_divergence.audit_sources(table(spark, sf_dir, "documents"))


#: What ``source_differences`` returns, in DuckDB SQL over the documents.
SOURCE_DIFFERENCES_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY lang, source, term
), dense AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, count(*) OVER (PARTITION BY g.lang, g.source) AS terms
  FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), shares AS (
  SELECT lang, source, term, n,
         1 + 1000000000::HUGEINT * (n + 5) // (sum(n) OVER (PARTITION BY lang, source) + 5 * terms) AS p,
         1 + 1000000000::HUGEINT * (sum(n) OVER (PARTITION BY lang, term) + 5)
           // (sum(n) OVER (PARTITION BY lang) + 5 * terms) AS q
  FROM dense
), apart AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
  GROUP BY a.lang, a.source, b.source
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(value, 0) AS value
  FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b
    ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN apart ON apart.lang = a.lang AND apart.source = a.source AND apart.item = b.source
), ranked AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 50
"""


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 of their four-word shingles."""
    return shingle_join.similar_groups(table(spark, sf_dir, "documents"), width=4, percent=85)
