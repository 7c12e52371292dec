"""Corpus jobs: each reads the tables of a folder and returns the full result of one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.divergence import source_divergence
from shelfcast.llm.language import learn_languages, predict_language
from shelfcast.llm.mixing import mixture
from shelfcast.llm.neighbours import nearest
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.passages import repeated_passages
from shelfcast.llm.scoring import score_texts
from shelfcast.llm.simhash import near_duplicates
from shelfcast.llm.similar import similar_documents
from shelfcast.llm.spots import compared_with_edits
from shelfcast.llm.subwords import vocabulary_path
from shelfcast.llm.token_files import read_tokens, write_tokens
from shelfcast.llm.toxicity import ToxicTagger, labelled_texts, learn_toxicity, score_toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def fold(folds: int) -> Column:
    """A document's fold for held-out tests: the CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by code length; fold 2 of 4 is held out of training."""
    docs = documents(spark, folder)
    trees = learn_languages(docs.where(fold(4) != 2))
    return predict_language(docs, trees).withColumn("held_out", fold(4) == 2).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_tagger(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicTagger | None:
    """A tagger learned from the labelled documents outside fold 0 of 5."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    return learn_toxicity(labelled_texts(docs.where(fold(5) != 0), labels))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score, decision and offending spans of every document; fold 0 of 5 is held out of training."""
    docs = documents(spark, folder)
    scored = score_toxicity(docs, toxicity_tagger(spark, docs, folder))
    return scored.select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shingle count, the group it is linked into and its number of links."""
    return similar_documents(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 ids, a row for each piece."""
    return pack_documents(documents(spark, folder), vocabulary_path())


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files in doc_id order and read back, with each one's place and checksum."""
    return read_tokens(write_tokens(documents(spark, folder), vocabulary_path()))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampling probability under the raked shares of sources, languages and topics."""
    return mixture(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited text and of the next document."""
    return compared_with_edits(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth id."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def passages_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that repeats one of an earlier document."""
    return repeated_passages(documents(spark, folder))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and language-model scores of every document; fold 2 of 7 is held out of training."""
    docs = documents(spark, folder)
    return score_texts(docs, docs.where(fold(7) != 2), vocabulary_path()).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def source_words(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and its own words."""
    return source_divergence(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near duplicates it is in."""
    return near_duplicates(documents(spark, folder))
