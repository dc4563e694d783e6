"""The corpus operators over a folder of tables, each a function of (spark, folder).

``folder`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label) as Parquet. Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import language, lattice_lm, licenses, mixing, near_vectors, packing, quality, simhash, token_counts, toxicity
from cadenza.llm.texts import in_fold, unused_name
from cadenza.session import cut_lineage

PACKED_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2  # token id that ends a packed document
DOMAINS = ("web", "books", "forums", "news")
# Target shares: by domain, by language within a domain; sources within these share alike.
WEIGHTS = [{"web": 0.4, "books": 0.3, "forums": 0.1, "news": 0.2}, {"en": 0.7, "de": 0.1, "fr": 0.1, "es": 0.1}, {}]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labelled(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """``doc_id`` and ``label`` from a column of ``labels``."""
    return table(spark, folder, "labels").select("doc_id", F.col(column).alias("label"))


def source_domain() -> Column:
    """The sources carry no domain, so their numbers deal them out to four."""
    number = F.coalesce(F.expr("try_cast(regexp_extract(source, '(\\\\d+)$', 1) AS INT)"), F.lit(0))
    return F.element_at(F.array(*map(F.lit, DOMAINS)), F.pmod(number, F.lit(len(DOMAINS))) + 1)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document by the subword lattice model, a fifth of them held out of its training."""
    return lattice_lm.score_texts(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file(PACKED_TOKENIZER), END_OF_DOCUMENT)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of the same label."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, a quarter of the labels held out of the training."""
    docs, held_out = table(spark, folder, "documents"), in_fold("doc_id", 4, 2)
    model = quality.fit(docs, labelled(spark, folder, "quality").where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a mixture of domains, languages and sources takes, once for each epoch."""
    chosen = mix_documents(table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return chosen.select("doc_id", source_domain().alias("domain"), "lang", "source", "epoch")


def mix_documents(docs: DataFrame, epoch: str = "epoch") -> DataFrame:
    """``docs`` mixed to the target shares of domains, languages and sources, in tokens as they are packed.

    A column that ``epoch`` names, and that ``docs`` must not have, tells in which epoch a row was taken.
    """
    tokens = unused_name(docs, "packed_tokens")
    levels = {"domain": source_domain(), "language": F.col("lang"), "source": F.col("source")}
    counted = packing.with_token_counts(docs, tokenizer_file(PACKED_TOKENIZER), END_OF_DOCUMENT, tokens)
    # The mixture reads its rows several times; tokens are counted once.
    return mixing.mix_sources(cut_lineage(counted), levels, WEIGHTS, F.col(tokens), epoch=epoch).drop(tokens)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, a fifth of the labels held out of the training."""
    docs, held_out = table(spark, folder, "documents"), in_fold("doc_id", 5, 0)
    model = toxicity.fit(docs, labelled(spark, folder, "toxic").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = table(spark, folder, "documents")
    return licenses.find_licenses(docs, licenses.fit(docs))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents by SimHash over four-word shingles, at most four bits apart."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, a fifth of them held out of the training."""
    docs, held_out = table(spark, folder, "documents"), in_fold("doc_id", 5, 0)
    found = language.predict_language(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
