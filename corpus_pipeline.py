"""From raw documents to token ids in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written and
read again before the next. All but the last keep the columns of ``documents``: ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``. Other columns are kept too, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutytrace.llm import bpe, jobs, language, mixing, near_duplicates, privacy
from dutytrace.llm.frames import read, stored


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _bundled(docs: DataFrame) -> DataFrame:
    """``docs`` with its further columns in one struct, out of the way of those that an operator adds."""
    more = [F.col(f"`{c}`") for c in docs.columns if c not in COLUMNS]
    return docs.select(*COLUMNS, *([F.struct(*more).alias("_more")] if more else []))


def _unbundled(df: DataFrame, docs: DataFrame) -> DataFrame:
    """``df``, made from bundled ``docs``, with the columns of ``docs``."""
    return df.select(*[F.col(c) if c in COLUMNS else F.col("_more")[c].alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill in missing languages; texts in which none can be told go."""
    found = language.identify(_bundled(docs), language.fit(docs)).where("not ambiguous")
    return _unbundled(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return _unbundled(near_duplicates.without(_bundled(docs), copies), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets."""
    found = privacy.find(_bundled(docs)).withColumn("text", privacy.masked("text"))
    return _unbundled(found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target weights: a document leaves, stays or is repeated."""
    copies = mixing.mix(docs).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc_id")
    bundled = _bundled(docs)
    return _unbundled(bundled.join(copies, "doc_id"), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, jobs.word_vocabulary(), keep=["doc_id", "source"])


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the table ``documents``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
