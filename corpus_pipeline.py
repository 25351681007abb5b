"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where ``docs`` are the documents that the stage before
kept and ``sf_dir`` is the folder of the source tables, and returns a DataFrame. All stages but
the last return documents with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import UNDETERMINED, language_of, learn_languages
from tessera.llm.mixing import mix_documents
from tessera.llm.packing import TOKENIZER_FILE, pack_documents
from tessera.llm.quality import THRESHOLD, learn_quality, quality_of
from tessera.llm.shingle_join import link_documents
from tessera.llm.store import ROW, numbered, stored
from tessera.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_of(F.col("text"), model) >= THRESHOLD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language that can be told. If no document has a language to learn from,
    only those without a letter are dropped."""
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["lang"] != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row, that with the smallest id, of each group of near duplicates. Of rows with the
    same id any may stay; rows without an id come last."""
    rows = numbered(docs, "documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    links = link_documents(rows.select(place.alias("place"), "text"), "place")
    spare = stored(links.where("component_id != place").select(f"place.{ROW}"), "near-duplicates")
    return rows.join(spare, ROW, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents by their sources' weights, some twice, and puts them in training order."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
