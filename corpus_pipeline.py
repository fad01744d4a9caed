"""Turn raw documents into a training mix, stage by stage.

    spark-submit --py-files roadwatch.zip corpus_pipeline.py /data/tables /data/training-mix

The folder of tables holds ``documents.parquet``, ``labels.parquet`` (quality
marks to learn from) and ``benchmark.parquet`` (texts to keep out). Each stage
gets what the one before it kept, stored as a table, so a stage can be looked at
and a lost executor costs one stage at most.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm.boilerplate import without_boilerplate
from roadwatch.llm.decontamination import uncontaminated
from roadwatch.llm.mixing import WEIGHTS, document_levels, mix_sources
from roadwatch.llm.near_duplicates import one_of_each
from roadwatch.llm.quality import good_documents
from roadwatch.llm.tables import stored, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return without_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    return uncontaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents with the epochs that use them."""
    return mix_sources(docs, document_levels(), WEIGHTS)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table to the mix."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-stage")
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    from roadwatch.session import build_session

    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
