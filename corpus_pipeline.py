"""Filter raw documents by quality and toxicity, deduplicate, and pack into training sequences.

Each stage takes a session, the previous stage's output, and the data directory. The classifiers
are trained on that directory's ``documents`` and ``labels``. The three filters return rows
unchanged; see their operators for how null texts, null ids and duplicate rows are handled.

Usage: spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import queries
from postlens.llm.near_dedup import drop_near_duplicates
from postlens.llm.quality import drop_low_quality
from postlens.llm.toxicity import drop_toxic
from postlens.sources.tables import read_table
from postlens.workspace import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low-quality probability above 0.5. Null text is scored as empty."""
    return drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null text is scored as empty."""
    return drop_toxic(docs, queries.toxicity_chain(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id. Null ids are kept."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows into training sequence segments. Null text yields only the end token."""
    return queries.training_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_harmless),
    ("near_dedup", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, arguments.data_folder).write.parquet(arguments.output_folder)
