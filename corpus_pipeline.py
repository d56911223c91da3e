"""Turn raw documents into training batches: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the document schema. ``sf_dir`` contains ``documents`` and ``benchmark``.

The first stage drops null and empty texts, and the second drops duplicate rows. Null ids sort last
wherever order matters, long texts are never truncated, extra columns pass through regardless of
their names, and empty input produces no batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import decontamination, fertility, jaccard, packing, substrings
from tillbook.llm.cli import build_parser
from tillbook.llm.plans import END_ID, quality_vocabulary, table, training_vocabulary
from tillbook.llm.tasks import store_step
from tillbook.session import get_or_create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive, or tokenization outliers for their language."""
    return fertility.drop_low_quality(docs, quality_vocabulary())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage and recompute ``n_chars``."""
    deduplicated_df = substrings.remove_repeated_passages(docs)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token id sequences and assign each a position in a batch."""
    return packing.pack_texts(docs, training_vocabulary(), END_ID)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order. Each result is written as Parquet and read by the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_step(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    options = build_parser(__doc__).parse_args()
    run(get_or_create_session(), options.data).write.parquet(options.output)
