"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.llm import stages

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("line_dedup", stages.dedup_lines),
    ("simhash_near_dedup", stages.dedup_near_copies),
    ("benchmark_decontamination", stages.decontaminate),
    ("source_mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in a data directory and return the training mixture."""
    return stages.run_stages(spark, sf_dir, STAGES)
