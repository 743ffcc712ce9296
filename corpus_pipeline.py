"""Pipeline from raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage is a function `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the input tables and
labels. A stage consumes the full output of the previous one. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from opsframe.llm import pipeline

STAGES = [
    ("quality_rules", pipeline.keep_good_quality),
    ("toxicity", pipeline.drop_toxic),
    ("simhash_near_dedup", pipeline.drop_near_copies),
    ("substring_dedup", pipeline.cut_repeated_passages),
    ("packing", pipeline.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in shared scratch storage."""
    return pipeline.run_stages(spark, sf_dir, [stage_fn for _, stage_fn in STAGES])
