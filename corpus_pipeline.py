"""Build a training mix from raw documents: `python corpus_pipeline.py DATA OUTPUT`.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input schema, including any extra columns. Null text is treated as empty,
text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, when

from sitemill.llm.decontamination import drop_contaminated
from sitemill.llm.jobs import SOURCE_WEIGHTS, TOXIC_FROM, training_labels
from sitemill.llm.lines import drop_common_lines
from sitemill.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from sitemill.llm.simhash import drop_near_duplicates
from sitemill.llm.toxicity import ToxicityModel
from sitemill.plans.workspace import Checkpoint, working_tables
from sitemill.session import build_session
from sitemill.sources.files import Location
from sitemill.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is classified as toxic. Duplicate rows are kept or dropped together."""
    model = ToxicityModel.train(docs, training_labels(spark, sf_dir))
    return docs.filter(model.score("text") < TOXIC_FROM)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least 10 documents. Keep all rows and update `n_chars` on modified ones."""
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", length("text"))
    row = when(col("n_dropped") > 0, updated_doc).otherwise(col("document"))
    return drop_common_lines(docs, min_documents=10).select(inline(array(row)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID per near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of words overlap the benchmark. Duplicate rows are dropped together."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=13, hit_percent=5
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, with up to three copies per row, numbered by `copy_no`.

    Any existing `copy_no` column is overwritten. Duplicate rows each get the same number of copies.
    """
    return apply_mix(
        docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_copies=3)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = Checkpoint()
    for _, stage in STAGES:
        with working_tables() as keep:
            docs = keep(checkpoint.save(stage(spark, docs, sf_dir)))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="the folder to write to")
    args = parser.parse_args()
    spark = build_session("sitemill corpus pipeline")
    with Location(spark, args.output).published() as staging:
        run(spark, args.data).write.parquet(staging)


if __name__ == "__main__":
    main()
