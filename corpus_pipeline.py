"""Convert raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input columns. Null text is treated as empty, null and duplicate IDs are handled as
documented by each operator, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokentide import filesystem
from tokentide.llm.dedup.exact import drop_exact_duplicates
from tokentide.llm.dedup.near import drop_near_duplicates
from tokentide.llm.dedup.passages import drop_repeats
from tokentide.llm.packing import chunk_documents, pack_pieces
from tokentide.llm.queries import read_table, toxicity_model
from tokentide.llm.toxicity import drop_toxic
from tokentide.runtime import (
    build_session,
    create_scratch_dir,
    workspace,
    materialize_parquet,
)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the documents and labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID in each group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier passages, drop documents that become empty, and update ``n_chars`` if present."""
    deduped_df = drop_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.expr("coalesce(char_length(text), 0L)"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a packed sequence."""
    return pack_pieces(chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("minhash_near_dedup", near_dedup),
    ("suffix_array_dedup", passage_dedup),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet to ``<root>/<stage>`` and read back, and its intermediate
    data is cleaned up. Output is moved to that path only once complete, so an interrupted run with the same
    input and ``root`` resumes after the last completed stage. ``root`` defaults to a scratch directory.
    """
    root = root or create_scratch_dir(spark)
    existing_tables = filesystem.list_child_names(spark, root)
    num_completed = max(
        (
            stage_number
            for stage_number, (name, _) in enumerate(STAGES, 1)
            if name in existing_tables
        ),
        default=0,
    )
    docs = (
        spark.read.parquet(f"{root}/{STAGES[num_completed - 1][0]}")
        if num_completed
        else read_table(spark, sf_dir)
    )
    for name, stage in STAGES[num_completed:]:
        with workspace(spark), filesystem.draft_folder(spark, root) as staging_dir:
            materialize_parquet(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
            filesystem.move_folder(spark, f"{staging_dir}/{name}", f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from a shell or from spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "root",
        help="the folder for the stages' results; give a stopped run's to resume it",
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.root)


if __name__ == "__main__":
    main()
