"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes a Spark session, the previous stage's output and the input directory. All stages
except the last preserve the input columns. Null texts are treated as empty strings, rows with a
null ID are dropped, and an empty input produces an empty plan.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillroll.cli import main
from tillroll.llm.corpus import read_corpus
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.jobs import BYTE_VOCABULARY, build_packing_plan, build_toxicity_model
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.pseudonyms import (
    pseudonymise_column,
    secret_fingerprint,
    get_session_secret,
)
from tillroll.llm.tokenizing import get_tokenizer_path
from tillroll.llm.toxicity import drop_toxic
from tillroll.sources.stages import StageRunner, fingerprint_files
from tillroll.sources.tables import table_path
from tillroll.sources.workspace import resolve_output_folder, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest ID per text and one row per ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in ``text``, preserving nulls, and recompute ``n_chars`` if present."""
    docs = docs.withColumn(
        "text", pseudonymise_column(col("text"), get_session_secret(spark))["text"]
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token IDs into chunks and assign each a position in a sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage writes a same-named table for the next to read.

    A rerun with the same output directory resumes from the first incomplete stage, provided the
    input files, the secret and the vocabulary path are unchanged.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    runner = StageRunner(
        spark, f"{output_root}/stages", _input_fingerprint(spark, sf_dir)
    )

    def run_stage(
        stage: Callable[..., DataFrame], input_df: DataFrame, path: str
    ) -> None:
        write_table(stage(spark, input_df, sf_dir), path)

    for name, stage in STAGES:
        runner.run(name, partial(run_stage, stage, docs, f"{output_root}/{name}"))
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    files_fingerprint = fingerprint_files(
        spark, [table_path(sf_dir, name) for name in ("documents", "labels")]
    )
    return f"{files_fingerprint} {secret_fingerprint(get_session_secret(spark))} {get_tokenizer_path(BYTE_VOCABULARY)}"


if __name__ == "__main__":
    main(jobs={"run": run})
