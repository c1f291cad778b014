"""Jobs that write persistent tables for training or for later incremental runs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.corpus import read_corpus
from tillroll.llm.exact_dedup import DedupHistory, drop_exact_duplicates, index_history
from tillroll.llm.jobs import BYTE_VOCABULARY, SEQUENCE_LENGTH, encode_with_eos
from tillroll.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tillroll.llm.token_counts import apply_edits, count_tokens, with_edits
from tillroll.llm.tokenizing import get_tokenizer_path
from tillroll.sources.tables import table_path
from tillroll.sources.workspace import resolve_output_folder, scratch, write_table


def write_sequences(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the training ``sequences`` planned by `pack_documents`, including their token IDs."""
    path = f"{resolve_output_folder(spark, output_dir)}/sequences"
    encoded_df = encode_with_eos(read_corpus(spark, input_dir), tokenizer_dir)
    with scratch(spark, compression="zstd") as materialise:
        pieces_df = materialise(split_into_pieces(encoded_df, SEQUENCE_LENGTH))
        # One task packs an entire shard, so pass only the lengths and join the token IDs back later.
        plan_df = pack_pieces(
            pieces_df.select("doc_id", "piece", "length"), SEQUENCE_LENGTH
        )
        packed_df = pieces_df.join(plan_df.drop("length"), ["doc_id", "piece"])
        return write_table(assemble_sequences(packed_df), path)


def count_document_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write per-document ``token_counts``, with the segment trees needed for incremental updates."""
    tokenizer_path = get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    counts_df = count_tokens(read_corpus(spark, input_dir), tokenizer_path)
    return write_table(
        counts_df, f"{resolve_output_folder(spark, output_dir)}/token_counts"
    )


def update_token_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    counts_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Apply the input ``edits`` table to existing counts and write the updated ``token_counts``.

    ``counts_dir`` is the output directory of `count_document_tokens` or of the previous update.
    """
    counts_df = spark.read.parquet(f"{counts_dir}/token_counts")
    pending_df = with_edits(
        counts_df, spark.read.parquet(table_path(input_dir, "edits"))
    )
    updated_df = apply_edits(
        pending_df, get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return write_table(
        updated_df, f"{resolve_output_folder(spark, output_dir)}/token_counts"
    )


def index_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``digest_index`` of a corpus, used to deduplicate later batches."""
    path = f"{resolve_output_folder(spark, output_dir)}/digest_index"
    return index_history(read_corpus(spark, input_dir), path).index


def remove_seen_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    history_dir: str,
    index_dir: str,
) -> DataFrame:
    """Deduplicate documents by text, both within the input and against a historical corpus.

    ``history_dir`` and ``index_dir`` are the input and output directories of `index_documents`.
    The result is written to ``unseen``, which other jobs can use as their input directory.
    """
    path = table_path(f"{resolve_output_folder(spark, output_dir)}/unseen", "documents")
    index_df = spark.read.parquet(f"{index_dir}/digest_index")
    history = DedupHistory(read_corpus(spark, history_dir), index_df)
    return write_table(
        drop_exact_duplicates(read_corpus(spark, input_dir), history), path
    )
