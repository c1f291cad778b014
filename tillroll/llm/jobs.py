"""Jobs that run each operator on a full table in an input directory, with production parameters.

Jobs with large outputs return checksums instead, so that two runs can be compared.
Vocabularies are loaded from ``tokenizer_dir``, which defaults to the path in ``TOKENIZER_DIR``.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    lower,
    sha2,
    size,
)

from tillroll.llm.bpe import encode_texts
from tillroll.llm.corpus import (
    deduplicate_by_id,
    read_corpus,
    read_embeddings,
    read_labels,
    text_or_empty,
)
from tillroll.llm.embedding_dedup import near_duplicate_vectors
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.packing import split_into_pieces, pack_pieces
from tillroll.llm.pseudonyms import pseudonymise, get_session_secret
from tillroll.llm.quality import score_quality, train_quality
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokenizing import (
    count_packed_ids,
    tokenize_documents,
    get_tokenizer_path,
)
from tillroll.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillroll.sources.workspace import resolve_output_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024
TEXT_SIMILARITY_THRESHOLD = 0.85
VECTOR_SIMILARITY_THRESHOLD = 0.93

# Brute-force DuckDB reference queries for three of the jobs, used to check their results in tests.
EXACT_DUPLICATES_SQL = (files(__package__) / "sql/exact_duplicates.sql").read_text(
    "utf-8"
)
NEAR_DUPLICATES_SQL = (files(__package__) / "sql/near_duplicates.sql").read_text(
    "utf-8"
)
SIMILAR_VECTORS_SQL = (files(__package__) / "sql/similar_vectors.sql").read_text(
    "utf-8"
)


def find_exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the largest id among the documents with identical text."""
    decisions = exact_duplicates(read_corpus(spark, input_dir))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return decisions.select(
        "doc_id", "keep_id", "group_size", "kept", digest, "in_history"
    )


def find_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using five-word shingles."""
    return near_duplicates(read_corpus(spark, input_dir), TEXT_SIMILARITY_THRESHOLD)


def find_similar_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each embedding's matches and near-duplicate group among those with the same label."""
    return near_duplicate_vectors(
        read_embeddings(spark, input_dir), VECTOR_SIMILARITY_THRESHOLD, "label"
    )


def rate_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for quality. A third are ``held_out``: their labels are not trained on.

    The only metadata feature is a size class, derived from the text so that it cannot be stale.
    """
    size_class = floor(log2(length(text_or_empty()) + 1))
    docs = read_corpus(spark, input_dir).select(
        "doc_id", "text", size_class.alias("size_class")
    )
    held_out = _fold_id(3) == 1
    labels = read_labels(spark, input_dir, "quality").filter(~held_out)
    scored = score_quality(docs, train_quality(docs, labels, metadata=["size_class"]))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def rate_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth are ``held_out``: their labels are not trained on."""
    held_out = _fold_id(5) == 0
    model = build_toxicity_model(spark, input_dir, held_out)
    scored = score_toxicity(read_corpus(spark, input_dir), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def build_toxicity_model(
    spark: SparkSession, input_dir: str, held_out: Column | bool = False
) -> ToxicityModel:
    """Train a toxicity model on the documents and labels in ``input_dir``."""
    labels = read_labels(spark, input_dir, "toxic").filter(~lit(held_out))
    return train_toxicity(read_corpus(spark, input_dir), labels)


def pseudonymise_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms keyed by the session's secret."""
    docs = read_corpus(spark, input_dir)
    return pseudonymise(docs, get_session_secret(spark)).withColumn(
        "n_replaced", size("found")
    )


def encode_and_decode(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and return digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    return encode_texts(
        read_corpus(spark, input_dir), tokenizer_path, with_decoded=True
    ).select(
        "doc_id",
        count_packed_ids(col("ids")).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def export_token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ``token_files``, read them back, and return counts and checksums."""
    path = f"{resolve_output_folder(spark, output_dir)}/token_files"
    write_token_files(
        encode_with_eos(read_corpus(spark, input_dir), tokenizer_dir), path
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        count_packed_ids(col("ids")).alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def pack_documents(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each piece."""
    return build_packing_plan(read_corpus(spark, input_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute the training sequence and offset of each document piece.

    A null or empty text produces one piece containing only the EOS token. Rows with a null id are
    dropped, and rows that share an id are deduplicated by keeping the greatest text.
    """
    pieces = split_into_pieces(encode_with_eos(docs, tokenizer_dir), SEQUENCE_LENGTH)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, SEQUENCE_LENGTH)


def encode_with_eos(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    """Tokenize each document for training and append the EOS token."""
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return tokenize_documents(
        docs, get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir), EOS_TOKEN_ID
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
