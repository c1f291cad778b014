"""Keyed, format-preserving pseudonymisation of PII using only native Spark expressions."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from tillroll.functions.arrays import bind
from tillroll.llm.feistel import permute
from tillroll.llm.personal_formats import PII_FORMATS, PiiFormat, interleave

SECRET_CONFIG_KEY = "spark.tillroll.pseudonyms.secret"
INSECURE_DEFAULT_SECRET = "not secret"

# A match must not be part of a longer word or a longer dotted number.
_BEFORE = r"(?<![\p{L}\d_])(?<!\d\.(?=\d))"
_AFTER = r"(?![\p{L}\d_]|\.\d)"
_PII_PREFILTER_PATTERN = r"[\d@]"

logger = logging.getLogger(__name__)


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, or a public default suitable only for testing."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        logger.warning(
            "%s is not set; anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    return secret or INSECURE_DEFAULT_SECRET


def secret_fingerprint(secret: str) -> str:
    """Return a fingerprint that identifies a secret without revealing the pseudonymisation key."""
    return hashlib.pbkdf2_hmac(
        "sha256", secret.encode(), b"fingerprint", 100_000, 8
    ).hex()


def pseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms.

    Returns ``doc_id``, the rewritten ``text``, and ``found``, which lists the ``kind`` and
    ``pseudonym`` of each replacement.

    Card numbers, IBANs, social security and phone numbers, IP addresses, dates and email local
    parts are permuted among the valid values of their format. For a given secret, equal values get
    the same pseudonym across documents and runs, regardless of separators, and different values
    never collide. As with any permutation, a value can map to itself by chance (about one date in
    73,000). Values that fail validation, such as 30 February, are left unchanged.

    A null text stays null and has no matches. Each input row produces one output row, even if its
    id is duplicated or null, and there is no shuffle. The key derived from the secret appears in
    the query plan, so protect event logs as you would the secret.
    """
    result = docs.select(
        "doc_id", pseudonymise_column(col("text"), secret, formats).alias("result")
    )
    return result.select("doc_id", "result.text", "result.found")


def pseudonymise_column(
    text: Column, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Pseudonymise one column, returning a struct of ``text`` and ``found``. See `pseudonymise`."""
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = f"{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in formats)}){_AFTER}"

    def build_result(candidates: Column) -> Column:
        rewritten = interleave(split(text, pattern), candidates["pseudonym"])
        found = F.filter(candidates, lambda candidate: candidate["kind"].isNotNull())
        new_text = when(size(found) > 0, rewritten).otherwise(text)
        return struct(new_text.alias("text"), found.alias("found"))

    prefiltered = when(text.rlike(_PII_PREFILTER_PATTERN), text).otherwise("")
    matches = regexp_extract_all(prefiltered, lit(pattern), 0)
    return bind(
        transform(matches, lambda value: _pseudonymise_match(value, key, formats)),
        build_result,
    )


def _pseudonymise_match(
    value: Column, key: str, formats: Sequence[PiiFormat]
) -> Column:
    """Return a match's ``kind`` and ``pseudonym``, or null and the original value if invalid."""

    def build_replacement(kind: Column) -> Column:
        def dispatch_by_kind(func: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(*(when(kind == fmt.kind, func(fmt)) for fmt in formats))

        parsed = dispatch_by_kind(lambda fmt: fmt.read(value))
        permuted = bind(parsed, lambda digits: permute(digits, key, kind))
        formatted = bind(
            permuted,
            lambda values: dispatch_by_kind(lambda fmt: fmt.write(value, values)),
        )
        pseudonym = when(kind.isNull(), value).otherwise(formatted)
        return struct(kind.alias("kind"), pseudonym.alias("pseudonym"))

    kinds = (
        when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), fmt.kind))
        for fmt in formats
    )
    return bind(coalesce(*kinds), build_replacement)
