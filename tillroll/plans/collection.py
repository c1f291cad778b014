"""Jobs that plan data collection: location discovery, request manifests and pending requests."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    max_by,
    octet_length,
    sha2,
    size,
    struct,
)

from tillroll.functions.periods import EXTRA_PERIODS, YEARS, build_period_tokens
from tillroll.functions.urls import REPORT_BASE_URL
from tillroll.operators.forms import (
    FIRST_LOCATION_POS,
    LAST_LOCATION_POS,
    extract_location_codes,
    extract_location_options,
    build_location_list,
    extract_page_elements,
    request_manifest,
)
from tillroll.operators.reports import EMPTY, LOADED, SINGLE_ROW
from tillroll.plans.inputs import read_parsed_reports
from tillroll.session import session_settings
from tillroll.sources.documents import (
    SMALL_FILE_SETTINGS,
    read_page_folder,
    save_page_folder,
)
from tillroll.sources.tables import read_documents, read_table
from tillroll.sources.workspace import (
    resolve_output_folder,
    scratch_folder,
    write_table,
)

PAGE_KINDS = ("form", "report", "sector")


def extract_form_options(
    spark: SparkSession, input_dir: str, *, tag: str = "option"
) -> DataFrame:
    """Extract the text of every option (or other ``tag``) from each form, in document order."""
    forms = read_documents(spark, input_dir, "form_pages")
    return extract_page_elements(forms, tag).withColumnRenamed("text", "option_text")


def discover_locations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_pos: int = FIRST_LOCATION_POS,
    last_pos: int = LAST_LOCATION_POS,
) -> DataFrame:
    """Build the ordered list of locations to request, using the stored forms.

    Options from ``first_pos`` to ``last_pos`` are treated as locations. Duplicate codes are kept,
    and ``Statewide`` is appended last. Writes ``locations``.
    """
    locations = _read_location_list(spark, input_dir, first_pos, last_pos)
    return write_table(
        locations, f"{resolve_output_folder(spark, output_dir)}/locations"
    )


def summarize_location_lists(
    spark: SparkSession,
    input_dir: str,
    *,
    first_pos: int = FIRST_LOCATION_POS,
    last_pos: int = LAST_LOCATION_POS,
) -> DataFrame:
    """Return each form's location count and first five codes, to help detect shifted positions."""
    forms = read_documents(spark, input_dir, "form_pages")
    location_codes = forms.select(
        "page_id",
        extract_location_codes(col("html"), first_pos, last_pos).alias("codes"),
    )
    return location_codes.select(
        "page_id",
        size("codes").alias("n_locations"),
        F.slice("codes", 1, 5).alias("first_five"),
    )


def build_request_manifest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    base_url: str = REPORT_BASE_URL,
    years: Sequence[int] = YEARS,
    extra_periods: Sequence[str] = EXTRA_PERIODS,
    levels: Sequence[str] = ("2",),
    first_pos: int = FIRST_LOCATION_POS,
    last_pos: int = LAST_LOCATION_POS,
) -> DataFrame:
    """Build the report URL for each combination of location and sector level.

    Each URL covers all periods. No requests are sent. Writes ``request_manifest``.
    """
    locations = _read_location_list(spark, input_dir, first_pos, last_pos)
    manifest = request_manifest(
        locations, base_url, build_period_tokens(years, extra_periods), levels
    )
    return write_table(
        manifest, f"{resolve_output_folder(spark, output_dir)}/request_manifest"
    )


def list_pending_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_pos: int = FIRST_LOCATION_POS,
    last_pos: int = LAST_LOCATION_POS,
) -> DataFrame:
    """List the locations still to be requested after an interrupted collection.

    A location is complete once it has any valid response, including "no records", even if a later
    request failed. Writes ``pending_requests``.
    """
    locations = _read_location_list(spark, input_dir, first_pos, last_pos)
    attempts = (
        read_parsed_reports(spark, input_dir)
        .groupBy("location_id")
        .agg(
            count("*").alias("n_attempts"),
            max_by("status", struct("fetched_at", "page_id")).alias("last_status"),
            bool_or(col("status").isin(LOADED, SINGLE_ROW, EMPTY)).alias("is_settled"),
        )
    )
    pending = (
        locations.groupBy("location_id")
        .agg(F.min("list_pos").alias("list_pos"))
        .join(attempts, "location_id", "left")
        .fillna({"n_attempts": 0, "is_settled": False})
        .filter(~col("is_settled"))
        .drop("is_settled")
    )
    return write_table(
        pending, f"{resolve_output_folder(spark, output_dir)}/pending_requests"
    )


def load_page_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    page_dir: str | None = None,
) -> DataFrame:
    """Load saved HTML files into a table with one row per document and return their checksums.

    Expects ``KIND/PAGE_ID.html`` files under ``page_dir``. If it is omitted, the stored pages are
    first staged in a temporary directory with that layout. Writes ``documents``, and writes the
    paths of HTML files that do not match the pattern to ``misnamed_files``.
    """
    folder = resolve_output_folder(spark, output_dir)
    has_valid_name = col("page_id").isNotNull()
    with scratch_folder(spark) as staging_dir:
        if page_dir is None:
            save_page_folder(
                _read_stored_pages(spark, input_dir).filter(col("html") != ""),
                staging_dir,
            )
        files = read_page_folder(spark, page_dir or staging_dir)
        with session_settings(spark, SMALL_FILE_SETTINGS):
            write_table(
                files.filter(~has_valid_name).select("path"), f"{folder}/misnamed_files"
            )
            documents = write_table(files.filter(has_valid_name), f"{folder}/documents")
    return documents.select(
        "kind",
        "page_id",
        octet_length("html").cast("bigint").alias("n_bytes"),
        sha2("html", 256).alias("sha256"),
    )


def _read_stored_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    tables = [
        read_table(spark, input_dir, f"{kind}_pages").select(
            lit(kind).alias("kind"), "page_id", "html"
        )
        for kind in PAGE_KINDS
    ]
    return reduce(DataFrame.unionByName, tables)


def _read_location_list(
    spark: SparkSession, input_dir: str, first_pos: int, last_pos: int
) -> DataFrame:
    forms = read_documents(spark, input_dir, "form_pages")
    return build_location_list(extract_location_options(forms, first_pos, last_pos))
