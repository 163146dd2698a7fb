"""Text extraction from multi-page documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.text import to_unicode_pattern
from tabloom.sources.files import list_files, read_listed_files

PageDecoder = Callable[[bytes], Iterable[str | None]]


def assemble_pages(
    df: DataFrame, pages: Column, rejection_reason: Column | None = None
) -> DataFrame:
    """Add ``status`` and, for ``ok`` documents, ``page_count`` and the concatenated pages as ``full_text``.

    The status is ``rejection_reason`` if that is not null, ``failed`` if the array or any page is null,
    ``blank`` if the text is empty or only whitespace, and ``ok`` otherwise.
    """
    text = F.array_join(pages, "")
    status = (
        F.when(pages.isNull() | F.exists(pages, F.isnull), "failed")
        .when(text.rlike(to_unicode_pattern(r"\S")), "ok")
        .otherwise("blank")
    )
    is_ok = F.col("status") == "ok"
    return df.withColumn(
        "status",
        status if rejection_reason is None else F.coalesce(rejection_reason, status),
    ).withColumns(
        {"page_count": F.when(is_ok, F.size(pages)), "full_text": F.when(is_ok, text)}
    )


def extract_documents(
    spark: SparkSession,
    folder: str,
    decoder: PageDecoder,
    extension: str | None = None,
    manifest_df: DataFrame | None = None,
) -> DataFrame:
    """Extract text with ``decoder`` from every file under ``folder``, or only those listed in ``manifest_df``.

    Returns one row per file; files that cannot be read or decoded have the status ``failed``.
    If ``extension`` is set, e.g. to ``pdf``, other files are not decoded and have the status ``not_pdf``.
    """

    @F.udf("array<string>", useArrow=True)
    def decode_pages(content: bytes | None) -> list[str] | None:
        try:
            # Round-trip each page through UTF-8 so invalid text fails this file here, not the whole batch later.
            return (
                None
                if content is None
                else [page.encode().decode() for page in decoder(bytes(content))]
            )
        except Exception:
            # A user-supplied decoder may raise any exception, and one corrupt file must not fail the job.
            return None

    matches_extension = F.col("file_path").endswith(
        f".{extension}" if extension else ""
    )
    pages = decode_pages(F.when(matches_extension, F.col("file_bytes")))
    files_df = read_listed_files(
        list_files(spark, folder) if manifest_df is None else manifest_df, folder
    )
    decoded_df = files_df.select("file_path", pages.alias("pages"))
    return assemble_pages(
        decoded_df, F.col("pages"), F.when(~matches_extension, f"not_{extension}")
    ).drop("pages")
