"""Sender lookup, command routing and attachment text extraction for chat messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.routing import Route, route_by_keywords
from tabloom.functions.text import drop_leading_words
from tabloom.jobs import job
from tabloom.operators.joins import flag_existing_keys, lookup
from tabloom.plans.skew import lookup_join
from tabloom.sources.catalog import load_table
from tabloom.sources.documents import assemble_pages

PDF_MIME_TYPE = "application/pdf"
DOCUMENT_ROUTE_LABEL = "document"
REMEMBER_ROUTE = Route("remember", ("запомни",))
FORGET_ROUTE = Route("forget", ("забудь, что",))
DEDUPE_ROUTE = Route("dedupe", ("удалить дубликаты",))

# Assistant commands in priority order; the first match wins.
COMMAND_ROUTES = (
    Route("help", ("добавить информацию",)),
    Route("feedback", ("обратная связь /feedback",), match="within"),
    REMEMBER_ROUTE,
    FORGET_ROUTE,
    Route("exit", ("выйти",)),
    DEDUPE_ROUTE,
    Route("user_count", ("сколько бортпроводников",)),
    Route("thanks", ("спасибо",)),
    Route("correction", ("исправить",), ignore_case=False),
    Route("suggestion", ("добавить",), ignore_case=False),
    Route(
        "clarify", ("телефон", "почта", "питание"), match="equals", ignore_case=False
    ),
)


def route_message(routes: Sequence[Route] = COMMAND_ROUTES) -> Column:
    """Return the route label for a message, assuming its sender is registered."""
    text = F.col("message_text")
    return (
        F.when(F.col("attachment").isNotNull(), DOCUMENT_ROUTE_LABEL)
        .when(text.isNull() | (text == ""), "empty")
        .otherwise(route_by_keywords(text, routes))
    )


def extract_note_text() -> Column:
    """Extract the text to store from a remember command."""
    return drop_leading_words(F.replace("message_text", F.lit(":")), 1)


def extract_forget_phrase() -> Column:
    """Extract the phrase that identifies the passages to delete from a forget command."""
    return drop_leading_words("message_text", 2)


def load_commands(spark: SparkSession, data_dir: str, command: Route) -> DataFrame:
    """Load ``message_id`` and ``message_text`` for distinct messages from registered users that match ``command``."""
    messages = load_table(spark, data_dir, "chat_messages").select(
        "message_id", "user_id", "message_text"
    )
    matched = messages.filter(command.applies_to(F.col("message_text"))).distinct()
    return lookup_join(
        matched,
        load_table(spark, data_dir, "crew").select("user_id"),
        "user_id",
        "semi",
    ).drop("user_id")


def read_attachments(messages: DataFrame, crew: DataFrame) -> DataFrame:
    """Return one row per distinct message with an attachment, with its ``status`` and, if ``ok``, its text."""
    attachments = messages.filter(F.col("attachment").isNotNull()).select(
        "message_id", "user_id", "attachment.*"
    )
    flagged = flag_existing_keys(attachments, crew, "user_id", "registered")
    rejection_reason = F.when(~F.col("registered"), "no_access").when(
        ~F.col("mime_type").eqNullSafe(PDF_MIME_TYPE), "not_pdf"
    )
    documents = assemble_pages(
        flagged, F.col("pages"), rejection_reason
    ).dropDuplicates(["message_id"])
    return documents.select(
        "message_id", "file_name", "status", "page_count", "full_text"
    )


@job
def document_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each uploaded document and flag those that are rejected, unreadable or blank."""
    return read_attachments(
        load_table(spark, data_dir, "chat_messages"),
        load_table(spark, data_dir, "crew"),
    )


@job
def message_routing(
    spark: SparkSession, data_dir: str, routes: Sequence[Route] = COMMAND_ROUTES
) -> DataFrame:
    """Look up each message's sender and label the message with the first matching route."""
    route = route_message(routes)
    # Label before deduplicating to avoid shuffling the message text.
    labelled = load_table(spark, data_dir, "chat_messages").select(
        "message_id", "user_id", route.alias("route")
    )
    crew = load_table(spark, data_dir, "crew").withColumn("registered", F.lit(True))
    return lookup(
        labelled.distinct(), crew, "user_id", ["tab_number", "surname", "registered"]
    ).select(
        "message_id",
        "user_id",
        "tab_number",
        "surname",
        F.when(F.col("registered"), F.col("route"))
        .otherwise("no_access")
        .alias("route"),
    )
