"""Build retrieval-augmented LLM prompts from questions. No model is called."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.dates import format_timestamp
from tabloom.functions.text import normalize_query
from tabloom.jobs import job
from tabloom.jobs.search.inputs import load_passages, load_questions, load_stop_words
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.search import keywords
from tabloom.search.context import pack_context, truncate_to_tokens
from tabloom.search.results import join_passages
from tabloom.sources.snapshots import read_table, write_table

# Phone queries get a larger context limit because phone lists are long and the answer may be on any line.
CONTEXT_CHARS, PHONE_CONTEXT_CHARS = 8_000, 20_000


@dataclass(frozen=True)
class PromptTemplate:
    """Static prompt text around the context and question, plus the fallback reply for empty retrieval results."""

    instruction: str = (
        "Дайте ответ, опираясь только на приведённые выдержки.\n\nВыдержки:\n"
    )
    before_question: str = "\n\nВопрос: "
    no_information: str = "По этой теме ничего не нашлось."

    def prompt(self, context: Column, question: Column) -> Column:
        """Concatenate the instruction, context and normalized question."""
        return F.concat(
            F.lit(self.instruction),
            context,
            F.lit(self.before_question),
            normalize_query(question),
        )


@job
def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank passages for each question by term overlap, exact phrases, term proximity and phone numbers."""
    stop_words = load_stop_words(spark, data_dir)
    return keywords.keyword_search(
        load_questions(spark, data_dir), load_passages(spark, data_dir), stop_words
    )


def build_prompts(
    questions: DataFrame,
    ranked_passages: DataFrame,
    wording: PromptTemplate = PromptTemplate(),
) -> DataFrame:
    """Add the packed context and ``prompt`` to each question, or a fallback ``reply`` if nothing was retrieved."""
    is_phone_query = keywords.is_phone_query("question")
    contexts = pack_context(
        ranked_passages.join(
            questions.select("question_id", "question"), "question_id"
        ),
        max_chars=F.when(is_phone_query, PHONE_CONTEXT_CHARS).otherwise(CONTEXT_CHARS),
        max_fragments=F.when(is_phone_query, keywords.PHONE_RESULTS).otherwise(
            keywords.RESULTS
        ),
    )
    with_context = (
        questions.join(contexts, "question_id", "left")
        .fillna({"context": "", "context_chars": 0})
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("passage_ids", "fragments")}
        )
    )
    question = F.coalesce("question", F.lit(""))
    has_context = F.size("fragments") > 0
    return truncate_to_tokens(
        with_context, "context", wording.prompt(F.lit(""), question)
    ).withColumns(
        {
            "status": F.when(has_context, "ready").otherwise("no_information"),
            "prompt": F.when(has_context, wording.prompt(F.col("context"), question)),
            "reply": F.when(~has_context, wording.no_information),
        }
    )


def build_retrieval_audit(prompts: DataFrame) -> DataFrame:
    """Build one audit record per question that has context, with its user, timestamp, text and fragments."""
    return prompts.filter(F.col("status") == "ready").select(
        "question_id",
        format_timestamp("asked_at").alias("asked_time"),
        "user_id",
        normalize_query("question").alias("question"),
        F.size("fragments").alias("fragment_count"),
        "context_chars",
        "passage_ids",
        F.transform("fragments", lambda fragment: F.length(fragment)).alias(
            "fragment_chars"
        ),
        "fragments",
    )


def log_replies(replies: DataFrame, out_dir: str) -> DataFrame:
    """Append each ``question_id`` with the model's ``reply`` and its length to the ``reply_log`` table."""
    entries = replies.select(
        "question_id", "reply", F.length("reply").alias("reply_chars")
    )
    return write_table(entries, f"{out_dir}/reply_log", "append")


@job
def bot_answer_prompts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    wording: PromptTemplate = PromptTemplate(),
) -> DataFrame:
    """Retrieve and pack passages for each question, write ``prompts`` and append to ``audit_log``."""
    out_dir = out_dir or make_run_path(spark, "prompts")
    ranked_passages = join_passages(
        keyword_search(spark, data_dir), load_passages(spark, data_dir)
    )
    prompts = materialize(
        build_prompts(
            load_questions(spark, data_dir).drop("embedding"), ranked_passages, wording
        )
    )
    output_df = prompts.select(
        "question_id",
        "status",
        "passage_ids",
        "context",
        "context_chars",
        "prompt",
        "reply",
    )
    run_concurrently(
        spark,
        lambda: write_table(output_df, f"{out_dir}/prompts"),
        lambda: write_table(
            build_retrieval_audit(prompts), f"{out_dir}/audit_log", "append"
        ),
    )
    return output_df.drop("reply")


@job
def retrieval_audit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replies: DataFrame | None = None,
) -> DataFrame:
    """Log the fragments used in each prompt and any ``replies``, then return the full ``audit_log``."""
    out_dir = out_dir or make_run_path(spark, "prompts")
    bot_answer_prompts(spark, data_dir, out_dir)
    if replies is not None:
        log_replies(replies, out_dir)
    return read_table(spark, f"{out_dir}/audit_log")
