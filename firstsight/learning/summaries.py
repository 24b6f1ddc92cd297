"""Generate one-sentence pattern summaries for alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.functions.text import trim
from firstsight.learning.models import LanguageModel, query_model
from firstsight.learning.triage import TriageModel
from firstsight.operators.alerts import Enricher

SUMMARY_PROMPT = """In one sentence, tell an on-call engineer what went wrong. Words in angle \
brackets stand for masked values.

%s"""

_LEVEL = r"(?i:\b(fatal|critical|error|warn(?:ing)?|info|debug)\b)"
_LOGGER = r"(?U)(?<![\w./-])(\p{Ll}{2,20}(?:\.\p{Ll}{2,20}){1,2})(?![\w./-])"
_MESSAGE_FIELD = r'"(?:message|msg)"\s*:\s*"((?:[^"\\]++|\\.)++)'
# The log header before the message body: masked timestamps and IDs, the level and the logger.
_HEADER = rf"^(?:<[\w-]+>|{_LEVEL}|{_LOGGER}|[\[\]:#| -])++"
# Trailing sentences or stack trace frames.
_REMAINDER = r"(?:[.!?] \p{Lu}|:? at \w+\.\w+).*"


def language_model_summary_enricher(model: LanguageModel) -> Enricher:
    """Return an enricher that summarizes with a language model. Failed queries yield no summary."""

    def summarize(patterns: DataFrame) -> DataFrame:
        response = query_model(
            model, F.format_string(SUMMARY_PROMPT, "sanitized_message")
        )
        summaries = patterns.select("fingerprint", trim(response).alias("summary"))
        return summaries.filter("summary != ''")

    return summarize


def extractive_summaries(patterns: DataFrame) -> DataFrame:
    """Summarize each pattern offline from its log level, logger and first sentence.

    For example "Error in shop.orders: no route to <IPv4>."
    """
    return _with_summary(patterns).select("fingerprint", "summary")


def summary_triage_enricher(state: DataFrame) -> Enricher:
    """Return an offline enricher that adds a summary, severity and category.

    Severity and category come from a model trained on ``state``. An empty pattern gets a null
    summary. If any step fails, no field is populated.
    """

    def enrich(patterns: DataFrame) -> DataFrame:
        enriched = _with_summary(TriageModel.train(state).predict(patterns))
        summary_expr = "if(sanitized_message = '', null, summary) AS summary"
        return enriched.selectExpr("fingerprint", summary_expr, "severity", "category")

    return enrich


def _with_summary(patterns: DataFrame) -> DataFrame:
    pattern = F.col("sanitized_message")
    message = F.coalesce(_first_match(pattern, _MESSAGE_FIELD), pattern)
    first_sentence = F.regexp_replace(
        F.regexp_replace(message, _HEADER, ""), _REMAINDER, ""
    )
    parsed = patterns.select(
        *patterns.columns,
        F.coalesce(
            F.initcap(_first_match(pattern, _LEVEL)), F.lit("New message")
        ).alias("level"),
        _first_match(pattern, _LOGGER).alias("logger"),
        F.btrim(first_sentence, F.lit(" .,:;!?")).alias("statement"),
    )
    return parsed.selectExpr(
        *patterns.columns,
        """concat(concat_ws(' in ', level, logger),
                  if(statement = '', ' without readable text', ': ' || statement),
                  '.') AS summary""",
    )


def _first_match(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
