"""Call a user-supplied model from Spark tasks, isolating per-row errors so the job continues."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# Takes a prompt and returns the reply.
LanguageModel = Callable[[str], str]


def query_model(model: LanguageModel, prompt: Column | str) -> Column:
    """Return the model's reply to each prompt; null if it raises or does not return a string."""

    def generate_replies(prompts: pa.Array) -> pa.Array:
        def call_model(texts: list[str]) -> list[bytes]:
            return [model(text).encode() for text in texts]

        replies = [
            call_with_failure_isolation(call_model, [text])[0]
            for text in prompts.to_pylist()
        ]
        return pa.array(replies, pa.string())

    return F.arrow_udf(generate_replies, "string").asNondeterministic()(prompt)


def call_with_failure_isolation(
    model: Callable[[list[str]], Sequence], texts: list[str]
) -> list[Any]:
    """Return one result per text, bisecting failed batches. A text that fails alone yields None."""
    try:
        return [result for _, result in zip(texts, model(texts), strict=True)]
    except Exception as error:
        if len(texts) == 1:
            logger.warning("The model failed on one text: %r", error)
            return [None]
    mid = len(texts) // 2
    return call_with_failure_isolation(
        model, texts[:mid]
    ) + call_with_failure_isolation(model, texts[mid:])
