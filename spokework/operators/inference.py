"""Batch inference with a text or embedding model over the rows of a DataFrame."""

import hashlib
import random
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.operators.lookup import LookupTable
from spokework.plans.sizing import get_core_count, estimate_task_count
from spokework.plans.workspace import checkpoint
from spokework.sources.snapshots import SnapshotStore

Reply = tuple[Any, str | None]


@dataclass(frozen=True)
class Model:
    """A user-supplied model whose ``call`` maps up to ``batch_size`` texts to one response each.

    ``call`` is serialized to the executors, so it should create clients or load weights lazily.
    It should raise one of the ``input_errors`` for permanently invalid input. Any other error is
    treated as transient and retried up to ``retries`` times, with exponential backoff starting at
    about ``first_pause`` seconds. ``concurrency`` caps the number of tasks that call the model,
    for rate-limited services.
    """

    name: str
    call: Callable[..., Sequence[Any]]
    batch_size: int = 64
    concurrency: int | None = None
    input_errors: tuple[type[Exception], ...] = (
        ValueError,
        LookupError,
        ArithmeticError,
    )
    retries: int = 3
    first_pause: float = 0.25


def call_model(
    df: DataFrame,
    prompt: Column,
    model: Model,
    *,
    response_type: str = "string",
    accept: Callable[[Any], Any] = str,
    memo_folder: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Run the model on each row's prompt and add ``response`` and ``error`` columns.

    Prompts are deduplicated and null prompts are skipped. Responses are materialized to shared
    storage before use, so they are stable across repeated reads. ``memo_folder`` enables a
    persistent cache: later runs send only the prompts with no cached response. ``accept`` converts
    a response to ``response_type``; if it raises, the failure is recorded as that prompt's error.

    Set ``unique`` if the prompts are already distinct. This skips the deduplication and join,
    unless ``memo_folder`` or the model's ``concurrency`` is set.
    """
    num_tasks = model.concurrency or estimate_task_count(df)
    if unique and memo_folder is None and not model.concurrency:
        df = checkpoint(df)
        if df.rdd.getNumPartitions() < get_core_count(df.sparkSession):
            df = df.repartition(num_tasks)
        return checkpoint(_run_inference(df, prompt, model, response_type, accept))

    prompt_key = F.unhex(F.sha2(F.concat(F.lit(f"{model.name}\0"), prompt), 256))
    prompts_df = df.where(prompt.isNotNull()).select(
        prompt_key.alias("prompt_key"), prompt.alias("prompt")
    )
    pending_df = prompts_df.distinct()

    def fetch_responses(requests_df: DataFrame) -> DataFrame:
        repartitioned_df = requests_df.repartition(num_tasks)
        return _run_inference(
            repartitioned_df, F.col("prompt"), model, response_type, accept
        ).drop("prompt")

    if memo_folder is None:
        response_lookup = LookupTable(fetch_responses(pending_df), ["prompt_key"])
    else:
        cache = SnapshotStore(df.sparkSession, memo_folder)
        cached_df = (
            cache.read_all().where(F.col("error").isNull()) if cache.exists() else None
        )
        if cached_df is not None:
            pending_df = pending_df.join(cached_df, "prompt_key", "left_anti")
        new_df = cache.write(fetch_responses(pending_df))
        responses_df = new_df if cached_df is None else new_df.unionByName(cached_df)
        response_lookup = LookupTable(responses_df, ["prompt_key"], stored=True)
    return response_lookup.attach(df.withColumn("prompt_key", prompt_key)).drop(
        "prompt_key"
    )


def ask(model: Model, prompts: list[str]) -> list[Reply]:
    """Call the model on a batch and return a ``(response, error)`` pair per prompt.

    On an input error, the batch is bisected to isolate the invalid prompts. Other errors are
    retried with exponential backoff. Once retries are exhausted, the shortest prompts are sent
    individually: if they also fail, the service is assumed to be down and the whole batch fails
    without further calls.
    """
    result = _try_call_model(model, prompts)
    for attempt in range(model.retries):
        if isinstance(result, (list, *model.input_errors)):
            break
        time.sleep(model.first_pause * 2**attempt * random.uniform(0.5, 1.5))
        result = _try_call_model(model, prompts)
    if isinstance(result, list) or len(prompts) == 1:
        return _to_replies(result, len(prompts))

    replies_by_prompt: dict[str, Reply] = {}
    if not isinstance(result, model.input_errors):
        probe_results = {
            prompt: _try_call_model(model, [prompt])
            for prompt in sorted(prompts, key=len)[:3]
        }
        if not any(
            isinstance(r, (list, *model.input_errors)) for r in probe_results.values()
        ):
            return _to_replies(result, len(prompts))
        replies_by_prompt = {
            prompt: _to_replies(r, 1)[0] for prompt, r in probe_results.items()
        }
    remaining = [prompt for prompt in prompts if prompt not in replies_by_prompt]
    for half in filter(
        None, (remaining[: len(remaining) // 2], remaining[len(remaining) // 2 :])
    ):
        replies_by_prompt.update(zip(half, ask(model, half)))
    return [replies_by_prompt[prompt] for prompt in prompts]


def fingerprint_model(longest_prompt: int | None = None) -> Model:
    """Return a stub model for dry runs that responds with the SHA-256 of each prompt.

    ``longest_prompt`` simulates a context limit: a batch containing a longer prompt is rejected.
    """

    def call(prompts: list[str]) -> list[str]:
        if longest_prompt is not None and max(map(len, prompts)) > longest_prompt:
            raise ValueError(f"prompt of more than {longest_prompt} characters")
        return [hashlib.sha256(prompt.encode()).hexdigest() for prompt in prompts]

    return Model("stand_in", call)


def _try_call_model(model: Model, prompts: list[str]) -> list | Exception:
    """Call the model once and return its responses, or the exception if the call failed."""
    try:
        responses = list(model.call(prompts))
    except Exception as exc:
        return exc
    if len(responses) != len(prompts):
        return ValueError(f"{len(responses)} replies to {len(prompts)} prompts")
    return responses


def _to_replies(result: list | Exception, num_prompts: int) -> list[Reply]:
    if isinstance(result, Exception):
        return [(None, f"{type(result).__name__}: {result}")] * num_prompts
    return [(response, "no reply" if response is None else None) for response in result]


def _run_inference(
    df: DataFrame,
    prompt: Column,
    model: Model,
    response_type: str,
    accept: Callable[[Any], Any],
) -> DataFrame:
    def parse_response(response: Any, error: str | None) -> Reply:
        try:
            return (None, error) if error else (accept(response), None)
        except (TypeError, ValueError) as exc:
            return None, f"unusable reply: {exc}"

    @F.pandas_udf(f"response {response_type}, error string")
    def inference_udf(prompts: pd.Series) -> pd.DataFrame:
        texts, replies = prompts.dropna().tolist(), []
        for start in range(0, len(texts), model.batch_size):
            replies += starmap(
                parse_response, ask(model, texts[start : start + model.batch_size])
            )
        reply_iter = iter(replies)
        row_replies = [
            next(reply_iter) if has_prompt else (None, None)
            for has_prompt in prompts.notna()
        ]
        return pd.DataFrame(row_replies, columns=["response", "error"], dtype=object)

    result_df = df.withColumn("_reply", inference_udf.asNondeterministic()(prompt))
    return result_df.select("*", "_reply.*").drop("_reply")
