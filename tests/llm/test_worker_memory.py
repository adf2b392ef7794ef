"""Tests for cache lifetime across tasks on a reused Python worker."""

from __future__ import annotations

from functools import partial

from tillhouse.llm.arrays import offsets_of
from tillhouse.llm.worker_memory import as_operator, operator_cache


def test_cache_persists_until_another_operator_runs():
    @operator_cache(maxsize=1)
    def load_model(name):
        return object()

    first_task = as_operator(load_model)
    next_task = as_operator(partial(load_model, "words"))
    cached_model = first_task("words")
    assert next_task() is cached_model
    assert as_operator(offsets_of)([2]).tolist() == [0, 2]
    assert next_task() is not cached_model
