"""Streams against their batch answers; interrupted loads against one full run."""

from __future__ import annotations

import os

import pytest

from landfall import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_loads_each_delivery_once(spark, small):
    loaded = jobs.stream_ingest(spark, small).collect()
    names = [(r["app"], r["delivery"]) for r in loaded]
    assert len(names) == len(set(names))
