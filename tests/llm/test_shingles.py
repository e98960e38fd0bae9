"""Linked rows as components, and how many passes that takes."""

from __future__ import annotations

import random

import pytest

from cellar.llm import shingles
from cellar.llm.shingles import components

CHAIN = [(i, i + 1) for i in range(40)]


@pytest.mark.parametrize(
    ("links", "want", "most"),
    [
        ([(1, i) for i in range(2, 30)] + [(31, 30), (7, 7)], {**dict.fromkeys(range(1, 30), 1), 30: 30, 31: 30}, 1),
        (random.Random(1).sample(CHAIN, 40), dict.fromkeys(range(41), 0), 8),
    ],
)
def test_components_take_few_passes(spark, monkeypatch, links, want, most):
    stored = []
    keep = shingles.shared_table
    monkeypatch.setattr(shingles, "shared_table", lambda df, purpose: stored.append(purpose) or keep(df, purpose))
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(want.items())
    assert len(stored) <= most  # links that are stars already are written once
