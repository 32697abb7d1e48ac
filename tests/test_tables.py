"""Upserts, landing loads and change-feed replays against their plain definitions."""

import os

import pytest

from broadsheet.operators.dimensions import DIM_ARTICLES, build_dimension
from broadsheet.plans import changes as C
from broadsheet.sources.tables import read_source
from broadsheet.warehouse import Warehouse
from conftest import rows_of

SCHEMA = "k long, v string, part string"


def test_upsert_dim_articles_keeps_keys_and_repeats_cleanly(spark, small_dir):
    dim = build_dimension(read_source(spark, small_dir, "bronze_articles"), DIM_ARTICLES)
    before = {r.dim_articles_hash_key: r.dim_articles_sk_id for r in dim.collect()}
    out = C.upsert_dim_articles(spark, small_dir)
    after = {r.dim_articles_hash_key: r.dim_articles_sk_id for r in out.collect()}
    assert all(after[h] == sk for h, sk in before.items())
    new = sorted((h for h in after if h not in before))
    assert [after[h] for h in new] == list(range(len(before) + 1, len(before) + len(new) + 1))


def test_replay_in_one_plan_equals_daily_upserts(spark, small_dir):
    dim = build_dimension(read_source(spark, small_dir, "bronze_articles"), DIM_ARTICLES)
    feed = read_source(spark, small_dir, "article_updates")
    fast = rows_of(C.replay_state(dim, feed))
    slow = rows_of(C.replay_article_changes_daily(spark, dim, feed, Warehouse.fresh(spark, "test")))
    assert fast == slow


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
