"""Test that streaming queries match their reference SQL, whether input is read in place or arrives in batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from duetlens import plain_sql, tables
from duetlens.functions.clock import utc_date
from duetlens.registry import QUERIES
from duetlens.sources.inputs import Inputs
from duetlens.streaming import facts, ingest, monitors
from duetlens.tables import BRONZE_ENGAGEMENT, BRONZE_SEARCH_INTEREST
from tests.comparison import assert_same_table, run_sql
from tests.replay import Replay

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


def replay_in_batches(name: str, inputs: Inputs):
    if name == "stream_ingest_engagement":
        replay = Replay(inputs, {tables.STATISTICS_RESPONSES: F.col("run_id")})
        replay.run(ingest.ingest_engagement, replay.landing, inputs)
        return replay.warehouse.read(BRONZE_ENGAGEMENT)
    if name == "stream_ingest_search_interest":
        replay = Replay(inputs, {tables.INTEREST_ATTEMPTS: F.col("run_id")})
        replay.run(ingest.ingest_search_interest, replay.landing, inputs)
        return replay.warehouse.read(BRONZE_SEARCH_INTEREST)
    if name == "stream_blocked_spells":
        replay = Replay(inputs, {tables.INTEREST_ATTEMPTS: F.col("keyword")})
        return replay.run(monitors.detect_blocked_spells, replay.landing)
    if name == "stream_engagement_with_interest":
        batch_keys = dict.fromkeys(
            [BRONZE_ENGAGEMENT, BRONZE_SEARCH_INTEREST], utc_date("ingested_at")
        )
        return Replay(inputs, batch_keys).run(facts.combine_signals)
    replay = Replay(inputs, {BRONZE_ENGAGEMENT: utc_date("ingested_at")})
    if name == "stream_fact_refresh":
        replay.run(facts.refresh_gold)
        return replay.warehouse.read(tables.FACT_CONTENT_ENGAGEMENT)
    if name == "stream_current_counters":
        return replay.run(facts.track_current_counters)
    return replay.run(monitors.count_ingest_volume)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_out_of_order_batches_with_restarts_match_sql(spark, odd_dir, name):
    actual = replay_in_batches(name, Inputs(spark, odd_dir)).toArrow()
    assert_same_table(actual, run_sql(plain_sql.build_statement(name), odd_dir))


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_query_streams_input_directory_without_copying(
    spark, odd_dir, monkeypatch, name
):
    def raise_with_data_dir(inputs, *_):
        raise InterruptedError(inputs.data_dir)

    monkeypatch.setattr(Inputs, "stream", raise_with_data_dir)
    with pytest.raises(InterruptedError) as exc_info:
        QUERIES[name](spark, odd_dir)
    assert exc_info.value.args == (odd_dir,)
