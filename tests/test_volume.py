"""Test shuffle and write volume of the audit and its jobs. IDs, names and phones are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_if, length, lit, sha2

from rewardlens.jobs import archive, corrections, review_queue
from rewardlens.jobs.backfill import MonthlyReport
from rewardlens.jobs.refresh import find_affected_referrals
from rewardlens.models import anomalies
from rewardlens.operators import dedup, joins, sieve
from rewardlens.operators.joins import keep_keys, lookup, lookup_all
from rewardlens.plans import entities, verdicts
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.sources.schemas import AUDITED_COLUMNS, GRANT_LOGS, PAYMENTS, REFERRALS
from rewardlens.sources.stored import BatchTable, KeyedTable
from rewardlens.sources.tables import open_tables
from tests.support.compare import assert_same_rows
from tests.support.session import get_initial_plan
from tests.support.volume import measured, measure_query
from tests.test_joins import generate_raw_df

NUM_ROWS = 20_000


def create_keyed_df(spark, num_rows: int = NUM_ROWS):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "md5(string(id)) AS key", "id"
    )


def test_conditional_lookup_does_not_shuffle_ineligible_rows(cluster_like):
    lookup_df = create_keyed_df(cluster_like, 100).withColumnRenamed("id", "value")
    joined_df = lookup(
        create_keyed_df(cluster_like), lookup_df, ["key"], only_if=col("id") % 10 == 0
    )
    assert measure_query(joined_df).shuffled_rows == NUM_ROWS // 10 + 100
    assert joined_df.agg(count("*"), count("value")).first() == (NUM_ROWS, 10)


def test_key_counting_does_not_shuffle_long_join_keys(cluster_like):
    left_df = create_keyed_df(cluster_like).select(sha2("key", 512).alias("key"))
    right_df = left_df.withColumn("value", lit(1))
    baseline_bytes = measure_query(lookup(left_df, right_df, ["key"])).shuffled_bytes
    assert (
        measure_query(lookup_all(left_df, right_df, ["key"])).shuffled_bytes
        < 1.2 * baseline_bytes
    )


def test_join_key_hash_collisions_do_not_affect_matches(cluster_like, monkeypatch):
    monkeypatch.setattr(joins, "key_digest", lambda keys: length(keys[0]))
    left_df = cluster_like.range(40).selectExpr("id", "string(id % 4) AS key")
    right_df = cluster_like.range(30).selectExpr("string(id % 2) AS key", "id AS value")
    joined_df = lookup_all(
        left_df, right_df, ["key"], spread_by=["id"], pairs_per_salt=4
    )
    assert_same_rows(
        joined_df, left_df.join(right_df, "key", "left").select(*joined_df.columns)
    )


def test_latest_per_key_does_not_shuffle_older_rows(cluster_like):
    df = cluster_like.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id % 100 AS key", "id AS at"
    )
    latest_df = dedup.latest_per_key(df, ["key"], "at")
    assert measure_query(latest_df).shuffled_rows < 1_000
    assert_same_rows(
        latest_df, [(ts % 100, ts) for ts in range(NUM_ROWS - 100, NUM_ROWS)]
    )


def test_skewed_keys_keep_only_latest_rows(cluster_like, monkeypatch):
    monkeypatch.setattr(dedup, "CROWDED_ROWS", 5)
    monkeypatch.setattr(dedup, "MOST_CROWDED_KEYS", 3)
    df = cluster_like.range(120).selectExpr(
        "nullif(id % 4, 0) AS key",
        "if(id % 4 = 1, NULL, nullif(id % 3, 0)) AS at",
        "id",
    )
    expected = [(n,) for n in range(120) if n % 4 == 1 or n % 3 == 2]
    assert_same_rows(dedup.latest_per_key(df, ["key"], "at").select("id"), expected)


@pytest.mark.parametrize(
    "words, most_shuffled", [(2**20, NUM_ROWS // 5), (2, 2 * NUM_ROWS)]
)
def test_unmatched_keys_are_filtered_before_shuffle(
    cluster_like, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(sieve, "MOST_WORDS", words)
    filtered_df = keep_keys(
        create_keyed_df(cluster_like),
        col("key"),
        create_keyed_df(cluster_like, 500).select("key"),
    )
    assert measure_query(filtered_df).shuffled_rows < most_shuffled
    assert_same_rows(filtered_df.select("id"), [(n,) for n in range(500)])


@pytest.mark.parametrize("exact", [True, False])
def test_read_matching_does_not_shuffle_entire_stored_table(
    cluster_like, tmp_path, exact
):
    table = BatchTable(cluster_like, tmp_path, {"key": "string", "id": "bigint"}, "key")
    table.write(create_keyed_df(cluster_like))
    with measured(cluster_like) as metrics:
        rows = table.read_matching(
            create_keyed_df(cluster_like, 500), exact=exact
        ).collect()
    assert metrics.shuffled_rows < NUM_ROWS // 5
    assert {row.id for row in rows} >= set(range(500)) and len(rows) <= (
        500 if exact else 510
    )


def test_read_after_upsert_does_not_shuffle_unchanged_rows(cluster_like, tmp_path):
    table = KeyedTable(
        cluster_like, tmp_path, {"key": "string", "id": "bigint"}, ["key"]
    )
    table.write(create_keyed_df(cluster_like))
    table.write(
        create_keyed_df(cluster_like, 500).withColumn("id", lit(-1).cast("bigint"))
    )
    assert measure_query(table.read()).shuffled_rows < NUM_ROWS // 4
    assert table.read().agg(count("*"), count_if(col("id") < 0)).first() == (
        NUM_ROWS,
        500,
    )


def test_unaffected_referrals_are_not_shuffled(cluster_like):
    affected_df = find_affected_referrals(
        generate_raw_df(
            cluster_like, REFERRALS, NUM_ROWS, referral_id="id", transaction_id="-id"
        ),
        generate_raw_df(cluster_like, GRANT_LOGS, 100, user_referral_id="id"),
        generate_raw_df(cluster_like, PAYMENTS, 100, transaction_id="-id - 50"),
    )
    assert measure_query(affected_df).shuffled_rows < NUM_ROWS // 10
    assert_same_rows(affected_df.select("referral_id"), [(str(n),) for n in range(150)])


def test_materialized_states_are_not_reranked(spark, mess):
    tables = open_tables(spark, mess)
    current_df = entities.current_referrals(
        entities.with_materialized_states(tables), "referrer_id"
    )
    assert "Exchange" not in get_initial_plan(current_df)
    assert_same_rows(current_df, entities.current_referrals(tables, "referrer_id"))


def test_review_queue_prunes_name_column(spark, mess):
    rewarded_df = review_queue._find_rewarded_referrals(
        spark, open_tables(spark, mess), PERIOD_CLOSE
    )
    assert "referee_name" not in get_initial_plan(rewarded_df)


def test_active_and_archive_stores_are_written_without_shuffle(
    cluster_like, mess, tmp_path, monkeypatch
):
    stores = archive.ReferralStores(cluster_like, mess, str(tmp_path))
    plans = []
    stores.load()

    def capture_plans(*table_groups):
        plans.extend(
            get_initial_plan(df) for group in table_groups for df in group.values()
        )

    monkeypatch.setattr(stores, "_commit", capture_plans)
    stores.archive()
    assert len(plans) == 6 and not any("Exchange" in plan for plan in plans)


def test_verdict_drift_prunes_name_column(spark, mess):
    assert "referee_name" not in get_initial_plan(verdicts.verdict_drift(spark, mess))


def test_superseded_row_effects_prunes_location_column(spark, mess):
    assert "transaction_location" not in get_initial_plan(
        verdicts.superseded_row_effects(spark, mess)
    )


def test_anomaly_signals_prune_location_column(spark, mess):
    signals_df = anomalies.count_anomaly_signals(open_tables(spark, mess), PERIOD_CLOSE)
    assert "transaction_location" not in get_initial_plan(signals_df)


def test_pending_corrections_prune_name_column(spark, mess):
    pending_df = corrections._find_pending_corrections(
        open_tables(spark, mess), PERIOD_CLOSE
    )
    assert "referee_name" not in get_initial_plan(pending_df)


def test_monthly_partitions_compress_referral_ids(spark, tmp_path):
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in AUDITED_COLUMNS.items()
    }
    audited_df = create_keyed_df(spark).withColumns(
        null_columns | {"referral_id": col("key")}
    )
    table = MonthlyReport(spark, str(tmp_path))
    table.backfill(audited_df.select(*AUDITED_COLUMNS))
    file_metadata = [
        pq.read_metadata(file) for file in Path(table.rows_path).glob("*/*.parquet")
    ]
    id_chunks = [metadata.row_group(0).column(1) for metadata in file_metadata]
    assert sum(chunk.num_values for chunk in id_chunks) == NUM_ROWS
    assert sum(chunk.total_compressed_size for chunk in id_chunks) < 24 * NUM_ROWS
