"""Tests for code paths specific to large or skewed data, and for the main physical plans."""

import random
import re
import shutil
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.catalog import JOBS
from moodtape.cluster import session_settings
from moodtape.operators import (
    attention,
    components,
    joins,
    keyword_search,
    periods,
    ranking,
    routing,
    strategy,
    versions,
)
from moodtape.sources.inputs import Inputs
from tests.support import assert_same_rows, run_in_duckdb, to_sorted_pandas, write_study

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows share one key and most values are tied."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).otherwise(row_id % 50)
    return spark.range(0, 8000, 1, 8).select(
        "id", key.alias("key"), (row_id % 7).alias("value")
    )


@pytest.mark.parametrize(
    "name",
    ["route_posts", "weighted_sentiment", "daily_features", "discover_subreddits"],
)
def test_jobs_match_sql_with_broadcast_disabled(spark, awkward_dir, name):
    with session_settings(spark, NO_BROADCAST):
        assert_same_rows(
            JOBS[name](spark, awkward_dir), run_in_duckdb(name, awkward_dir)
        )


@pytest.mark.parametrize(
    "settings, size", [({}, 10**8), (NO_BROADCAST, 10**8), ({}, 100_000)]
)
def test_hot_subreddit_routing_matches_brute_force(spark, monkeypatch, settings, size):
    monkeypatch.setattr(routing, "CROWDED_FROM", 100)
    monkeypatch.setattr(keyword_search, "AUTOMATON_BYTES", size)
    monkeypatch.setattr(keyword_search, "TEXT_BYTES", size // 20)
    rng = random.Random(6)

    def random_text(*lengths: int) -> str:
        return "".join(rng.choices("ab \\.(\xe9\U0001f680", k=rng.choice(lengths)))

    assets = [
        (
            f"A{n}",
            None,
            ["hub", f"own{n % 9}"],
            [random_text(2, 3, 4, 5, 9) for _ in range(3)],
        )
        for n in range(150)
    ]
    assets += [("ANY", None, ["hub"], ["ab", "", None]), ("NONE", None, ["hub"], None)]
    posts = [
        (
            str(n),
            random_text(0, 9, 60),
            rng.choice(assets[:150])[3][0],
            rng.choice(["hub", "own1"]),
        )
        for n in range(300)
    ]
    expected = [
        (post_id, asset)
        for post_id, title, body, subreddit in posts
        for asset, _, subreddits, keywords in assets
        if subreddit in subreddits
        and any(k in f"{title} {body}" for k in keywords or [] if k is not None)
    ]
    assets_df = spark.createDataFrame(assets, schemas.ASSETS_SCHEMA)
    posts_df = spark.createDataFrame(posts, ["id", "title", "selftext", "subreddit"])
    assert_same_rows(
        routing._find_hot_subreddits(routing.explode_subscriptions(assets_df)),
        [("hub", 152)],
    )
    with session_settings(spark, settings):
        matched = routing.Router(assets_df).match(posts_df).select("id", "asset")
        assert_same_rows(matched.dropna(), expected)
        assert matched.select("id").distinct().count() == len(posts)


@pytest.mark.parametrize(
    "name",
    ["stage_counts", "build_sentiment", "refresh_daily_sentiment", "keyword_audit"],
)
def test_jobs_match_sql_when_using_keyword_search(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(routing, "CROWDED_FROM", 3)
    assert_same_rows(JOBS[name](spark, awkward_dir), run_in_duckdb(name, awkward_dir))


def test_broadcast_decision_uses_measured_size(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert joins.fits_broadcast(spark.range(100))
        assert not joins.fits_broadcast(
            spark.range(100).select(F.repeat(F.lit("x"), 100))
        )


def test_salted_join_splits_a_hot_key_and_keeps_every_row(spark, skewed):
    facts = skewed.withColumn("key", F.nullif("key", F.lit(1)))
    lookup = spark.range(0, 80).select(
        (F.col("id") % 40).alias("key"), F.col("id").alias("name")
    )
    settings = NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, settings):
        joined = joins.salted_join(facts, lookup, "key", how="left")
        assert_same_rows(
            joined, facts.join(lookup, "key", "left").select(*joined.columns)
        )
        key_partitions = joined.select("key", F.spark_partition_id()).collect()
    rows_per_partition = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert max(rows_per_partition.values()) <= rows_per_partition.total() / 2


def test_deduplicate_hot_keys_removes_duplicates_and_keeps_distinct_rows(spark):
    row_id = F.col("id")
    df = spark.range(150_000).select(
        F.least(row_id, F.lit(500)).alias("post"), row_id % 3
    )
    assert_same_rows(versions.deduplicate_hot_keys(df, "post"), df.distinct())


@pytest.mark.parametrize("limit, lists_per_task", [(3, 500), (1500, 500), (1500, 2)])
def test_top_per_group_matches_window_function(
    skewed, monkeypatch, limit, lists_per_task
):
    monkeypatch.setattr(ranking, "LISTS_PER_TASK", lists_per_task)
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("value"), "id")
    )
    expected = skewed.withColumn("rank", row_number).where(F.col("rank") <= limit)
    actual = ranking.top_per_group(
        skewed, ["key"], [F.desc("value")], "id", limit, "rank"
    )
    assert_same_rows(actual, expected)


def test_row_number_and_running_min_match_window_functions(skewed):
    window = Window.partitionBy("key")
    columns = ["id", "place", "group_size"]
    row_number = F.row_number().over(window.orderBy("value", "id"))
    size = F.count("*").over(window)
    ranked = ranking.with_row_number(skewed, ["key"], ["value", "id"])
    assert_same_rows(ranked.select(*columns), skewed.select("id", row_number, size))

    damped_sine = F.sin("id") / (F.col("id") + 1)
    running_min = ranking.with_running_min(skewed, [F.desc("id")], damped_sine, "least")
    expected = skewed.select(
        "id", F.min(damped_sine).over(Window.orderBy(F.desc("id")))
    )
    assert_same_rows(running_min.select("id", "least"), expected, tolerance=0)


def test_listing_limit_is_applied_before_match_limit(spark, awkward_dir):
    listed = to_sorted_pandas(run_in_duckdb("newest_posts", awkward_dir), "id").query(
        "recency_rank <= 150"
    )
    routed = to_sorted_pandas(run_in_duckdb("route_posts", awkward_dir), "id").merge(
        listed
    )
    keys = ["asset", "period", "subreddit"]
    ranked = routed.assign(
        recency_rank=routed.groupby(keys).recency_rank.rank().astype(int)
    )
    expected = ranked.query("recency_rank <= 4")
    assert (
        len(expected) < len(routed) < run_in_duckdb("route_posts", awkward_dir).num_rows
    )
    assert_same_rows(
        JOBS["cap_matches"](spark, awkward_dir, 150, 4), expected.to_numpy()
    )
    for name in ("stage_counts", "capped_sentiment"):
        counts = JOBS[name](spark, awkward_dir, 150, 4)
        assert counts.agg(F.sum("n_capped")).first()[0] == len(expected)


@pytest.mark.parametrize("max_core_edges", [0, components.MAX_CORE_EDGES])
def test_connected_components_of_path_star_and_cycle_graphs(spark, max_core_edges):
    nodes = random.Random(4).sample(range(10_000), 900)
    path = nodes[:500]
    star = nodes[500:850]
    cycle = nodes[850:]
    edges = [*zip(path, path[1:]), *zip(cycle, cycle[1:] + cycle)]
    edges += [(max(star), node) for node in star]
    edges_df = spark.createDataFrame(edges * 2, "a int, b int")
    actual = components.find_connected_components(edges_df, "a", "b", max_core_edges)
    groups = (path, star, cycle)
    assert_same_rows(
        actual, [(node, min(g)) for g in groups for node in g if node != min(g)]
    )


def explain_job(spark, capsys, name: str, data_dir: str) -> str:
    result = JOBS[name](spark, data_dir)
    capsys.readouterr()
    result.explain("formatted")
    return capsys.readouterr().out


def test_scoring_stays_in_the_jvm_and_shuffles_no_text(spark, sample_dir, capsys):
    plan = explain_job(spark, capsys, "weighted_sentiment", sample_dir)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    shuffled = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )
    assert shuffled and not re.search("title|selftext|lowered", " ".join(shuffled))


@pytest.mark.parametrize(
    "name", ["rule_metrics", "trade_list", "grid_sweep", "lagged_correlation"]
)
def test_jobs_downstream_of_daily_features_add_no_shuffle(
    spark, sample_dir, capsys, name
):
    features_plan, job_plan = (
        explain_job(spark, capsys, job, sample_dir) for job in ("daily_features", name)
    )
    assert job_plan.count("hashpartitioning") == features_plan.count("hashpartitioning")
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", job_plan)


def test_find_mentions_pushes_down_period_filter_and_shuffles_once(
    spark, sample_dir, capsys
):
    inputs = Inputs(spark, sample_dir)
    period_filter = periods.in_any_period(inputs.periods)
    mentions = routing.find_mentions(
        inputs.table("posts"), inputs.table("assets"), wanted=period_filter
    )
    mentions.explain("formatted")
    plan = capsys.readouterr().out
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)\nReadSchema: .*selftext", plan)
    assert (
        "GreaterThanOrEqual(created_utc" in pushed_filters
        and "LessThanOrEqual(created_utc" in pushed_filters
    )
    assert plan.count("hashpartitioning") == 1


def test_daily_features_shuffles_three_times_without_fact_broadcast(
    spark, sample_dir, capsys
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        plan = explain_job(spark, capsys, "daily_features", sample_dir)
    assert "SortMergeJoin" in plan and plan.count("hashpartitioning") == 3


@pytest.fixture(scope="module")
def wordy_dir(spark, tiny_dir, tmp_path_factory) -> str:
    """Return the tiny study with 150,000 unused words added to its lexicon and lemma tables."""
    data_dir = tmp_path_factory.mktemp("wordy")
    for name in ("posts", "word_lists"):
        shutil.copy(f"{tiny_dir}/{name}.parquet", data_dir)
    for name, value in (("lexicon", 1.0), ("lemmas", "unused")):
        unused = spark.range(150_000).select(
            F.concat(F.lit("unused#"), "id"), F.lit(value)
        )
        words = spark.read.parquet(f"{tiny_dir}/{name}.parquet").union(unused)
        words.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "score_posts",
        "score_raw_text",
        "preprocess_text",
        "preprocessing_effect",
        "lemmatize_in_context",
    ],
)
def test_large_vocabulary_preserves_results_without_rescan(
    spark, tiny_dir, wordy_dir, capsys, name
):
    result = JOBS[name](spark, wordy_dir)
    result.explain("formatted")
    assert "posts.parquet" not in capsys.readouterr().out
    assert_same_rows(result, JOBS[name](spark, tiny_dir))


def test_router_matches_200k_keywords_without_shuffle(spark, capsys):
    assets = spark.range(100_000).selectExpr(
        "string(id) AS asset",
        "array(string(id % 150)) AS subreddits",
        "array(concat('<', id, '>'), concat('no', id, 'ne')) AS keywords",
    )
    posts = spark.range(3000).selectExpr(
        "id",
        "concat('<', id, '>') AS title",
        "concat('<', id + 1, '>') AS selftext",
        "string(id % 150) AS subreddit",
    )
    matched = routing.Router(assets).match(posts, "inner")
    matched.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(matched.select("id", "asset"), [(n, str(n)) for n in range(3000)])


@pytest.mark.parametrize(
    "name, most", [("build_sentiment", 21), ("build_prices", 11), ("merge_periods", 7)]
)
def test_builds_stay_within_spark_job_limit(spark, sample_dir, name, most):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    JOBS[name](spark, sample_dir).write.format("noop").mode("append").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(name)) <= most


def test_backtests_scale_to_60k_parameter_sets(spark):
    param_sets = (
        spark.range(60_000)
        .selectExpr("id", "-0.3D", "id / 60000", "false", "false AS no_short", "-0.7D")
        .toDF(
            *[field.split()[0] for field in schemas.STRATEGY_PARAMS_SCHEMA.split(", ")]
        )
    )
    signals = spark.range(3).selectExpr(
        "'A' asset",
        "date_from_unix_date(id) date",
        "1D ret",
        "0D avg_sentiment",
        "0.25D proba",
    )
    curves = strategy.run_backtests(signals.withColumn("anomaly", F.lit(1)), param_sets)
    expected = [(1.0, 135_000), (2.0, 15_000), (4.0, 15_000), (8.0, 15_000)]
    assert_same_rows(curves.groupBy("cum_strategy").count(), expected)


def test_pooled_forecast_is_independent_of_shuffle_partitions(spark, tiny_dir):
    baseline = JOBS["pooled_holdout_forecast"](spark, tiny_dir).toArrow()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert_same_rows(JOBS["pooled_holdout_forecast"](spark, tiny_dir), baseline)


def test_pair_generation_for_large_asset_set_is_distributed(spark, capsys):
    asset_sets = spark.range(1).selectExpr(
        "sequence(1, 2000) AS assets", "1 AS n_posts"
    )
    pairs = attention.count_shared_posts(asset_sets)
    pairs.explain()
    assert re.search(
        "(?s)Generate explode.*hashpartitioning.assets", capsys.readouterr().out
    )
    assert pairs.count() == 2000 * 1999 // 2


JOBS_REQUIRING_SENTIMENT = (
    "backtest_daily",
    "backtest_metrics",
    "dashboard_report",
    "folder_backtest",
)
JOBS_REQUIRING_INPUT = (*JOBS_REQUIRING_SENTIMENT, "score_clean_csv")


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_REQUIRING_INPUT]
)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert JOBS[name](spark, write_study(tmp_path)).collect() == []
