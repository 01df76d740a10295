import random

import pytest

from profile_lake.llm.components import connected_components

PARTITIONS = 40


@pytest.fixture
def even_partitions(spark):
    """Every shuffle has the same number of partitions, so tasks tell how many shuffles there are."""
    changed = {
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def tasks_of(spark, group, run):
    """The result of ``run`` and how many tasks it took."""
    context = spark.sparkContext
    context.setJobGroup(group, group)
    try:
        result = run()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds}
    return result, sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)


def test_roots_are_the_least_nodes_of_shuffled_chains(spark):
    nodes = random.Random(3).sample(range(1000), 60)
    chains = [nodes[:35], nodes[35:]]
    links = [pair for chain in chains for pair in zip(chain, chain[1:])]
    roots = connected_components(spark.createDataFrame(links + links[:5] + [(nodes[0], nodes[0])], "a long, b long"))
    expected = {node: min(chain) for chain in chains for node in chain if node != min(chain)}
    assert sorted(map(tuple, roots.select("node", "root").collect())) == sorted(expected.items())


def test_a_round_shuffles_its_links_three_times(spark, even_partitions):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "a long, b long").coalesce(1)
    roots, tasks = tasks_of(spark, "components", lambda: connected_components(links))
    assert sorted(map(tuple, roots.select("node", "root").collect())) == [(2, 1), (3, 1), (4, 1)]
    # Links are made distinct, then there are one or two rounds, with a look before and after each.
    assert tasks < 12 * PARTITIONS
