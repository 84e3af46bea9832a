"""Session settings."""

from reelstats.session import prepare

SIZES = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]


def test_tasks_are_small_unless_the_session_says_otherwise(spark):
    fresh = spark.newSession()
    prepare(fresh)
    assert [fresh.conf.get(name) for name in SIZES] == ["16m", "8m"]
    own = spark.newSession()
    own.conf.set(SIZES[0], "4m")
    prepare(own)
    assert [own.conf.get(name) for name in SIZES] == ["4m", "8m"]


def test_shuffles_start_with_many_parts_whatever_the_number_of_tasks(spark):
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for parts, expected in (("8", "200"), ("2000", "2000")):
        fresh = spark.newSession()
        fresh.conf.set("spark.sql.shuffle.partitions", parts)
        prepare(fresh)
        assert fresh.conf.get(first) == expected
    own = spark.newSession()
    own.conf.set(first, "40")
    assert prepare(own).conf.get(first) == "40"
