"""Session helpers: partition sizing and the shared work folder."""

from lendscope.session import cluster_conf, fresh_folder, shared_work_dir


def test_shuffle_partitions_follow_cores_and_input_size():
    assert cluster_conf(10)["spark.sql.shuffle.partitions"] == "200"
    assert cluster_conf(1000)["spark.sql.shuffle.partitions"] == "4000"
    hundred_tb = 100 * 2**40
    assert cluster_conf(1000, hundred_tb)["spark.sql.shuffle.partitions"] == str(hundred_tb // 2**28)
    assert cluster_conf(1000)["spark.sql.files.maxPartitionBytes"] == str(2**28)


def test_work_folders_are_new_and_below_the_checkpoint_folder(spark):
    root = shared_work_dir(spark)
    first, second = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)
