from cardlake.workspace import fresh_folder, shared_root


def test_fresh_folders_live_under_the_session_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert first != second
    assert first.startswith(root + "/cardlake/job-") and second.startswith(root + "/cardlake/job-")
