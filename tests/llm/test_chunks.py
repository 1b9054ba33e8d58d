"""Row numbers that several scans of a table agree on."""

from phenoanchor.llm.chunks import with_rows


def test_numbers_stay_when_cores_come_or_go(spark, tmp_path):
    path, cores, cost = f"{tmp_path}/t", "spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes"
    spark.range(200_000).coalesce(1).write.option("parquet.block.size", 65_536).parquet(path)
    docs = spark.read.parquet(path)
    spark.conf.set(cost, "1")
    try:
        spark.conf.set(cores, "3")
        assert docs.rdd.getNumPartitions() == 3
        found = []
        for n in ("3", "11"):
            spark.conf.set(cores, n)
            found.append({tuple(r) for r in with_rows(docs).where("id % 1000 = 7").collect()})
        assert found[0] == found[1] and len(found[0]) == 200
    finally:
        for key in (cores, cost, "spark.sql.files.minPartitionNum"):
            spark.conf.unset(key)
