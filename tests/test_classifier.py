"""The type model beats the majority class on held-out breweries."""

from pyspark.sql import functions as F

from tierlake.functions.text import type_key
from tierlake.operators import classify
from tierlake.plans import directory_reports
from tierlake.sources import tables


def test_held_out_accuracy(spark, data_dir):
    root = str(data_dir / "sf0.1")
    df = tables.snapshots(spark, root)
    known = tables.brewery_types(spark, root).select(F.col("brewery_type").alias("label_type"))
    labelled = df.withColumn("label_type", type_key("brewery_type")).join(known, "label_type", "left_semi")
    model = classify.train(labelled.where(~classify.held_out()))
    latest = df.select(F.max("snapshot_date")).scalar()
    test = labelled.where(classify.held_out() & (F.col("snapshot_date") == latest))
    acc = classify.accuracy(classify.predict(model, test))
    majority = test.groupBy("label_type").count().agg(F.max("count")).first()[0] / test.count()
    assert acc >= 0.55 and acc > majority


def test_predictions_cover_unlabelled_latest_rows(spark, sf001, tmp_area):
    got = directory_reports.predicted_types(spark, sf001, tmp_area + "/model")
    known = {r.brewery_type for r in tables.brewery_types(spark, sf001).collect()}
    assert {r.predicted_type for r in got.collect()} <= known
    df = tables.snapshots(spark, sf001)
    latest = df.select(F.max("snapshot_date")).scalar()
    unl = df.where(F.col("snapshot_date") == latest).withColumn("t", type_key("brewery_type")).where(
        F.col("t").isNull() | ~F.col("t").isin(*known)
    )
    assert sorted(r.record_id for r in got.collect()) == sorted(r.record_id for r in unl.collect())
