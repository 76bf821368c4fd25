"""Feeding from the layout by partition, and matching of the two output topics."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyflow.plans import feeding, partitions, wire


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_partitions_decide_alone_as_together(spark, data_root, tmp_path, folder):
    data_dir, out = f"{data_root}/{folder}", f"{tmp_path}/out"
    together = partitions.feed_by_partition(spark, data_dir, out=out).collect()
    expected = feeding.feed_parcels(spark, data_dir).collect()
    assert sorted(tuple(r)[1:] for r in together) == sorted(map(tuple, expected))
    paths = {"parcels": f"{out}/parcels", "changes": f"{out}/changes"}
    busiest = max({r.partition for r in together}, key=lambda p: sum(r.partition == p for r in together))
    alone = partitions.feed_partitions(spark, paths, busiest).collect()
    assert sorted(alone) == sorted(r for r in together if r.partition == busiest)
    invalid = feeding.inputs.parcel_quarantine(feeding.inputs.food_parcels(spark, data_dir)).select("seq").distinct()
    assert spark.read.parquet(f"{out}/quarantine").count() == invalid.count()


def test_lost_and_repeated_outputs_are_found(spark):
    """Made-up decoded records: one pair, a lost status, a status published twice, a rejected parcel, a bad value."""
    def decision(animal, fill, status="ok"):
        return "processed-food", "ok", status, '{"foodId": 1}', f'{{"zooId": 7, "animalId": {animal}, "animalCalorieFill": {fill}}}'

    def fed(animal, fill):
        return "animal-status", "ok", "ok", f'{{"zooId": 7, "animalId": {animal}}}', f'{{"fill": {fill}}}'

    rows = [decision(1, 10), fed(1, 10), decision(1, 20), decision(2, 5), fed(2, 5), fed(2, 5), decision(-1, 0),
            decision(3, 9, "bad_body")]
    decoded = spark.createDataFrame(rows, "topic string, key_status string, value_status string, key_json string, value_json string")
    got = sorted(map(tuple, wire.unmatched_outputs(decoded).collect()))
    assert got == [(7, 1, 20, 1, 0), (7, 2, 5, 1, 2)]


def test_outputs_of_a_table_count_each_record_once(spark, odd_dir, tmp_path):
    got = {tuple(r) for r in wire.reconcile_output_topics(spark, odd_dir, f"{tmp_path}/out").collect()}
    decoded = wire.decoded_wire(spark, odd_dir).select("topic", "key_status", "value_status", "key_json", "value_json").collect()
    decisions, statuses = Counter(), Counter()
    for r in decoded:
        if r.topic == "processed-food" and r.value_status == "ok":
            v = json.loads(r.value_json)
            if v["animalId"] != -1:
                decisions[v["zooId"], v["animalId"], v["animalCalorieFill"]] += 1
        if r.topic == "animal-status" and r.key_status == r.value_status == "ok":
            k = json.loads(r.key_json)
            statuses[k["zooId"], k["animalId"], json.loads(r.value_json)["fill"]] += 1
    assert got == {(*k, decisions[k], statuses[k]) for k in decisions | statuses if decisions[k] != statuses[k]}
    bad = wire.wire_quarantine(spark, odd_dir).filter(F.col("topic").isin("processed-food", "animal-status"))
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == bad.count()
